"""Token ids of texts, for use inside tasks.

Vocabulary files are read by every task that needs them, so all executors must
be able to open their paths.  Special tokens are never recognised: their
strings inside a text are plain text.
"""

from __future__ import annotations

import json
import os

import numpy as np

# How byte-level vocabularies cut a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabulary files write each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on.
    """
    visible = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


class ByteEncoder:
    """Ids of a byte-level BPE vocabulary whose ids ascend in the order of its merges.

    ``tokens`` holds the bytes of each id.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, model = byte_letters(), spec["model"]
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        merged = [model["vocab"][m.replace(" ", "")] for m in merges]
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level vocabulary with ids in the order of merges")
        self._path, self._slow = path, None
        self._encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # Very long runs of white space exceed the stack of its pattern search.
            return self._encode_slowly(text)

    def _encode_slowly(self, text: str) -> np.ndarray:
        if self._slow is None:
            # A task has one core; other tasks of the executor use the rest.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_file(self._path)
            self._slow.encode_special_tokens = True
        return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceEncoder:
    """Ids of a sentence-piece model; ``tokens`` holds the bytes of each id, a space for its word mark."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.uint32)
