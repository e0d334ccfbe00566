"""How the tokens of two vocabularies lie on each other, and which pairs of them meet in most documents.

Both tokenizers cut the same bytes.  A token of one is linked with a token of
the other where their byte ranges overlap, and offsets at which both cut part
the text into groups.

Counting in how many documents each pair of ids is linked works like an
external sort.  Tasks gather a block of documents, deal its (pair, document)
records into ``parts`` by the first id, and write each part as a run: sorted and
compressed.  Runs of one part are merged through a heap, at most ``FAN_IN`` at a
time, until one is left that holds every pair's count.  It is sorted by the
first id, so each id's highest count stands within one stretch.  The records of
the blocks then meet these counts and send each document its share.

A pair that stands in every document is one entry in each run, so frequent
tokens weigh no more than rare ones.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.common import short_batches, stored
from saldo.llm.encoders import ByteEncoder, PieceEncoder

# Links gathered before a task writes runs; their records take about 100 MB.
BLOCK_LINKS = 3_000_000
# Documents of a block are numbered with this many bits.
SLOT_BITS = 20
PARTS = 16
FAN_IN = 64

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
# A block yields two kinds of rows: one for each document (with its slot), one for each run (with its part).
RUN = ["pairs", "n_docs", "slots", "links"]
ROWS = (f"block long, slot long, doc_id {{key}}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, "
        f"part int, {', '.join(f'{c} binary' for c in RUN)}")


def squeezed(values: np.ndarray) -> bytes:
    """Compressed differences between neighbours; sorted and repetitive numbers take little room."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 1)


def unsqueezed(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


class Aligned:
    """Links and groups between the tokens of a few texts that stand one after another."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_bytes: np.ndarray, b_bytes: np.ndarray, sizes: np.ndarray):
        """``a`` and ``b``: ids of all texts; ``a_bytes`` and ``b_bytes``: length of each id; ``sizes``: bytes of each text."""
        total = int(sizes.sum())
        cuts_a, cuts_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        cuts_a[np.cumsum(a_bytes[a])] = True
        cuts_b[np.cumsum(b_bytes[b])] = True
        ends = np.flatnonzero(cuts_a | cuts_b)
        ends = ends[ends > 0]
        self._in_a, self._in_b = cuts_a[ends], cuts_b[ends]
        self._both = self._in_a & self._in_b
        # Between two neighbouring cuts lies one token of each side, and each linked pair shares one such stretch.
        self.link_a = a[np.cumsum(self._in_a) - self._in_a]
        self.link_b = b[np.cumsum(self._in_b) - self._in_b]
        self._a, self._b = a, b
        self._upto = np.searchsorted(ends, np.cumsum(sizes), "right")
        self.n_links = np.diff(self._upto, prepend=0)

    def _per_text(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self._upto], prepend=0)

    def counts(self) -> list[np.ndarray]:
        return [*map(self._per_text, (self._in_a, self._in_b, self._both)), self.n_links]

    def groups(self, digits: np.ndarray) -> Iterator[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for each text.  ``digits`` has a row for each number: its digits to the right, and a last byte."""
        group = np.cumsum(self._both) - self._both
        at = np.flatnonzero(self._both)
        a_upto, b_upto = np.cumsum(self._in_a)[at], np.cumsum(self._in_b)[at]
        # Tokens stand in the order of groups, those of the first side before those of the second.
        place_a = np.arange(len(self._a)) + np.concatenate(([0], b_upto))[group[self._in_a]]
        place_b = np.arange(len(self._b)) + a_upto[group[self._in_b]]
        written = np.empty((len(self._a) + len(self._b), digits.shape[1]), np.uint8)
        written[place_a], written[place_b] = digits[self._a], digits[self._b]
        written[place_a[a_upto - 1], -1] = ord("|")
        written[place_b[b_upto - 1], -1] = ord(";")
        used = written != 0
        ends = np.cumsum(np.concatenate(([0], used.sum(axis=1))))
        tokens = np.cumsum(self._per_text(self._in_a) + self._per_text(self._in_b))
        text, start = written[used].tobytes(), 0
        for end in ends[tokens].tolist():
            yield text[start : max(end - 1, start)]
            start = end


def _digits(count: int) -> np.ndarray:
    """Row ``n`` holds the decimal digits of ``n``, after zero bytes that fill it up, and a comma."""
    width = len(str(count))
    rows = np.zeros((count, width + 1), np.uint8)
    numbers = np.arange(count)
    for place in range(width):
        shown = (numbers >= 10**place) | (place == 0)
        rows[:, width - 1 - place] = np.where(shown, numbers // 10**place % 10 + ord("0"), 0)
    rows[:, -1] = ord(",")
    return rows


class Block:
    """Documents of one task whose records are written together."""

    def __init__(self, number: int, a_ids: int, b_bits: int, parts: int):
        self.number, self.slots, self.links = number, 0, 0
        self._records: list[np.ndarray] = []
        self._b_bits, self._parts, self._stride = b_bits, parts, -(-a_ids // parts)

    def add(self, found: Aligned) -> np.ndarray:
        """Take up the links of some documents; returns the documents' slots."""
        slots = self.slots + np.arange(len(found.n_links))
        # Ids are dealt over the parts in turn; within a part they ascend.
        a = found.link_a.astype(np.int64)
        pair = ((a % self._parts * self._stride + a // self._parts) << self._b_bits) | found.link_b
        records, times = np.unique((pair << SLOT_BITS) | np.repeat(slots, found.n_links), return_counts=True)
        self._records.append(np.stack((records, times)))
        self.slots += len(slots)
        self.links += len(pair)
        return slots

    def runs(self) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        """For each part: its pairs, in how many documents each stands, and these documents' slots and links."""
        records, times = np.concatenate([np.zeros((2, 0), np.int64), *self._records], axis=1)
        order = np.argsort(records, kind="stable")
        records, times = records[order], times[order]
        bounds = np.searchsorted(records, (np.arange(self._parts + 1) * self._stride) << (self._b_bits + SLOT_BITS))
        for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                pairs, n_docs = np.unique(records[start:end] >> SLOT_BITS, return_counts=True)
                slots = records[start:end] & ((1 << SLOT_BITS) - 1)
                yield part, *map(squeezed, (pairs, n_docs, slots, times[start:end]))


def _encoded(texts: Iterable[str | None], encode_a: ByteEncoder, encode_b: PieceEncoder) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Both sides' ids of each text after a space, and its bytes; none where a side's bytes are not the text's."""
    none = np.zeros(0, np.uint32)
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a, b = (encode_a(f" {text}"), encode_b(text)) if text else (none, none)
        same = all(b"".join(map(side.tokens.__getitem__, ids.tolist())) == whole for side, ids in ((encode_a, a), (encode_b, b)))
        yield (a, b, len(whole)) if same else (none, none, 0)


def _blocks(docs: DataFrame, byte_file: str, piece_file: str, key_type: str, digest: bool, parts: int, block_links: int) -> DataFrame:
    def align(batches):
        encode_a, encode_b = ByteEncoder(byte_file), PieceEncoder(piece_file)
        a_bytes, b_bytes = (np.array([*map(len, e.tokens)]) for e in (encode_a, encode_b))
        digits = _digits(max(len(a_bytes), len(b_bytes)))
        schema = None

        def new_block(number: int) -> Block:
            return Block(number, len(a_bytes), len(b_bytes).bit_length(), parts)

        def table(rows: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)

        def written(block: Block) -> Iterator[pa.RecordBatch]:
            for part, pairs, n_docs, slots, links in block.runs():
                yield table(1, block=[block.number], part=[part], pairs=[pairs], n_docs=[n_docs], slots=[slots], links=[links])

        block = new_block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            schema = schema or _arrow_schema(batch.schema.field(0).type)
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                a, b, sizes = zip(*_encoded(some.column(1).to_pylist(), encode_a, encode_b))
                found = Aligned(np.concatenate(a), np.concatenate(b), a_bytes, b_bytes, np.array(sizes))
                groups = [(hashlib.sha256(g).hexdigest() if g and digest else g.decode()) for g in found.groups(digits)]
                yield table(some.num_rows, block=[block.number] * some.num_rows, slot=block.add(found), doc_id=some.column(0),
                            groups=groups, **dict(zip(COUNTS, found.counts())))
                if block.links >= block_links or block.slots + 500 > 1 << SLOT_BITS:
                    yield from written(block)
                    block = new_block(block.number + 1)
        if block.slots:
            yield from written(block)

    short_batches()
    return docs.mapInArrow(align, ROWS.format(key=key_type))


def _arrow_schema(key: pa.DataType) -> pa.Schema:
    return pa.schema([("block", pa.int64()), ("slot", pa.int64()), ("doc_id", key), *[(c, pa.int64()) for c in COUNTS],
                      ("groups", pa.string()), ("part", pa.int32()), *[(c, pa.binary()) for c in RUN]])


def _entries(pairs: bytes, n_docs: bytes, step: int = 4096) -> Iterator[tuple[int, int]]:
    pairs, n_docs = unsqueezed(pairs), unsqueezed(n_docs)
    for at in range(0, len(pairs), step):
        yield from zip(pairs[at : at + step].tolist(), n_docs[at : at + step].tolist())


def _merge(runs: pa.Table) -> pa.Table:
    """One run from a few: a heap holds the next pair of each, and equal pairs add up."""
    opened = map(_entries, runs["pairs"].to_pylist(), runs["n_docs"].to_pylist())
    pairs, counts = [], []
    for pair, same in groupby(heapq.merge(*opened), itemgetter(0)):
        pairs.append(pair)
        counts.append(sum(n for _, n in same))
    out = [runs["part"][:1], runs["heap"][:1], pa.array([squeezed(np.array(pairs))]), pa.array([squeezed(np.array(counts))])]
    return pa.table(out, names=["part", "heap", "pairs", "n_docs"])


def _counted(runs: DataFrame, heaps: int, fan_in: int) -> DataFrame:
    """One run for each part with every pair's number of documents."""
    while True:
        merged = runs.select("part", "heap", "pairs", "n_docs").groupBy("part", "heap").applyInArrow(_merge, "part int, heap long, pairs binary, n_docs binary")
        runs = stored(merged, "merged-runs")
        if heaps == 1:
            return runs
        heaps = -(-heaps // fan_in)
        runs = runs.withColumn("heap", F.floor(F.col("heap") / fan_in))


def _contributions(b_bits: int):
    """What the documents of some runs get from the counts of their part."""

    def contribute(runs: pa.Table, counted: pa.Table) -> pa.Table:
        pairs, counts = (unsqueezed(counted[c][0].as_py()) for c in ("pairs", "n_docs"))
        first = np.flatnonzero(np.diff(pairs >> b_bits, prepend=-1))
        best = counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
        out = [[], [], [], []]
        for block, *packed in zip(*(runs[c].to_pylist() for c in ("block", "pairs", "n_docs", "slots", "links"))):
            own, n_docs, slots, links = map(unsqueezed, packed)
            at = np.repeat(np.searchsorted(pairs, own), n_docs)
            documents, place = np.unique(slots, return_inverse=True)
            n_best, count_sum = np.zeros((2, len(documents)), np.int64)
            np.add.at(n_best, place, links * best[at])
            np.add.at(count_sum, place, links * counts[at])
            for column, values in zip(out, (np.full(len(documents), block), documents, n_best, count_sum)):
                column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["block", "slot", "n_best", "count_sum"])

    return contribute


def align(
    docs: DataFrame,
    byte_file: str | None = None,
    piece_file: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    digest: bool = False,
    parts: int = PARTS,
    fan_in: int = FAN_IN,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Align two tokenizations of every text, each made after a leading space.

    One row per document: ``doc_id``, numbers of tokens (``n_a``, ``n_b``),
    groups and links, ``groups`` as text (``a1,a2|b1;a3|b2,b3``; with ``digest``
    its SHA-256), ``n_best`` (links whose pair stands in as many documents as
    any pair of its first id) and ``count_sum`` (that number of documents, summed
    over links).  The files are a byte-level BPE vocabulary and a sentence-piece
    model, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names; every executor must be able to read them.

    A text that is NULL or empty, or that a side's tokens do not spell exactly,
    has no tokens: its numbers are 0 and its groups are empty.  Repeated rows
    are documents of their own.  Extra columns are ignored, and an empty table
    gives no rows.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    b_bits = len(PieceEncoder(piece_file).tokens).bit_length()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    found = stored(_blocks(rows, byte_file, piece_file, key_type, digest, parts, block_links), "aligned")
    documents = found.where("part IS NULL").select("block", "slot", "doc_id", *COUNTS, "groups")

    # Blocks are dealt over heaps of about ``fan_in``, so no task gets all runs of a part.
    runs = found.where("part IS NOT NULL")
    heaps = max(1, -(-runs.agg(F.count_distinct("block")).first()[0] // fan_in))
    runs = runs.withColumn("heap", F.pmod(F.xxhash64("block"), F.lit(heaps)))
    counted = _counted(runs, heaps, fan_in).withColumn("heap", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(heaps - 1).cast("long"))))
    sums = runs.groupBy("part", "heap").cogroup(counted.groupBy("part", "heap")).applyInArrow(
        _contributions(b_bits), "block long, slot long, n_best long, count_sum long")
    sums = sums.groupBy("block", "slot").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return documents.join(sums, ["block", "slot"], "left").select(
        "doc_id", *COUNTS, "groups", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))
