"""Two tokenizations of made-up texts aligned byte by byte, against a plain version that looks at every pair of tokens."""

import collections
import hashlib
import os
import random

import pytest

from saldo.llm import queries
from saldo.llm.alignment import align
from saldo.llm.encoders import ByteEncoder, PieceEncoder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


def _spans(encode, ids):
    end = 0
    for i in ids:
        start, end = end, end + len(encode.tokens[i])
        yield int(i), start, end


def _plain(texts):
    """Rows of COLUMNS for ``(doc_id, text)``, in order."""
    encode_a, encode_b = ByteEncoder(FILES[0]), PieceEncoder(FILES[1])
    found, meet = [], collections.Counter()
    for _, text in texts:
        a, b = ([*_spans(encode_a, encode_a(" " + text))], [*_spans(encode_b, encode_b(text))]) if text and "▁" not in text else ([], [])
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(cuts), links, ";".join(map("|".join, groups))))
        meet.update(set(links))
    highest = collections.Counter()
    for (i, _), n in meet.items():
        highest[i] = max(highest[i], n)
    return [(key, a, b, n, len(links), groups, sum(meet[x] == highest[x[0]] for x in links), sum(meet[x] for x in links))
            for (key, _), (a, b, n, links, groups) in zip(texts, found)]


def _texts():
    rng = random.Random(5)
    words = ["the", "unbelievable", "naïve", "Straße", "слово", "日本語", "12345", "don't", "\n", "  ", "\t", "🙂", "é", "</s>", "<|endoftext|>", "xqzw"]
    made = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    return list(enumerate([None, "", " ", "a ▁ b", "a\0b", "the the the", "the the the", *made]))


@pytest.mark.parametrize("limits", [{}, {"parts": 3, "fan_in": 2, "block_links": 50}])
def test_alignment_equals_the_plain_version(spark, limits):
    """With the small limits there are many blocks, so runs are merged more than once."""
    texts = [*_texts(), (3, "the same key"), (None, "no key")]
    rows = [(key, text, "x", 1) for key, text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, part int").repartition(5)
    got = collections.Counter(map(tuple, align(docs, **limits).select(*COLUMNS).collect()))
    assert got == collections.Counter(_plain(texts))


def test_empty_table_and_long_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align(empty).count() == 0
    long = spark.createDataFrame([(1, "ab " * 300_000), (2, " " * 300_000)], "doc_id long, text string")
    assert {r["doc_id"]: (r["n_a"] > 0, r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"]) for r in align(long).collect()} == {1: (True, True), 2: (True, True)}


def test_query_gives_the_digest_of_groups(spark, tmp_path):
    texts = _texts()
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    want = {(*r[:5], hashlib.sha256(r[5].encode()).hexdigest() if r[5] else "", *r[6:]) for r in _plain(texts)}
    got = queries.align_tokens(spark, str(tmp_path)).select(*COLUMNS[:5], "groups_sha256", *COLUMNS[6:]).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
