"""Operators over whole corpora against brute-force versions on small, made-up rows."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saldo.llm import mixing, packing, sharding, simhash
from saldo.llm.encoders import ByteEncoder

SCHEMA = "doc_id long, text string, source string, size string, slot string"


def _frame(spark, rows):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)


def _components(prints, radius):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {p: top(p) for p in prints}


@pytest.mark.parametrize("limit", [256, 4])
def test_links_miss_no_pair(spark, limit):
    """Chains, stars and dense groups; with the small limit most buckets are dealt again."""
    rng = random.Random(limit)
    prints = set()
    for _ in range(30):
        now = rng.getrandbits(64)
        for _ in range(12):
            prints.add(now - 2**64 if now >> 63 else now)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                now ^= 1 << bit
    prints = sorted(prints)
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"), 3, limit)
    roots = {r["node"]: r["root"] for r in simhash.components(edges).collect()}
    assert {p: roots.get(p, p) for p in prints} == _components(prints, 3)


def test_near_duplicates_of_odd_rows(spark):
    texts = [(5, None), (3, ""), (9, " \n"), (7, "A b C d"), (8, "a B c D"), (8, "a B c D"), (None, "other words here")]
    rows = simhash.near_duplicates(_frame(spark, [(i, t, None) for i, t in texts])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(_frame(spark, [])).count() == 0


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share out by weight again and again until no source is above its limit."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, full, out = share * sum(sizes.values()), set(), {}
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in sizes if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        over = {s for s in sizes if out[s] > most * sizes[s] + 1e-9} - full
        if not over:
            return out
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 300)), rng.choice(["a", "a", "a", "b", "c", "ä", None])) for i in range(300)]
    rows += [(1, "w w w", "tiny"), (1, "w w w", "tiny"), (None, None, "b"), (400, "", "empty")]
    documents, taken = mixing.mix(_frame(spark, rows), block_words=64)
    used = {r["row_no"]: r["n"] for r in taken.groupBy("row_no").agg(F.sum("words").alias("n")).collect()}
    by_source, sizes = collections.Counter(), collections.Counter()
    for d in documents.collect():
        assert used.get(d["row_no"], 0) <= 2 * d["size"]
        by_source[d["source"]] += used.get(d["row_no"], 0)
        sizes[d["source"]] += d["size"]
        target = d["target"]
        assert target == pytest.approx(_targets_of(rows)[d["source"]])
    assert all(abs(by_source[s] - t) <= 1 for s, t in _targets_of(rows).items())
    slots = collections.Counter()
    for t in taken.collect():
        slots[t["slot"]] += t["words"]
    assert max(slots.values()) <= 80
    assert mixing.mix(_frame(spark, []))[0].count() == 0


def _targets_of(rows):
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    return _targets(sizes)


def test_plan_fills_sequences():
    rng = random.Random(6)
    counts = collections.Counter(rng.choice((rng.randint(1, 1024), rng.randint(1, 60), 1024)) for _ in range(5_000))
    filled, placed = collections.defaultdict(list), collections.Counter()
    for n, rank, pieces, sequence, offset in packing.plan(counts, 1024):
        assert rank == placed[n]
        placed[n] += pieces
        for i in range(pieces):
            filled[sequence + i].append((offset, n))
    assert placed == counts
    for parts in filled.values():
        ends = [0]
        for offset, n in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert ends[-1] <= 1024
    assert len(filled) <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_token_ids_equal_those_of_the_reference_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, whole = ByteEncoder(path), Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = ["", " ", "  a", "a  b", "a\n b", "a \n b  c", "x 's 'll <|endoftext|> y", "a\x1c b \x1c c", "tab\t x  \t y ",
             "e\u0301 \u0301 a", "\u0085 b\u00a0 c d\u3000 e", " \u0120 \u0120a b", "abc" * 50_000, "\n" * 200_000 + "x"]
    for text in texts:
        ids = encode(text).tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids
        assert b"".join(encode.tokens[i] for i in ids) == text.encode()


def test_pack_round_trip(spark):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    texts = [None, "", " ", "a  b   c\n d \t e ", "x y", "x y", "<|endoftext|> é ü  ", "it's " * 900, "word\n\n word"]
    rows = packing.pack(_frame(spark, [(i, t, None) for i, t in enumerate(texts)]), end_id=2, length=64).collect()
    found, places = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(found[r["doc_id"]])
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert dict(found) == {i: encoder.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert all(sum(n for _, n in p) <= 64 for p in places.values())
    assert packing.pack(_frame(spark, [])).count() == 0


def test_shards(spark):
    rows = [(i, None, None) for i in range(3_000)] + [(7, "again", None), (None, None, None)]
    grown = sharding.shard_of(F.col("doc_id"), sharding.even_tree(25)).alias("grown")
    placed = sharding.place(_frame(spark, rows), "doc_id", sharding.even_tree(24), grown).collect()
    assert all(r["grown"] in (r["shard"], 24) for r in placed)
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.5 * len(rows) / 24
    assert sharding.place(_frame(spark, []), "doc_id", sharding.even_tree(24)).count() == 0


def test_changed_weight_moves_documents_only_to_and_from_its_subtree(spark):
    before = [[[1, 1], [1, 1]], [[1, 1], [1, 1]]]
    after = [[[1, 3], [1, 1]], [[1, 1], [1, 1]]]
    rows = spark.range(4_000).select(sharding.shard_of(F.col("id"), before).alias("a"), sharding.shard_of(F.col("id"), after).alias("b")).collect()
    shares = collections.Counter(r["b"] for r in rows)
    assert shares[1] == pytest.approx(1_200, rel=0.15)
    # What enters the region or rack is dealt inside it; nothing moves between other subtrees.
    assert all(r["b"] < 4 for r in rows if r["a"] != r["b"])


def test_pipeline_over_odd_documents(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "Some words", None, "a", 10), (2, "12 !?", None, "a", 5), (3, None, None, "a", 0), (4, "слово", None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, corpus_pipeline.identify_language(spark, docs, "").collect())) == [rows[0], rows[3]]


def test_pipeline_stages_keep_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    named = corpus_pipeline.identify_language(spark, docs, small)
    assert named.columns == corpus_pipeline.COLUMNS and named.count() == docs.count()
    kept = corpus_pipeline.drop_near_duplicates(spark, named, small)
    found = simhash.near_duplicates(docs)
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[0] for r in found.select("component_id").collect()}
    mixed = corpus_pipeline.mix_sources(spark, kept, small)
    words = lambda df: df.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words(mixed) == pytest.approx(1.5 * words(kept), rel=0.001)
