"""Benchmark passages in made-up documents against a version that looks at every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from saldo.llm.winnowing import ascii_lower, contamination

DOCS = "doc_id long, text string, row string, window int, items string"


def _words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain(docs, items, size):
    rows = []
    for key, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, passage in items:
            wanted = _words(passage)
            n = min(size, len(wanted))
            windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {item} - {None}
        rows.append((key is None, key or 0, len(words), len(hit), sorted(found)))
    return sorted(rows)


@pytest.mark.parametrize("size", [10, 3, 1])
def test_hits_equal_those_of_every_window(spark, size):
    rng = random.Random(size)
    vocabulary = ["the", "The", "a", "été", "ÉTÉ", "x1", "слово", "of", "日本", "z"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_", "--"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 2, 4, 9, 10, 11, 30]))) for i in range(25)] + [(30, None), (31, " .. "), (3, text(12)), (None, text(12))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(70, None), (71, ""), (72, "the " * 50), (None, items[4][1])]
    docs += [(80 + i, f"{text(7)} {passage} {text(5)}") for i, (_, passage) in enumerate(items) if passage] + [docs[5], docs[-1], docs[-1]]
    frame = spark.createDataFrame([(*d, "x", 1, "x") for d in docs], DOCS).repartition(5)
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, hash int")
    got = contamination(frame, benchmark, window=size).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in got) == _plain(docs, items, size)
    assert all(s["first"] + s["window"] <= r["n_words"] for r in got for s in r["spans"])


def test_empty_tables_and_a_long_text(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "word " * 100_000 + "nine one two three four five six seven eight nine ten"), (2, None)], "doc_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, items).sort("doc_id").collect()] == [(100_011, 10, [1]), (0, 0, [])]
    assert {(r["n_hit"], len(r["items"])) for r in contamination(docs, items.limit(0)).collect()} == {(0, 0)}


def test_only_ascii_letters_change_case(spark):
    codes = spark.range(1, 0x110000).where("id NOT BETWEEN 55296 AND 57343").select(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c"))
    upper = F.col("c").between("A", "Z")
    assert codes.where((ascii_lower(F.col("c")) != F.col("c")) != upper).count() == 0
