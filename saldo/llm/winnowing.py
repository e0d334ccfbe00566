"""Benchmark passages inside documents, found by winnowing.

A stretch of words that a document shares with a benchmark item is found by few
hashes.  Of all runs of words inside a window, the one with the least hash stands
for the window, and neighbouring windows mostly agree on it.  Equal windows
choose equal hashes, so every shared stretch as long as a window meets in a join
of the chosen ones.  Each meeting is then extended: all windows that the hash
stands for are compared word by word with those of the items.

Items shorter than a window are searched whole, with windows of their length.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.common import bind, stored

WINDOW_WORDS = 10
# Benchmark hashes sent to every task at once, about 50 MB.  More of them take more passes over the documents.
BLOCK_HASHES = 1_000_000
# Words are digits, letters a to z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"
# Characters beyond ASCII that have a lower-case form, or are too new for the pattern search to know.
_OTHER_CAPITALS = r"[[^\x00-\x7F]&&[\p{IsUppercase}\p{Lt}\p{Cn}]]"


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(_OTHER_CAPITALS), slow).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The words of a text in lower case; NULL has none."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _over_neighbours(values: Column, count: int, combine) -> Column:
    """``combine`` over each element and the ``count - 1`` after it."""
    if count == 1:
        return F.transform(values, lambda x: combine(x, x))

    def combined(all_values: Column) -> Column:
        starts = F.slice(all_values, F.lit(1), F.greatest(F.size(all_values) - (count - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: combine(x, *[F.get(all_values, i + n) for n in range(1, count)]))

    return bind(values, combined)


def window_hashes(hashed_words: Column, window: int) -> Column:
    """The hash that stands for each window: the least over its runs of just over half its words."""
    run = window // 2 + 1
    return _over_neighbours(_over_neighbours(hashed_words, run, F.xxhash64), window - run + 1, F.least)


def _chosen(hashed_words: Column, window: int) -> Column:
    """Hashes that stand for windows, each with its first window and the one after its last."""

    def changes(hashes: Column) -> Column:
        new = F.transform(hashes, lambda x, i: F.when((i == 0) | (x != F.get(hashes, i - 1)), F.struct(x.alias("hash"), i.alias("first"))))
        return bind(F.array_compact(new), lambda found: F.transform(found, lambda x, i: F.struct(
            F.lit(window).alias("window"), x["hash"].alias("hash"), x["first"].alias("first"),
            F.coalesce(F.get(found, i + 1)["first"], F.size(hashes)).alias("next"))))

    return bind(window_hashes(hashed_words, window), changes)


def _hashed(text_words: Column) -> Column:
    return F.transform(text_words, lambda w: F.xxhash64(w))


def _window_text(text_words: Column, first: Column, window: Column) -> Column:
    return F.array_join(F.slice(text_words, first + 1, window), " ")


def _starts(first: Column, after: Column) -> Column:
    return F.sequence(first.cast("int"), (after - 1).cast("int"))


def _extended(read: DataFrame, wanted: DataFrame) -> DataFrame:
    """The windows of documents that wanted hashes stand for: row, first, window and passage.

    The hashes come to the documents, whose words are then at hand and need not be shuffled.
    """
    # The plain ``inline`` would first test for empty arrays, and compute them twice for that.
    met = read.select("row", "words", F.inline_outer("chosen")).join(F.broadcast(wanted), ["window", "hash"])
    windows = met.select("row", "words", "window", F.explode(_starts(F.col("first"), F.col("next"))).alias("first"))
    return windows.select("row", "first", "window", _window_text(F.col("words"), F.col("first"), F.col("window")).alias("passage"))


def _covered(spans: Column) -> Column:
    """Number of words inside any of the spans, which ascend by their first word."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, span: Column) -> Column:
        end = (span["first"] + span["window"]).cast("int")
        new = F.greatest(end - F.greatest(seen["reach"], span["first"]), F.lit(0))
        return F.struct(F.greatest(seen["reach"], end).alias("reach"), (seen["words"] + new).alias("words"))

    return F.aggregate(spans, start, add, lambda seen: seen["words"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Words of each document that stand in a passage of ``window`` words which a benchmark item has too.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside such
    passages), ``spans`` (first word and length of each passage, in order) and
    ``items`` (ids of the items, ascending).  Words are compared in lower case,
    and what stands between them does not count.  An item of fewer words is one
    passage.

    NULL and empty texts have no words.  Repeated rows have a row each with the
    same result.  An item that is repeated counts once, and one without a key
    only marks words.  Extra columns are ignored, and an empty table gives no rows.
    """
    items = benchmark.select(F.col(item_key).alias("item_id"), words(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("window", F.least(F.size("words"), F.lit(window))), "benchmark")
    lengths = sorted(r["window"] for r in items.select("window").distinct().collect())
    if not lengths:
        return docs.select(F.col(key).alias("doc_id"), F.size(words(F.col(text))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<struct<first: int, window: int>>").alias("spans"), F.array().cast(f"array<{benchmark.schema[item_key].dataType.simpleString()}>").alias("items"))
    hashes = F.coalesce(*[F.when(F.col("window") == n, window_hashes(_hashed(F.col("words")), n)) for n in lengths])
    wanted = stored(items.select("window", F.explode(hashes).alias("hash")).distinct(), "benchmark-hashes")
    passages = F.transform(_starts(F.lit(0), F.size("words") - F.col("window") + 1), lambda i: _window_text(F.col("words"), i, F.col("window")))
    passages = stored(items.select("item_id", F.explode(passages).alias("passage")).distinct(), "benchmark-passages")

    # Rows that are equal in key and text share what is found for them.
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("row")
    read = docs.select(row, words(F.col(text)).alias("words"))
    chosen = bind(_hashed(F.col("words")), lambda hashed: functools.reduce(F.concat, [_chosen(hashed, n) for n in lengths]))
    read = read.select("row", "words", chosen.alias("chosen"))
    blocks = -(-wanted.count() // BLOCK_HASHES)
    met = [_extended(read, wanted.where(F.pmod("hash", F.lit(blocks)) == n)) for n in range(blocks)]
    same = functools.reduce(DataFrame.unionByName, met).join(passages, "passage").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("first", "window"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    counted = docs.select(F.col(key).alias("doc_id"), row, F.size(words(F.col(text))).cast("long").alias("n_words"))
    found = counted.join(stored(same, "contaminated"), "row", "left")
    spans, item_ids = (F.coalesce(c, F.array().cast(same.schema[c].dataType)) for c in ("spans", "items"))
    return found.select("doc_id", "n_words", _covered(spans).alias("n_hit"), spans.alias("spans"), item_ids.alias("items"))
