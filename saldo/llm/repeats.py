"""Passages that repeat across documents, by hashes of selected stretches.

Of every 25 neighbouring positions, the one whose next 26 words have the
smallest hash is selected.  A passage of 50 words holds such a position wherever
it stands, and its copies hold the same one.  Grouping those hashes finds the
heads that stand in another document too.  Every 50-word window that holds such
a head is then hashed and grouped in turn, which gives the repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.common import short_batches, stored
from saldo.llm.texts import RunHasher, chunks, word_bounds

PASSAGE_WORDS = 50


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def _minimisers(heads: np.ndarray, width: int) -> np.ndarray:
    """Positions that have the smallest head of some ``width`` neighbours; all positions' smallest if there are fewer."""
    width = min(width, len(heads))
    least = _sliding(heads, width, np.minimum)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return np.flatnonzero(_sliding(padded, width, np.maximum) == heads)


class Suffixes:
    """Head hashes and passage hashes of the texts in a column, one text at a time."""

    def __init__(self, passage_words: int):
        self.passage = passage_words
        self.width = passage_words // 2
        self.head = passage_words - self.width + 1
        self._hash = RunHasher()

    def texts(self, column: pa.Array):
        """``(row, word hashes, word starts, word ends)`` for texts that can hold a passage; places count code points."""
        for row, data, offsets in chunks(column):
            starts, ends, bounds = word_bounds(data, offsets)
            words = self._hash(data, starts, ends)
            for i in np.flatnonzero(np.diff(bounds) >= self.passage).tolist():
                own = slice(bounds[i], bounds[i + 1])
                yield row + i, words[own], starts[own] - offsets[i], ends[own] - offsets[i], data[offsets[i] : offsets[i + 1]]

    def runs(self, words: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(words) - length + 1) if at is None else at
        return self._hash(words, at, at + length)


def _shared(rows: DataFrame) -> DataFrame:
    """Hashes that occur in two or more documents, with the first and last of these.

    The result is stored, so that a join with it reads both sides from shuffles
    of their own and can split a hash that very many documents share.
    """
    both = rows.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return stored(both.where("first_doc <> last_doc"), "shared")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """All stretches of ``passage_words`` or more words that also stand in another document.

    One row per stretch: ``doc_id``, ``start`` and ``end`` (code points, end
    exclusive) and ``other_doc``, a document that shares its first words.
    Overlapping repeats are one stretch.  Words are compared exactly, and white
    space counts only as a separator.

    Shorter, NULL and empty texts have no rows, and neither do repeats within
    one document or between rows of equal keys, nor rows with a NULL key.
    Extra columns are ignored, and an empty table gives no rows.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()

    def heads(batches):
        find = Suffixes(passage_words)
        for batch in batches:
            owner, hashes = [], []
            for row, words, *_ in find.texts(batch.column(1)):
                head = find.runs(words, find.head)
                own = np.unique(head[_minimisers(head, find.width)])
                owner.append(np.full(len(own), row))
                hashes.append(own)
            owner, hashes = (np.concatenate([np.zeros(0, t), *x]) for x, t in ((owner, np.int64), (hashes, np.uint64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(hashes.view(np.int64))], names=["doc_id", "hash"])

    short_batches()
    suffixes = stored(rows.mapInArrow(heads, f"doc_id {key_type}, hash long"), "suffixes")
    matched = suffixes.join(_shared(suffixes).select("hash"), "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("heads"))

    def extend(batches):
        find = Suffixes(passage_words)
        for batch in batches:
            known = batch.column(2)
            out = [[], [], [], []]
            for row, words, starts, ends, data in find.texts(batch.column(1)):
                head = find.runs(words, find.head)
                hit = np.isin(head.view(np.int64), known[row].values.to_numpy())
                # Every window that holds a matched head.
                windows = len(words) - passage_words + 1
                reach = np.zeros(len(head) + 1, np.int64)
                at = np.flatnonzero(hit)
                np.add.at(reach, np.maximum(at - find.width + 1, 0), 1)
                np.add.at(reach, at + 1, -1)
                at = np.flatnonzero(np.cumsum(reach)[:windows] > 0)
                places = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                for x, y in zip(out, (np.full(len(at), row), find.runs(words, passage_words, at), places[starts[at]], places[ends[at + passage_words - 1]])):
                    x.append(y)
            owner, hashes, start, end = (np.concatenate([np.zeros(0, t), *x]) for x, t in zip(out, (np.int64, np.uint64, np.int64, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(hashes.view(np.int64)), pa.array(start), pa.array(end)],
                names=["doc_id", "hash", "start", "end"],
            )

    windows = rows.join(matched, "doc_id").select("doc_id", "text", "heads")
    windows = stored(windows.mapInArrow(extend, f"doc_id {key_type}, hash long, start long, end long"), "windows")
    found = windows.join(_shared(windows), "hash").select(
        "doc_id", F.struct("start", "end", F.when(F.col("first_doc") == F.col("doc_id"), F.col("last_doc")).otherwise(F.col("first_doc")).alias("other")).alias("w")
    )

    def merge(batches):
        for batch in batches:
            owner, out = [], [[], [], []]
            for row, found_windows in enumerate(batch.column(1)):
                w = found_windows.values.flatten()
                start, end, other = (x.to_numpy(zero_copy_only=False) if i < 2 else x for i, x in enumerate(w))
                order = np.lexsort((end, start))
                start, end = start[order], np.maximum.accumulate(end[order])
                first = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                last = np.concatenate((first[1:], [len(start)])) - 1
                owner += [row] * len(first)
                out[0] += start[first].tolist()
                out[1] += end[last].tolist()
                out[2] += other.take(pa.array(order[first])).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], batch.column(0).type)],
                names=["doc_id", "start", "end", "other_doc"],
            )

    gathered = found.groupBy("doc_id").agg(F.collect_list("w").alias("windows"))
    return gathered.mapInArrow(merge, f"doc_id {key_type}, start long, end long, other_doc {key_type}")
