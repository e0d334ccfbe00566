"""Packing tokenised documents into sequences of fixed length.

The plan is made over the histogram of piece lengths, not over pieces: from
the longest length down, all pieces of one length go into the open sequences
with the least space that still fits them (best fit), whole runs of sequences
at a time.  Pieces then take the planned slots by joining on their rank within
their length.
"""

from __future__ import annotations

import bisect
import os
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.common import short_batches, stored
from saldo.llm.encoders import ByteEncoder

PIECES = "doc_id {key}, piece int, start long, length long, ids binary, part int, nth long"


def pieces(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Token pieces of at most ``length`` ids; a longer document's first piece takes what does not fill a whole one.

    ``part`` is the task that made a piece and ``nth`` the piece's rank among those of its length there.
    """
    key_type = docs.schema[key].dataType.simpleString()
    vocabulary = tokenizer
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = ByteEncoder(vocabulary)
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in _slices(batch):
                out = defaultdict(list)
                keys, texts = part.column(0), part.column(1).to_pylist()
                rows = []
                for row, text in enumerate(texts):
                    ids = encode(text or "").astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    first = (n - 1) % length + 1
                    bounds = [0, *range(first, n + 1, length)]
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        out["piece"].append(i)
                        out["start"].append(a)
                        out["length"].append(b - a)
                        out["ids"].append(ids[4 * a : 4 * b])
                        out["nth"].append(made[b - a])
                        made[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int64())), pa.array(out["piece"], pa.int32()), pa.array(out["start"], pa.int64()),
                     pa.array(out["length"], pa.int64()), pa.array(out["ids"], pa.binary()),
                     pa.array([task] * len(rows), pa.int32()), pa.array(out["nth"], pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "nth"],
                )

    short_batches()
    return docs.select(key, text).mapInArrow(cut, PIECES.format(key=key_type))


def _slices(batch: pa.RecordBatch, rows: int = 200) -> Iterable[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def plan(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[n]`` pieces of ``n`` ids each in sequences of ``length`` ids.

    Returns runs ``(n, rank, pieces, sequence, offset)``: the pieces of length
    ``n`` from ``rank`` on stand at ``offset`` in the sequences from
    ``sequence`` on, one in each.  The work and the result depend on the number
    of different lengths, not on the number of pieces.
    """
    runs, sequences = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> runs (first sequence, count)
    free: list[int] = []  # the free spaces that have runs, ascending

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if not open_runs[space]:
                bisect.insort(free, space)
            open_runs[space].append((first, count))

    for n in sorted(counts, reverse=True):
        rank, left = 0, counts[n]
        while left:
            at = bisect.bisect_left(free, n)
            if at < len(free):
                space = free[at]
                first, count = open_runs[space].pop()
                if not open_runs[space]:
                    free.pop(at)
                offset = length - space
            else:
                # New sequences, as many as the remaining pieces fill.
                space, offset, first = length, 0, sequences
                count = -(-left // (length // n))
                sequences += count
            took = min(count, left)
            runs.append((n, rank, took, first, offset))
            leave(space - n, first, took)
            leave(space, first + took, count - took)
            rank, left = rank + took, left - took
    return runs


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 2,
    length: int = 1024,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``length`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and
    ``offset`` (its place there).  ``tokenizer`` is the path of a byte-level BPE
    file, by default ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names; every executor must be able to read it.

    NULL and empty texts are one id, the end mark.  Repeated rows are packed
    each on their own.  Extra columns are ignored.  An empty table gives no
    rows.  The driver sees one count per piece length.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = stored(pieces(docs, key, text, path, end_id, length), "pieces")
    by_task = stored(cut.groupBy("part", "length").count(), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        [(*r,) for r in plan(counts, length)], "run_length long, run_rank long, run_pieces long, run_sequence long, offset long"
    )
    # A piece's rank in its length: those of earlier tasks, then those before it in its own. Token ids stay where they are.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("part", F.struct("length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("n")).alias("before"))
    before = stored(before.groupBy("part").agg(F.array_sort(F.collect_list("before")).alias("before")).select(
        "part", F.col("before.length").alias("lengths"), F.col("before.n").alias("befores")), "earlier-pieces")
    earlier_pieces = F.get("befores", (F.array_position("lengths", F.col("length")) - 1).cast("int"))
    ranked = cut.join(before, "part").withColumn("rank", earlier_pieces + F.col("nth"))
    place = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("run_rank")) & (F.col("rank") < F.col("run_rank") + F.col("run_pieces"))
    return ranked.join(F.broadcast(runs), place).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("run_sequence") + F.col("rank") - F.col("run_rank")).alias("sequence_id"), "offset"
    )
