"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints within ``radius`` differing bits are linked.  They are found with
``2 ** (radius + 1) - 1`` bit masks built so that every such pair agrees on all
bits of at least one mask: each bit position has a code of ``radius + 1`` bits,
mask ``v`` keeps the positions whose code has an odd number of bits in common
with ``v``, and for any ``radius`` differing positions some ``v`` keeps none of
them.  No pair is missed and nothing depends on chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saldo.llm.common import stored, text_udf

BITS = 64
# Buckets with more fingerprints than this are dealt again by finer masks.
BUCKET_LIMIT = 256


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``, as a signed integer."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_280):
        part = hashes[at : at + 65_280]
        lanes = np.unpackbits(part.view(np.uint8), bitorder="little").view(np.uint64).reshape(len(part), 8)
        # A byte lane holds sums of up to 255 bits.
        sums = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)]
    return _majority(np.array(hashes, np.uint64))


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = 3) -> DataFrame:
    """Add ``name``: the SimHash of the whole text as LONG.  NULL and wordless texts have 0."""

    @text_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.withColumn(name, fingerprint(F.col(text)))


def covering_masks(kept: int, radius: int) -> tuple[int, ...]:
    """Masks that cover all bit positions outside ``kept``, each joined with ``kept``."""
    free = [i for i in range(BITS) if not kept >> i & 1]
    codes = 2 ** (radius + 1) - 1
    masks = {sum(1 << p for i, p in enumerate(free) if ((i % codes + 1) & v).bit_count() % 2) | kept for v in range(1, codes + 1)}
    return tuple(sorted(masks))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _deal(rows: DataFrame, radius: int) -> DataFrame:
    """Put each fingerprint into one bucket per mask; ``kept`` names the bits its rows already share."""

    def buckets(batches):
        for batch in batches:
            kept, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for own in np.unique(kept):
                member = prints[kept == own]
                masks = np.array([_signed(m) for m in covering_masks(int(own) & (2**BITS - 1), radius)], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(masks, len(member))), pa.array((masks[:, None] & member).ravel()), pa.array(np.tile(member, len(masks)))],
                    names=["mask", "bucket", "print"],
                )

    return rows.select("kept", "print").mapInArrow(buckets, "mask long, bucket long, print long")


def _stars(buckets: list[list[int]], radius: int) -> tuple[list[int], list[int]]:
    """Join the fingerprints of each bucket that are linked directly or through others to the smallest of them."""
    a, b = [], []
    for members in buckets:
        prints = np.sort(np.array(members, np.int64))
        near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= radius
        root = np.arange(len(prints))
        while True:
            lower = np.where(near, root, len(prints)).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        linked = np.flatnonzero(root < np.arange(len(prints)))
        a += prints[linked].tolist()
        b += prints[root[linked]].tolist()
    return a, b


def links(prints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges ``(a, b)`` that connect distinct fingerprints ``print`` exactly as links of ``radius`` bits do.

    Buckets are compared inside, and each yields at most one edge per member.
    A bucket over ``bucket_limit`` is dealt again by masks over the bits that
    its members do not share yet.  Every level halves those bits, so buckets
    end up small however many near copies there are.
    """

    def compare(batches):
        for batch in batches:
            a, b = _stars(batch.column(0).to_pylist(), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    edges, rows = None, prints.select(F.lit(0).cast("long").alias("kept"), "print")
    while rows is not None:
        dealt = _deal(rows, radius)
        shared = stored(dealt.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        small = dealt.join(shared.where(F.col("n") <= bucket_limit).drop("n"), ["mask", "bucket"])
        members = small.groupBy("mask", "bucket").agg(F.collect_list("print").alias("members"))
        found = stored(members.select("members").mapInArrow(compare, "a long, b long").distinct(), "links")
        edges = found if edges is None else edges.unionByName(found)
        large = shared.where(F.col("n") > bucket_limit).drop("n")
        rows = None
        if not large.isEmpty():
            rows = stored(dealt.join(large, ["mask", "bucket"]).select(F.col("mask").alias("kept"), "print").distinct(), "crowded")
    return edges


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``: the smallest node it is connected to.

    Each round hangs a node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until nothing changes; paths of any length shrink in a
    logarithmic number of rounds.  Neighbour lists are never gathered.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "graph")
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "graph")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        after = stored(small.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct(), "graph")
        if after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = after


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (LONG) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.  Equal
    fingerprints are handled once, so copies cost no comparisons.  NULL, empty
    and wordless texts share the fingerprint 0, which is linked like any other.
    Repeated rows are kept and get the same component.  NULL keys never become
    a ``component_id`` unless a component has no other key.  Extra columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"))
    marked = stored(with_fingerprint(rows, "_text", "fingerprint", shingle_words).drop("_text"), "fingerprints")
    prints = stored(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")), "prints")
    root = components(links(prints, radius))
    grouped = prints.join(root, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "root").select("print", "component_id"), "components")
    return marked.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")
