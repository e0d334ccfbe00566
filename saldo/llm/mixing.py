"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``i`` has the point ``frac(i * golden
ratio)``, and the source whose interval of cumulative target weights holds the
point fills the slot, so each source is spread evenly over the whole mix.
Every source's documents stand in a shuffled, circular stream of words that is
cut into blocks of equal length; the source's slots take its blocks in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.common import WORD, running_total, stored

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024


def word_count(text: Column) -> Column:
    """Words in a text as LONG; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """One row per source: its size, weight and target size in the mix.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all sizes by weight.  A target ends at ``most_repeats``
    times its source's size; what it leaves is shared again by weight until no
    target is above.  That is the level ``t`` at which the targets ``min(most *
    size, weight * t)`` add up, found by one pass over the sources ordered by
    how early they reach their limit.  The result has one row per source, and
    one task orders these rows; documents are aggregated before.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    capped = ranked.select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most_repeats))).alias("_cap")
    ).withColumn("_full_at", F.col("_cap") / F.col("weight"))
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    leveled = (
        capped.withColumn("_caps_before", F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_wanted", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("_level", (F.col("_wanted") - F.col("_caps_before")) / F.col("_weight_left"))
        # The first source that the level does not fill sets the level for all; NULL: every source is full.
        .withColumn("_final", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(whole)["_level"])
    )
    target = F.coalesce(F.least(F.col("_cap"), F.col("weight") * F.col("_final")), F.col("_cap"))
    return leveled.select("source", "source_size", "weight", target.alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: ``slot``, ``source``, ``turn`` (the slot's rank in its source, from 0).

    A source whose share is too small for any point of the sequence gets one
    slot at the end.  Sources with a target of 0 get none.
    """
    spark = targets.sparkSession
    total = Window.partitionBy()
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = (
        targets.where(F.round("target") > 0)
        .withColumn("_all", F.sum("target").over(total))
        .withColumn("_to", F.sum("target").over(upto) / F.col("_all"))
        .withColumn("_from", F.lag("_to", 1, 0.0).over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("_last", F.max("_to").over(total) == F.col("_to"))
    )
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(-(-words // block_words))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1.0).alias("_point"))
    # Intervals and points meet in cells of the unit interval, an equality join; a cell holds few interval ends.
    grid = 1024
    cells = shares.select("source", "_from", "_to", "_last", F.explode(
        F.sequence(F.floor(F.col("_from") * grid), F.least(F.floor(F.col("_to") * grid), F.lit(grid - 1)))).alias("_bin"))
    hit = points.withColumn("_bin", F.floor(F.col("_point") * grid)).join(cells, "_bin").where(
        (F.col("_point") >= F.col("_from")) & ((F.col("_point") < F.col("_to")) | F.col("_last"))
    ).select("slot", "source")
    seen = hit.select(F.col("source").alias("_s")).distinct()
    unseen = shares.join(seen, F.col("source").eqNullSafe(F.col("_s")), "left_anti").select(
        (F.lit(slots) + F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("long").alias("slot"), "source"
    )
    return _turns(stored(hit.unionByName(unseen), "slots"))


def _turns(slots: DataFrame, span: int = 65_536) -> DataFrame:
    """Rank each source's slots in slot order, by stretches of ``span`` slots, so that no task ranks a whole source."""
    parts = slots.withColumn("_part", F.floor(F.col("slot") / span))
    counts = parts.groupBy("source", "_part").count()
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    inner = parts.withColumn("_inner", F.row_number().over(Window.partitionBy("source", "_part").orderBy("slot")) - 1)
    return inner.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p"))).select(
        "slot", "source", (F.col("_inner") + F.col("_offset")).alias("turn")
    )


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents.

    Returns two tables.  The first has one row per document: ``doc_id``,
    ``size`` (words), ``source``, ``source_size``, ``target``, ``start`` (the
    document's place in its source's shuffled stream) and ``row_no`` (a number
    of its own).  The second has one row per stretch that a block takes from a
    document: ``row_no``, ``slot`` (place in the mix), ``round`` (of its source,
    from 0), ``skip`` (words of the document before the stretch) and ``words``.

    A source's blocks take exactly its rounded target, at most ``most_repeats``
    rounds through its stream.  NULL and empty texts have size 0 and are never
    taken.  NULL is a source like any other.  Rows with equal keys are
    documents of their own.  Extra columns are ignored.  Reruns give the same
    mix.
    """
    sized = stored(
        docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes"
    )
    targets = stored(source_targets(sized, weights, share, most_repeats), "targets")
    placed = running_total(sized, ["source"], ["doc_id", "size"], "start", F.col("size"))
    by_source = targets.select(F.col("source").alias("_s"), "source_size", "target")
    documents = stored(
        placed.join(by_source, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("row_no", F.monotonically_increasing_id()),
        "stream",
    )

    turns = schedule(targets, block_words)
    blocks_of = turns.groupBy("source").agg(F.count("*").alias("blocks")).select(F.col("source").alias("_s"), "blocks")
    # Where a document lies on each round through its source's stream, cut off at the source's target.
    want = F.round("target").cast("long")
    rounds = F.sequence(F.lit(0), F.greatest(F.ceil(want / F.col("source_size")) - 1, F.lit(0)).cast("int"))
    laid = (
        documents.where((F.col("size") > 0) & (want > 0))
        .join(blocks_of, F.col("source").eqNullSafe(F.col("_s")))
        .select("row_no", "source", "blocks", want.alias("want"), "size", "source_size", "start", F.explode(rounds).alias("round"))
        .withColumn("at", F.col("round") * F.col("source_size") + F.col("start"))
        .withColumn("to", F.least(F.col("at") + F.col("size"), F.col("want")))
        .where(F.col("at") < F.col("to"))
    )
    # The target is cut into blocks of `short` words; the first `longer` blocks have a word more.
    short = F.floor(F.col("want") / F.col("blocks"))
    longer = F.col("want") % F.col("blocks")
    begin = lambda block: block * short + F.least(block, longer)
    holding = lambda word: F.when(word < longer * (short + 1), F.floor(word / (short + 1))).otherwise(
        longer + F.floor((word - longer * (short + 1)) / F.greatest(short, F.lit(1)))
    )
    cut = laid.withColumn("block", F.explode(F.sequence(holding(F.col("at")), holding(F.col("to") - 1))))
    first = F.greatest(F.col("at"), begin(F.col("block")))
    last = F.least(F.col("to"), begin(F.col("block") + 1))
    stretches = cut.select("row_no", "source", "block", "round", (first - F.col("at")).alias("skip"), (last - first).alias("words"))
    slots = turns.select(F.col("source").alias("_s"), F.col("turn").alias("_t"), "slot")
    taken = stretches.join(slots, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_t")))
    return documents, taken.select("row_no", "slot", "round", "skip", "words")
