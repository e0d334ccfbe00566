"""A hash tree over a corpus, and for every row the proof that leads from its hash to the root.

Rows are the leaves of one tree for each group, in the order of their keys, and
the groups' roots are the leaves of a last tree.  Up to ``FAN`` neighbours become
one node, whose hash covers theirs.  A proof lists, from the leaf up, the hashes
that stand before and after one's own; :func:`folded` recomputes the root from
them.

Proofs are found by pointer jumping.  Every inner node first knows its parent and
the siblings on that step.  It then takes over what the node it points at knows,
so its pointer reaches twice as far, and after a few joins all pointers end at
the root.  Far ancestors have many nodes below them, but are few: the more rows
meet at one key of such a join, the smaller is its other side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.common import stored

FAN = 3
# Number of the tree over the groups' roots; those of the groups are not negative.
TOP = -1
# Stands for the level of a group's root in its name.
SUBROOT = -1
STEPS = "array<struct<before: array<binary>, after: array<binary>>>"


def field_text(value: Column) -> Column:
    """A value in a form that no neighbour can run into: its length in bytes, a colon and the value; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    """Hash (lower-case hex) over the values of a row."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def hex_text(hashes: Column) -> Column:
    """Hashes written one after another."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "")


def proof_text(proof: Column) -> Column:
    """All hashes of a proof from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda s: hex_text(F.concat(s["before"], s["after"]))), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(hex_text(s["before"]), h, hex_text(s["after"])), 256))


def placed(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number the rows of each group in order.

    Adds ``place`` (rows of the group before this one), ``n`` (the group's rows)
    and ``tree`` (a number for the group; groups ascend by it).  Rows are dealt
    over tasks by ranges of both, so a group may hold any share of them.  Only
    the number of rows that a task has of a group is summed.
    """
    by = [*group, *order]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    # The identifier counts the rows of a task and has the task's number in the upper bits.
    dealt = stored(dealt.withColumn("_task", F.shiftright("_id", 33)), "ordered")
    spans = dealt.groupBy(*group, "_task").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group or [F.lit(0)])
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_task").alias("_t"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("n"), F.min("_first").over(whole).alias("tree"),
    )
    same = F.col("_task") == F.col("_t")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return dealt.join(spans, same).select(*rows.columns, (F.col("_id") + F.col("_shift")).alias("place"), "n", "tree")


def _name(tree: Column | str, level: int, place: Column | str) -> Column:
    return F.struct(F.col(tree).alias("tree") if isinstance(tree, str) else tree.alias("tree"), F.lit(level).alias("level"),
                    (F.col(place) if isinstance(place, str) else place).cast("long").alias("place"))


def _levels(nodes: DataFrame, largest: int, top: bool) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, place, n, hash, about), from the lowest up.

    A row is a node with its ``name``, its ``members`` and ``of``, the number of
    nodes on their level.  A lone node keeps its hash on the way up.
    """
    levels = []
    while not levels or largest > 1:
        about = [] if levels else ["about"]
        runs = (nodes.where("n > 1") if levels else nodes).groupBy("tree", F.floor(F.col("place") / FAN).alias("place")).agg(
            F.max("n").alias("of"), F.array_sort(F.collect_list(F.struct("place", "hash", *about))).alias("members"))
        name = _name("tree", len(levels) + 1, "place")
        runs = runs.withColumn("n", F.ceil(F.col("of") / FAN)).select(
            "*", (name if top else F.when(F.col("n") == 1, _name("tree", SUBROOT, F.lit(0))).otherwise(name)).alias("name"),
            F.when(F.col("of") == 1, F.col("members")[0]["hash"]).otherwise(F.unhex(F.sha2(hex_text(F.col("members.hash")), 256))).alias("hash"))
        levels.append(stored(runs, "tree-level"))
        nodes, largest = levels[-1], -(-largest // FAN)
    return levels


def _steps(runs: DataFrame) -> DataFrame:
    """One row per member: itself, its parent's name and the hashes beside it; a lone node takes no step."""
    hashes, at = F.col("members.hash"), F.col("at")
    before, after = F.slice(hashes, F.lit(1), at), F.slice(hashes, at + 2, F.greatest(F.size(hashes) - at - 1, F.lit(0)))
    step = F.array(F.struct(before.alias("before"), after.alias("after"))).cast(STEPS)
    return runs.select("tree", "of", "members", F.col("name").alias("up"), F.posexplode("members").alias("at", "member")).select(
        "tree", "member", "up", F.when(F.col("of") > 1, step).otherwise(F.array().cast(STEPS)).alias("steps"))


def _jumped(links: DataFrame, height: int) -> DataFrame:
    """Links that lead from every node to the root, after as many joins as ``height`` can be halved."""
    reach = 1
    while reach < height:
        ahead = links.select(F.col("node").alias("up"), F.col("up").alias("beyond"), F.col("steps").alias("more"), F.col("subroot").alias("passed"))
        links = stored(links.join(ahead, "up", "left").select(
            "node", F.coalesce("beyond", "up").alias("up"), F.concat("steps", F.coalesce("more", F.array().cast(STEPS))).alias("steps"),
            F.coalesce("subroot", "passed").alias("subroot")), "jumps")
        reach *= 2
    return links


def manifest(rows: DataFrame, values: Sequence[str], key: str = "doc_id", group: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Hashes and proofs of all rows: ``key``, the columns to ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A row's hash covers its ``values``.  Leaves ascend by key, and trees by their
    group, NULL first.  Hashes are lower-case hex, those inside a proof binary.

    Rows of equal keys are leaves of their own, ordered by their hash.  Extra
    columns are ignored, and an empty table gives no rows.
    """
    about = F.struct(F.col(key).alias("key"), F.struct(F.lit(True).alias("_row"), *keep).alias("kept"))
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.unhex(leaf_hash(*map(F.col, values))).alias("hash"), about.alias("about"))
    leaves = placed(leaves, ["group"], ["key", "hash"])
    levels = _levels(leaves, rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0, top=False)

    subroots = levels[0].where("n = 1").select("tree", "hash")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("n = 1").select("tree", "hash"))
    subroots = stored(placed(subroots.withColumnRenamed("tree", "about"), [], ["about"]).withColumn("tree", F.lit(TOP).cast("long")), "subroots")
    upper = _levels(subroots, subroots.count(), top=True)
    root = upper[-1].first()

    # A subroot is named after its own tree. Leaves take their first step below, beside the others of their run.
    links = _steps(upper[0]).select(
        _name(F.col("member.about"), SUBROOT, F.lit(0)).alias("node"), "up", "steps", F.col("member.hash").alias("subroot"))
    for n, level in [*enumerate(levels[1:], 1), *enumerate(upper[1:], 1)]:
        links = links.unionByName(_steps(level).select(
            _name("tree", n, F.col("member.place")).alias("node"), "up", "steps", F.lit(None).cast("binary").alias("subroot")))
    ways = _jumped(stored(links, "links"), len(levels) + len(upper) - 1)
    found = _steps(levels[0]).join(ways.select(F.col("node").alias("up"), F.col("steps").alias("more"), "subroot"), "up")
    return found.select(
        F.col("member.about.key").alias(key), *[F.col(f"member.about.kept.{c}").alias(c) for c in keep],
        F.lower(F.hex("member.hash")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root["hash"].hex() if root else None).alias("root"), F.concat("steps", "more").alias("proof"))
