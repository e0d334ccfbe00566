"""Shard placement by a hierarchical weighted hash tree.

A document descends from the root through a region and a rack to a shard.  At
each level every child draws a hashed number for the document, scaled by the
child's weight, and the smallest draw wins.  A child's draw depends only on
the document, the child's name and its weight, so a change of weights moves
documents only into subtrees that gained weight or out of those that lost it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.common import running_total, stored

# Weights of shards, grouped by rack and region.
Tree = Sequence[Sequence[Sequence[float]]]


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """Regions of ``racks`` x ``per_rack`` equal shards; shards beyond full regions get a region each.

    A tree for one more shard therefore adds a region and changes no weight,
    so documents move only into the new shard, unless the addition completes a
    full region.
    """
    full, rest = divmod(shards, racks * per_rack)
    return [[[1.0] * per_rack] * racks] * full + [[[1.0]]] * rest


def _draw(level: str, node: int | Column, weight: float, key: Column) -> Column:
    """An exponential waiting time with rate ``weight``: of several children, each is first in proportion to its weight."""
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(node) if isinstance(node, int) else node, key), 11)
    return -F.log((hashed + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))


def _first(draws: list[tuple[Column, int]]) -> Column:
    if len(draws) == 1:
        return F.lit(draws[0][1])
    return F.least(*[F.struct(d.alias("t"), F.lit(n).alias("n")) for d, n in draws])["n"]


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard number for ``key``: shards are numbered from 0 through racks and regions in order.

    NULL keys all get the same shard.  Children of weight 0 receive nothing.
    """
    region_choices, region_shards, first = [], [], 0
    for r, racks in enumerate(tree):
        rack_choices, rack_shards = [], []
        for k, weights in enumerate(racks):
            live = [(first + i, w) for i, w in enumerate(weights) if w > 0]
            first += len(weights)
            if live:
                rack_choices.append((_draw("rack", r * 65_536 + k, sum(w for _, w in live), key), k))
                rack_shards.append((k, _first([(_draw("shard", n, w, key), n) for n, w in live])))
        if rack_choices:
            total = sum(w for weights in racks for w in weights if w > 0)
            region_choices.append((_draw("region", r, total, key), r))
            region_shards.append((r, _pick(_first(rack_choices), rack_shards)))
    if not region_choices:
        raise ValueError("the tree has no shard with a positive weight")
    return _pick(_first(region_choices), region_shards)


def _pick(choice: Column, results: list[tuple[int, Column]]) -> Column:
    """The result that belongs to the chosen child; only that branch is computed."""
    if len(results) == 1:
        return results[0][1]
    out = F.when(choice == results[0][0], results[0][1])
    for n, result in results[1:]:
        out = out.when(choice == n, result)
    return out


def place(docs: DataFrame, key: str, tree: Tree, *details: Column, name: str = "shard") -> DataFrame:
    """``key``, ``details``, the shard and the row's slot in its shard, gapless from 0.

    Rows with equal keys share a shard and get slots of their own.  Extra
    columns of ``docs`` are left out unless named in ``details``.  An empty
    table gives no rows.
    """
    rows = stored(docs.select(key, *details, shard_of(F.col(key), tree).alias(name)), "shards")
    return running_total(rows, [name], [key], "slot")
