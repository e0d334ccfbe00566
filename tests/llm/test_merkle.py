"""Hashes and proofs of made-up rows against a tree built in plain Python."""

import hashlib
import random

import pytest

from saldo.llm import merkle

VALUES = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree string, place int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _root(hashes):
    """The root over some hashes, and for each of them the hashes beside its way up."""
    ways, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    ways[leaf] += [hashes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        hashes = [_hash(*[hashes[i] for i in run]) for run in runs]
    return hashes[0], ways


def _plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _hash(*map(_field, row[:3]))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_root([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, upper = _root([t[0] for t in trees])
    return sorted((known, key, leaf, subroot, root, "".join(way + above)) for g, (subroot, ways), above in zip(order, trees, upper)
                  for (known, key, leaf), way in zip(sorted(groups[g]), ways))


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [1, 1, 1, 1], [120, 30, 10, 9, 4, 3, 1, 1, 1, 1, 28]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    names = [None, "", "b", "a", "é", "Z", "\U0001f642", "￮", "c", "d", "e"]
    rows = [(rng.randint(-5, 10**6), name, rng.choice([None, "", "text", "naïve\n", "5:text"]), "x", 1) for name, n in zip(names, sizes) for _ in range(n)]
    rows += [rows[0], (None, names[0], "no key", "x", 1)] if sizes[0] > 1 else []
    rng.shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), VALUES, keep=["tree"])
    got = found.select("*", merkle.proof_text(found["proof"]).alias("beside"), merkle.folded(found["leaf"], found["proof"]).alias("folded")).collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"], r["subroot"], r["root"], r["beside"]) for r in got) == _plain(rows)
    assert all(r["folded"] == r["root"] and r["tree"] == "x" for r in got)
    changed = merkle.folded(merkle.leaf_hash(found["doc_id"], found["tree"]), found["proof"])
    assert found.where(changed == found["root"]).count() == 0


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), VALUES).count() == 0
