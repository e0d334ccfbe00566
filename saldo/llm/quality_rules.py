"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds on text statistics that picks out low-quality documents.  It grows
on two thirds of the labelled documents, one threshold at a time by information
gain, is pruned on the other third, and the documents it covers are set aside
before the next rule is learned.  Each step counts labels per statistic and
threshold in Spark, so the driver only sees a small table of counts.  The
finished list is an ordered conditional Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from saldo.llm.common import SPACE_RUN, bind, stored

REPEAT_WINDOW = 8

# What rules may test: shares that do not depend on a document's length.
FEATURES = {
    "symbol_share": lambda c: c["n_symbols"] / c["word_chars"],
    "mark_share": lambda c: c["n_marks"] / c["word_chars"],
    "upper_share": lambda c: c["n_upper"] / c["word_chars"],
    "word_length": lambda c: c["word_chars"] / c["n_words"],
    "duplicate_line_share": lambda c: c["n_dup_lines"] / c["n_lines"],
    "repeat_share": lambda c: c["n_repeat_words"] / c["n_words"],
    "distinct_share": lambda c: c["n_distinct_words"] / c["n_words"],
}


@dataclass(frozen=True)
class Condition:
    """``feature >= cuts[n - 1]`` when ``above``, else ``feature < cuts[n - 1]``."""

    feature: str
    cut: float
    n: int
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= F.lit(self.cut) if self.above else value < F.lit(self.cut)

    def interval_column(self) -> Column:
        """The same condition on the number of the interval between cuts that the value lies in."""
        return F.col(self.feature) >= self.n if self.above else F.col(self.feature) < self.n


Rule = tuple[Condition, ...]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Windows are compared by hash.  Texts without a repeated window, found by
    one hash set, skip the sort that locates the repeats.
    """
    window = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, REPEAT_WINDOW)]),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, j: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, j + 1) - at, F.lit(REPEAT_WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, j: (F.coalesce(F.get(ordered, j + 1)["h"] == w["h"], F.lit(False)))
            | (F.when(j > 0, F.get(ordered, F.greatest(j - 1, F.lit(0)))["h"] == w["h"]).otherwise(F.lit(False))),
        )
        return bind(F.array_sort(F.transform(twice, lambda w: w["i"])), covered)

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(ordered, repeats))

    return bind(window, count).cast("long")


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text: one row per row of ``docs``, NULL texts counted as empty."""
    read = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(F.translate(line, "\t\r\x0b\x0c", "    ")) != "")
    split = read.select(
        "doc_id",
        F.array_remove(F.split("_text", SPACE_RUN), "").alias("_words"),
        lines.alias("_lines"),
        F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("_text", r"[^!?.,:;]+", "")).cast("long").alias("n_marks"),
        F.char_length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("long").alias("n_upper"),
    )
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    return hashed.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_hashes")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct_words"),
        "n_marks",
        "n_upper",
    )


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the shares that rules test; a share of nothing is 0."""
    col = {c: F.col(c) for c in statistics.columns}
    return statistics.select("*", *[F.when(F.col("n_words") > 0, f(col)).otherwise(F.lit(0.0)).alias(n) for n, f in FEATURES.items()])


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Information gain of narrowing a rule to ``bad`` and ``good`` documents."""
    if bad <= 0:
        return -1.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _label_counts(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Row]:
    """How many rows, and how many bad ones, lie in each interval of each statistic."""
    numbers = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("n")) for n in cuts]))
    return rows.select("bad", "count", numbers.alias("at")).groupBy("at").agg(F.sum(F.col("bad") * F.col("count")).alias("bad"), F.sum("count").alias("all")).collect()


def _best_condition(counts: list[Row], cuts: dict[str, list[float]], refused: set[tuple[str, bool]]) -> Condition | None:
    """The threshold with the highest gain, from label counts per statistic and interval.

    Statistics are not tried in the directions (``above``) that are ``refused``.
    """
    best, best_gain = None, 1e-9
    for name, points in cuts.items():
        own = {r["at"]["n"]: (r["bad"], r["all"] - r["bad"]) for r in counts if r["at"]["feature"] == name}
        all_bad, all_good = (sum(v[i] for v in own.values()) for i in (0, 1))
        if not all_bad:
            return None
        for n, cut in enumerate(points, start=1):
            bad, good = (sum(v[k] for at, v in own.items() if at >= n) for k in (0, 1))
            for above, b, g in ((True, bad, good), (False, all_bad - bad, all_good - good)):
                gain = _gain(b, g, all_bad, all_good)
                if gain > best_gain and (name, above) not in refused:
                    best, best_gain = Condition(name, cut, n, above), gain
    return best


def _interval(feature: str, cuts: list[float]) -> Column:
    return F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col(feature)))


def _met(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule))


def _met_intervals(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.interval_column() for c in rule), F.lit(True))


def _cuts(labelled: DataFrame, cut_points: int) -> dict[str, list[float]]:
    """Candidate thresholds per statistic, in order.

    They are quantiles over all rows and over the bad rows, so that rare junk
    has thresholds of its own, and the least value above each common one, such
    as the first share above 0.
    """
    shares = [(i + 1) / (cut_points + 1) for i in range(cut_points)]
    rows = {"all": lambda n: F.col(n), "bad": lambda n: F.when(F.col("bad") == 1, F.col(n))}
    found = labelled.agg(*[F.percentile_approx(of(n), shares, 10_000).alias(f"{k}_{n}") for n in FEATURES for k, of in rows.items()]).first()
    quantiles = {n: [found[f"{k}_{n}"] or [] for k in rows] for n in FEATURES}
    common = [(n, v) for n, lists in quantiles.items() for v in sorted({v for q in lists for v in q if q.count(v) > 1})]
    above = labelled.agg(*[F.min(F.when(F.col(n) > v, F.col(n))) for n, v in common]).first() if common else ()
    cuts = {n: {v for q in lists for v in q} for n, lists in quantiles.items()}
    for (n, _), v in zip(common, above):
        cuts[n] |= {v} - {None}
    return {n: sorted(points) for n, points in cuts.items() if points}


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, cut_points: int = 24, min_precision: float = 0.9, min_seen: int = 3
) -> list[Rule]:
    """Learn an ordered list of rules that pick out rows with ``bad`` = 1.

    ``labelled`` has the statistics of :data:`FEATURES`, ``doc_id`` and ``bad``
    (0 or 1).  A rule is kept only if at least ``min_precision`` of what it
    covers in the pruning third is bad, and at least ``min_seen`` rows, since
    one or two may be bad by chance.  After a refused rule the next best one
    that begins with another statistic or direction is tried, until none
    gains anything.  Without bad labels the list is empty.
    """
    cuts = _cuts(labelled, cut_points)
    if not cuts:
        return []
    # From here on a row is its label and, per statistic, the number of cuts at or below its value.
    numbered = stored(
        labelled.select(
            "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"),
            *[_interval(n, points).alias(n) for n, points in cuts.items()],
        ).groupBy("bad", "prune", *cuts).count(),
        "intervals",
    )
    rules: list[Rule] = []
    refused: set[tuple[str, bool]] = set()
    left = numbered
    # Refused rules leave the same rows, so their counts are taken once.
    first = _label_counts(left.where(~F.col("prune")), cuts)
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            counts = _label_counts(left.where(~F.col("prune") & _met_intervals(rule)), cuts) if rule else first
            found = _best_condition(counts, cuts, set() if rule else refused)
            if not found:
                break
            rule += (found,)
        if not rule:
            break
        # Prune to the shortest start of the rule that is worth most on documents it has not seen.
        starts = [rule[: i + 1] for i in range(len(rule))]
        covered = [F.sum(F.when(_met_intervals(s), F.col("count") * x)) for s in starts for x in (F.col("bad"), F.lit(1))]
        seen = [n or 0 for n in left.where("prune").agg(*covered).first()]
        bad, total = seen[::2], seen[1::2]
        best = max(range(len(starts)), key=lambda i: ((2 * bad[i] - total[i]) / max(total[i], 1), -i))
        if total[best] < min_seen or bad[best] < min_precision * total[best]:
            refused.add((rule[0].feature, rule[0].above))
            continue
        rules.append(starts[best])
        refused = set()
        left = left.where(~_met_intervals(starts[best]))
        first = _label_counts(left.where(~F.col("prune")), cuts)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that a row meets, from 1; NULL if none does."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, start=1))):
        out = F.when(_met(rule), F.lit(n)).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality") -> DataFrame:
    """Statistics of every document and ``kept``: false if a base check or a learned rule rejects it.

    The base checks reject texts under 20 words and texts with over 30% of
    their words in repeated windows.  ``rule`` is the number of the learned
    rule that rejects.  ``labels`` gives ``quality`` 1 or 0 per ``key``; other
    values are ignored.  NULL and empty texts have no words and fail the base
    checks.  Repeated rows get the same verdict.  An empty table gives no rows,
    and without labels only the base checks decide.
    """
    rows = with_features(stored(text_statistics(docs, key, text), "statistics"))
    known = labels.where(F.col(quality).isin(0, 1)).select(F.col(key).alias("doc_id"), (1 - F.col(quality)).cast("long").alias("bad"))
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    learned = stored(rows.where(~failed).join(known, "doc_id").select("doc_id", "bad", *FEATURES), "labelled")
    verdict = first_rule(learn_rules(learned))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict.isNull()).alias("kept"), verdict.alias("rule"),
    )
