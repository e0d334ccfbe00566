"""Personal data in texts, by patterns and weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms.  Looser patterns propose further spans, such as
spelled-out addresses and national phone numbers.  Several labelers vote on
every span: its form, lists of known names and prefixes, the words around it
and what it touches.  Expectation-maximisation estimates from all votes how
reliable each labeler is, and a classifier trained on the resulting
probabilities decides about the proposed spans.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.common import stored, text_udf

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "gazetteer", "context", "edges")
SPAN = "struct<start:int,kind:int,end:int,proposed:boolean," + ",".join(f"{v}:int" for v in LABELERS) + ">"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms, proposed to the classifier.
_SPELLED = re.compile(
    r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z0-9-]{1,63}){1,4}", re.I
)
_SPELLED_MARK = re.compile(r"[(\[]dot[)\]]|\bdot\b", re.I)
_IP6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")
_CARD_DOTS = re.compile(r"(?<![\w./])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w/]|\.[0-9])")
_NATIONAL = re.compile(r"(?<![\w+./-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}) ?[-/]? ?[0-9]{2,4}(?:[ -][0-9]{2,4}){1,3}(?![\w/-]|\.[0-9])")

# Top-level domains, starts of payment card numbers and starts of phone numbers that labelers know.
DOMAIN_ENDS = frozenset("com org net edu gov info biz io co uk de fr es it nl eu us ca au ch at be pl se no dk fi ru cn jp in br".split())
CARD_STARTS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "64", "65", "22", "23", "24", "25", "26", "27")
PHONE_STARTS = ("1", "20", "27", "3", "4", "5", "6", "7", "8", "9", "0")
# Words that speak for or against a kind when they stand shortly before a span.
CUES = {
    "email": ("mail", "contact", "write to", "reach"),
    "ip": ("ip", "host", "server", "login", "client"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "contact", "cell"),
}
COUNTER_CUES = ("version", "isbn", "invoice", "order", "part no", "section", "figure", "page")


def _emails(text: str):
    """Leftmost matches of local part, @ and dotted domain, searched from each @ so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", domain.end() if domain else at + 1)


def _luhn(digits: str) -> bool:
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all spans that the fixed patterns accept, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans in looser forms that overlap no base span; those that fail their kind's check are not proposed."""
    found = []
    if _SPELLED_MARK.search(text):
        found += [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)]
    if ":" in text:
        found += [(m.start(), 1, m.end()) for m in _IP6.finditer(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 2, m.end()) for m in _CARD_DOTS.finditer(text) if _luhn(_digits(m[0]))]
        found += [(m.start(), 3, m.end()) for m in _NATIONAL.finditer(text) if 9 <= len(_digits(m[0])) <= 12]
    out, taken = [], sorted(base)
    for start, kind, end in sorted(found):
        if all(end <= a or b <= start for a, _, b in taken):
            out.append((start, kind, end))
            taken.append((start, kind, end))
    return out


def votes(text: str, start: int, kind: int, end: int, proposed: bool) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 without an opinion."""
    span, name = text[start:end], KINDS[kind]
    before = text[max(0, start - 40) : start].lower()
    digits = _digits(span)
    known = {
        "email": re.split(r"[^a-z]+", span.lower())[-1] in DOMAIN_ENDS,
        "ip": not digits.startswith(("0", "127", "255")),
        "card": digits.startswith(CARD_STARTS),
        "phone": digits.startswith(PHONE_STARTS),
    }[name]
    cue = any(re.search(rf"\b{c}", before) for c in CUES[name])
    counter = any(c in before for c in COUNTER_CUES)
    free = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    return -1 if proposed else 1, 1 if known else -1, cue - counter, 1 if free else -1


def find_spans(text: Column) -> Column:
    """Base and proposed spans of a whole text with their votes."""

    @text_udf(f"array<{SPAN}>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            t = t or ""
            base = base_spans(t)
            spans = chain(((*s, False) for s in base), ((*s, True) for s in proposed_spans(t, base)))
            rows.append([dict(zip(fields, (*s, *votes(t, *s)))) for s in spans])
        return pa.array(rows, pa.list_(pa.struct([(n, pa.bool_() if n == "proposed" else pa.int32()) for n in fields])))

    fields = ("start", "kind", "end", "proposed", *LABELERS)
    return search(text)


def label_probabilities(table: np.ndarray, counts: np.ndarray, sure: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that the spans with each combination of votes are personal data, by expectation-maximisation.

    ``table`` has a row of votes per combination and ``counts`` its spans;
    ``sure`` marks base spans, whose label is known.  Each labeler's
    reliability is the chance of each vote given the true label.
    """
    chance = np.where(sure, 1.0, 1 / (1 + np.exp(-table.sum(axis=1).astype(float))))
    for _ in range(rounds):
        log_odds = np.log((counts @ chance + 1) / (counts @ (1 - chance) + 1)) * np.ones(len(table))
        for labeler in table.T:
            for vote in (-1, 0, 1):
                cast = labeler == vote
                yes, no = ((counts[cast] @ p[cast] + 1) / (counts @ p + 3) for p in (chance, 1 - chance))
                log_odds[cast] += np.log(yes / no)
        chance = np.where(sure, 1.0, 1 / (1 + np.exp(-log_odds.clip(-30, 30))))
    return chance


def train_classifier(table: np.ndarray, counts: np.ndarray, chance: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic regression on votes and kinds, fitted to the estimated probabilities: one weight per column of ``table``."""
    weights = np.zeros(table.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(table @ weights).clip(-30, 30))) - chance
        weights -= 2.0 * (table.T @ (share * error) + 1e-4 * weights)
    return weights


def personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``base`` and ``spans``: arrays of ``(start, kind, end)``, ordered, per row of ``docs``.

    ``start`` and ``end`` count code points, end exclusive, and ``kind`` is a
    place in :data:`KINDS`.  ``base`` holds what the fixed patterns accept;
    ``spans`` also has the proposed spans that the classifier accepts.  NULL and
    empty texts have none.  Repeated rows are kept, other columns ignored, and
    an empty table gives no rows.  The driver sees one count per combination of
    kind and votes.
    """
    found = stored(docs.select(F.struct(*keep).alias("kept"), find_spans(F.col(text)).alias("found")), "spans")
    combination = ["kind", "proposed", *LABELERS]
    counted = found.select(F.inline("found")).groupBy(*combination).count().orderBy(*combination).collect()
    accepted = F.lit(False)
    if any(r["proposed"] for r in counted):
        cast = np.array([[r[n] for n in LABELERS] for r in counted])
        counts = np.array([r["count"] for r in counted], float)
        chance = label_probabilities(cast, counts, np.array([not r["proposed"] for r in counted]))
        kinds = np.eye(len(KINDS))[[r["kind"] for r in counted]]
        weights = train_classifier(np.hstack((kinds, cast)), counts, chance).tolist()
        accepted = weights
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    base = F.transform(F.filter("found", lambda s: ~s["proposed"]), plain)
    spans = F.transform(F.filter("found", lambda s: ~s["proposed"] | _accepts(accepted, s)), plain)
    return found.select("kept.*", F.array_sort(base).alias("base"), F.array_sort(spans).alias("spans"))


def _accepts(weights: list[float] | Column, span: Column) -> Column:
    if isinstance(weights, Column):
        return weights
    score = F.element_at(F.lit(weights[: len(KINDS)]), span["kind"] + 1)
    for name, weight in zip(LABELERS, weights[len(KINDS) :]):
        score = score + span[name] * F.lit(weight)
    return score > 0


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one mark."""

    @text_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(texts.to_pylist(), found.to_pylist()):
            parts, done = [], 0
            for s in own or ():
                if s["start"] >= done:
                    parts += [t[done : s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                done = max(done, s["end"])
            out.append(t if t is None or not parts else "".join(parts) + t[done:])
        return pa.array(out, pa.string())

    return replace(text, spans)
