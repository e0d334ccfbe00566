"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector by multiplying their letters' vectors, each rotated by
its place; a text is the sum of the vectors of all its letter triples, and a
language is the sum of its training texts.  A text gets the language whose
profile has the highest cosine with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.common import short_batches, text_udf
from saldo.llm.texts import mixed

DIMENSIONS = 1024
UNKNOWN = "und"


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """A fixed random vector of +1 and -1 per code point."""
    counters = (letters.astype(np.uint64)[:, None] << np.uint64(16)) + np.arange(dimensions // 64, dtype=np.uint64) + np.uint64(1)
    bits = np.unpackbits(mixed(counters * np.uint64(0x9E3779B97F4A7C15)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def text_vectors(texts: list[str], dimensions: int = DIMENSIONS, block: int = 2048) -> np.ndarray:
    """One row per text: the sum of its triples' vectors, all zeros without letters.

    Letters are lower-cased.  Anything between two words counts as one blank,
    which is also a letter here, so one-letter texts have a triple too.
    """
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    present = np.flatnonzero(np.bincount(codes))
    letters = np.array([c for c in present.tolist() if chr(c).isalpha()], np.int64)
    number = np.zeros(int(present[-1]) + 1, np.int64)
    number[letters] = np.arange(1, len(letters) + 1)
    run = number[codes]
    owner = np.repeat(np.arange(len(lower) + 1), [1, *[len(t) + 1 for t in lower]]) - 1
    keep = np.concatenate(([True], (run[1:] > 0) | (run[:-1] > 0)))
    run, owner = run[keep], owner[keep]
    base = len(letters) + 1
    middle = np.flatnonzero(run[1:-1] > 0) + 1
    triples = (run[middle - 1] * base + run[middle]) * base + run[middle + 1]
    pairs, counts = np.unique(owner[middle] * base**3 + triples, return_counts=True)
    text, triple = np.divmod(pairs, base**3)
    distinct, column = np.unique(triple, return_inverse=True)
    vectors = _letter_vectors(np.concatenate(([32], letters)), dimensions)
    rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
    out = np.zeros((len(lower), dimensions), np.float32)
    for at in range(0, len(distinct), block):
        part = distinct[at : at + block]
        bound = rotated[0][part // base**2] * rotated[1][part // base % base] * rotated[2][part % base]
        held = (column >= at) & (column < at + block)
        amounts = np.zeros((len(lower), len(part)), np.float32)
        amounts[text[held], column[held] - at] = counts[held]
        out += amounts @ bound.astype(np.float32)
    return out


def _parts(texts: list[str], limit: int = 300_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_profiles(
    labelled: DataFrame, text: str, lang: str, key: str, rows_per_language: int = 5_000, dimensions: int = DIMENSIONS
) -> dict[str, np.ndarray]:
    """A profile per language, from about ``rows_per_language`` texts each, chosen by a hash of ``key``.

    Languages with fewer texts use all of them.  The driver receives one vector
    per language.  Texts count alike whatever their length.
    """
    known = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("mark"))
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return {}
    # Texts are chosen where they are read, so only the few chosen ones are dealt out.
    limits = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], 1_000_000 * rows_per_language / r["count"])])
    chosen = known.where(F.pmod("mark", F.lit(1_000_000)) < limits[F.col("lang")]).repartition("mark").select("lang", "text")

    def bundle(batches):
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in _parts(texts):
                # Whole numbers, so that sums do not depend on their order.
                vectors = np.rint(_unit(text_vectors(texts[a:b], dimensions)) * 1e6).astype(np.int64)
                for name, vector in zip(langs[a:b], vectors):
                    sums[name] += vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))], names=["lang", "v"]
        )

    short_batches()
    each = chosen.mapInArrow(bundle, "lang string, v array<long>").select("lang", F.posexplode("v"))
    total = each.groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = total.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("v")).collect()
    return {r["lang"]: np.array([x["x"] for x in r["v"]], np.float64) for r in rows}


def language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` (the cosine, 0 to 1) of a whole text, as a struct.

    NULL texts, texts without a letter and, if nothing was learned, all texts
    are ``und`` with score 0.  Ties go to the first language by name.
    """
    names = sorted(profiles)
    matrix = _unit(np.array([profiles[n] for n in names])).astype(np.float32) if names else None

    @text_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for a, b in _parts(texts) if names else ():
            vectors = text_vectors(texts[a:b], matrix.shape[1])
            cosines = _unit(vectors) @ matrix.T
            found = vectors.any(axis=1)
            langs[a:b] = [names[i] if ok else UNKNOWN for i, ok in zip(cosines.argmax(axis=1).tolist(), found.tolist())]
            scores[a:b] = np.where(found, cosines.max(axis=1).clip(0, 1), 0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    return predict(text)


def held_out(key: Column) -> Column:
    """True for the quarter of keys that profiles must not learn from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
