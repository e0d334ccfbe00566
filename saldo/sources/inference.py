"""Schema inference and statistical charset guessing over delivered extracts."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.sources import extracts as E

BIGINT_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def infer_schema(files: DataFrame) -> DataFrame:
    """A type per header column of every delivery, from its non-empty values alone.

    'bigint' when every value is an optional minus and digits within 64
    bits, else 'double' when every value is a decimal number, else 'date'
    when every value is a valid YYYY-MM-DD date, else 'string'; a column with
    no value is 'string'.  Records with the wrong field count are ignored.
    """
    recs = E.records(files).where(F.size("values") == F.size("header"))
    cells = recs.select(*E.KEY, F.posexplode("values").alias("pos", "v")).where(F.col("v").isNotNull())
    v = F.col("v")
    is_big = v.rlike(BIGINT_TEXT) & v.try_cast("bigint").isNotNull()
    is_dbl = v.rlike(DECIMAL_TEXT)
    is_date = v.rlike(ISO_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    stats = cells.groupBy(*E.KEY, "pos").agg(
        F.bool_and(is_big).alias("b"), F.bool_and(is_dbl).alias("d"), F.bool_and(is_date).alias("t"))
    heads = E.headers(files).select(*E.KEY, F.posexplode("header").alias("pos", "column_name"))
    j = heads.join(stats, [*E.KEY, "pos"], "left")
    kind = (F.when(F.col("b"), F.lit("bigint")).when(F.col("d"), F.lit("double")).when(F.col("t"), F.lit("date"))
            .otherwise(F.lit("string")))
    return j.select(*E.KEY, F.coalesce("column_name", F.lit("")).alias("column_name"), kind.alias("column_type"))


# Candidate single-byte Cyrillic code pages for the statistical guess, besides
# the Unicode forms.  Each is decoded in the JVM by translating the upper half
# of ISO-8859-1 with the table Python's codec gives for that code page.
SINGLE_BYTE_CANDIDATES = ("windows-1251", "koi8-r", "iso8859-5", "cp866", "mac-cyrillic")
# The most frequent letters of Russian text, lower and upper case.
COMMON_CYRILLIC = "оеаинтсрвлкмдпуОЕАИНТСРВЛКМДПУ"


def _upper_table(codec: str) -> str:
    return bytes(range(0x80, 0x100)).decode(codecs.lookup(codec).name, errors="replace")


def guess_charset(files: DataFrame) -> DataFrame:
    """Score each delivery under several encodings and keep the most plausible one.

    The score counts common Cyrillic letters and ASCII text characters and
    penalises replacement and control characters; candidates are the Unicode
    forms (when the bytes allow them) and several Cyrillic code pages.  A
    file with no byte above 0x7F is plain 'ascii', valid UTF-8 starting with
    its byte-order mark is 'UTF-8-SIG' and other valid UTF-8 is 'UTF-8'.
    Columns: file_name, received_at, encoding, confidence (share of
    plausible characters under the chosen encoding).
    """
    content = F.col("content")
    latin = F.decode(content, "ISO-8859-1")
    head2 = F.substring(content, 1, 2)
    texts = {
        "UTF-8": F.when(F.is_valid_utf8(content.cast("string")), F.decode(content, "UTF-8")),
        "UTF-16LE": F.when(head2 == F.lit(bytearray(b"\xff\xfe")), F.decode(content, "UTF-16")),
        "UTF-16BE": F.when(head2 == F.lit(bytearray(b"\xfe\xff")), F.decode(content, "UTF-16")),
    }
    for cp in SINGLE_BYTE_CANDIDATES:
        texts[cp] = F.translate(latin, E.LATIN1_UPPER, _upper_table(cp))

    def score(t):
        n = F.greatest(F.length(t), F.lit(1))
        common = F.length(t) - F.length(F.translate(t, COMMON_CYRILLIC, ""))
        ascii_text = F.length(F.regexp_replace(t, r"[^\x20-\x7E\r\n\t]", ""))
        bad = F.length(F.regexp_replace(t, "[^�\\x00-\\x08\\x0E-\\x1F]", ""))
        return ((common * 2 + ascii_text - bad * 10) / n).cast("double")

    # Equal scores go to the earlier candidate: Unicode forms first, then the
    # code pages in the order listed.  Bytes below 0x80 only are plain ASCII.
    names = list(texts)
    scored = F.array(*[
        F.struct(F.coalesce(score(t), F.lit(-1e9)).alias("score"), F.lit(len(names) - i).alias("priority"),
                 F.lit(name).alias("encoding"))
        for i, (name, t) in enumerate(texts.items())
    ])
    ascii_only = latin.rlike("^[\\x00-\\x7F]*$")
    utf8_marked = (F.substring(content, 1, 3) == F.lit(E.UTF8_MARK)) & F.is_valid_utf8(content.cast("string"))

    def certain(name: str):
        return F.struct(F.lit(2.0).alias("score"), F.lit(len(names) + 1).alias("priority"), F.lit(name).alias("encoding"))

    # Multi-byte UTF-8 sequences almost never arise by chance in single-byte
    # text, so valid UTF-8 is taken as UTF-8; the scores decide the rest.
    best = (F.when(ascii_only, certain("ascii")).when(utf8_marked, certain("UTF-8-SIG"))
            .when(F.is_valid_utf8(content.cast("string")) & ~head2.isin(*[F.lit(m) for m in E.UTF16_MARKS]),
                  certain("UTF-8"))
            .otherwise(F.array_max(scored)))
    return files.select(*E.KEY, best.getField("encoding").alias("encoding"),
                        F.round(F.least(best.getField("score") / 2, F.lit(1.0)), 4).alias("confidence"))
