"""Delivered extract files: encoding, record splitting, header binding and validation.

Each delivery is one row of ``extract_files`` (file_name, target_table,
received_at, content).  Everything below is column expressions, so a file
is decoded and split by the task that reads it and its records are then
ordinary rows:

* encoding: UTF-16 when the bytes start with a UTF-16 byte-order mark,
  else UTF-8 when they are valid UTF-8 (a UTF-8 mark is dropped), else
  windows-1251;
* records: CSV rules, so quoted fields may hold separators, doubled quotes
  and line breaks; the first record is the header;
* fields bind to table columns by header name, ignoring case and order.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import parse_date
from saldo.schemas import RATE_TABLE, REPORT_COPY_TABLE, STAGING_TABLES, TABLES, TEXT_LIMITS

# windows-1251 is a single-byte code: bytes below 0x80 are ASCII and the upper
# half maps one-to-one to the characters Python's codec gives for 0x80..0xFF.
# Decoding as ISO-8859-1 and translating the upper half reproduces it in the JVM.
_UPPER_HALF = bytes(range(0x80, 0x100))
LATIN1_UPPER = _UPPER_HALF.decode("latin-1")
CP1251_UPPER = _UPPER_HALF.decode("cp1251", errors="replace")

UTF16_MARKS = (bytearray(b"\xff\xfe"), bytearray(b"\xfe\xff"))
UTF8_MARK = bytearray(b"\xef\xbb\xbf")

KEY = ["file_name", "received_at"]


def field_pattern(sep: str, stop: str = "") -> str:
    """One raw field: a quote is special only at its start, where it opens a quoted part that may hold anything."""
    return rf'(?:"(?:[^"]++|"")*+"[^{sep}{stop}]*+|[^{sep}{stop}]*+)'


def record_pattern(sep: str) -> str:
    """One CSV record that is not an empty line; a line break outside a quoted part ends it."""
    one = field_pattern(sep, r"\r\n")
    return rf"(?=[^\r\n]){one}(?:{sep}{one})*+"


# ---------------------------------------------------------------- decoding
def detect_encoding(content: Column) -> Column:
    head2 = F.substring(content, 1, 2)
    valid_utf8 = F.is_valid_utf8(content.cast("string"))
    return (
        F.when(head2.isin(*[F.lit(m) for m in UTF16_MARKS]), F.lit("UTF-16"))
        .when(valid_utf8, F.lit("UTF-8"))
        .otherwise(F.lit("windows-1251"))
    )


def has_bom(content: Column) -> Column:
    return F.substring(content, 1, 2).isin(*[F.lit(m) for m in UTF16_MARKS]) | (
        F.substring(content, 1, 3) == F.lit(UTF8_MARK))


def decode_text(content: Column, encoding: Column) -> Column:
    """Text of the file in the given encoding, byte-order mark removed."""
    utf16 = F.decode(content, "UTF-16")
    utf8 = F.regexp_replace(F.decode(content, "UTF-8"), "^﻿", "")
    cp1251 = F.translate(F.decode(content, "ISO-8859-1"), LATIN1_UPPER, CP1251_UPPER)
    return F.when(encoding == "UTF-16", utf16).when(encoding == "UTF-8", utf8).otherwise(cp1251)


def with_encoding(files: DataFrame) -> DataFrame:
    return files.withColumn("encoding", detect_encoding(F.col("content"))).withColumn(
        "has_bom", has_bom(F.col("content")))


def separator_for(target: Column) -> Column:
    """',' for rate and report files, ';' for the staging extracts."""
    return F.when(F.lower(target).isin(RATE_TABLE, REPORT_COPY_TABLE), F.lit(",")).otherwise(F.lit(";"))


# ----------------------------------------------------------------- records
def split_records(text: Column, sep: Column) -> Column:
    """The records of a file's text under its separator."""
    return F.when(sep == ",", F.regexp_extract_all(text, F.lit(record_pattern(",")), 0)) \
        .otherwise(F.regexp_extract_all(text, F.lit(record_pattern(";")), 0))


def split_fields(record: Column, sep: Column) -> Column:
    """Raw fields of a record (quotes still on) under the file's separator."""
    return F.when(sep == ",", F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({field_pattern(',')})"), 1)) \
        .otherwise(F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({field_pattern(';')})"), 1))


def unquote(raw: Column) -> Column:
    """Field value: an opening quoted part loses its quotes and doubled quotes; an empty field is NULL."""
    quoted = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
    inner = F.replace(F.regexp_extract(raw, quoted, 1), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(raw.rlike(quoted), F.concat(inner, F.regexp_extract(raw, quoted, 2))).otherwise(raw), F.lit(""))


def records(files: DataFrame) -> DataFrame:
    """One row per data record of every delivery.

    Columns: file_name, received_at, target (lower case), sep, header (list
    of header names as written), record_no (1-based after the header), raw
    (record text) and values (field values, NULL for empty).
    """
    dec = with_encoding(files).select(
        *KEY, F.lower("target_table").alias("target"), "encoding",
        separator_for(F.col("target_table")).alias("sep"),
        split_records(decode_text(F.col("content"), F.col("encoding")), separator_for(F.col("target_table"))).alias("recs"),
    )
    sep = F.col("sep")
    head = F.element_at("recs", 1)
    with_head = dec.select(
        *KEY, "target", "sep", head.alias("header_raw"),
        F.transform(split_fields(F.coalesce(head, F.lit("")), sep), unquote).alias("header"),
        F.posexplode(F.slice("recs", 2, F.greatest(F.size("recs") - 1, F.lit(0)))).alias("pos", "raw"),
    )
    raw_fields = split_fields(F.col("raw"), sep)
    return with_head.select(
        *KEY, "target", "sep", "header_raw", "header", (F.col("pos") + 1).cast("bigint").alias("record_no"), "raw",
        F.transform(raw_fields, unquote).alias("values"),
    )


def headers(files: DataFrame) -> DataFrame:
    """One row per delivery with its header names (also for files with no data record)."""
    dec = with_encoding(files).select(
        *KEY, F.lower("target_table").alias("target"), separator_for(F.col("target_table")).alias("sep"),
        F.get(split_records(decode_text(F.col("content"), F.col("encoding")), separator_for(F.col("target_table"))), 0).alias("header_raw"),
    )
    return dec.withColumn("header", F.transform(split_fields(F.coalesce("header_raw", F.lit("")), F.col("sep")), unquote))


# -------------------------------------------------------------- validation
@dataclass(frozen=True)
class TargetRule:
    """How a delivery for one table is checked."""

    table: str
    required: tuple[str, ...]
    not_null: tuple[str, ...]
    reject_unknown: bool = True
    text_limits: dict = field(default_factory=lambda: dict(TEXT_LIMITS))
    target: str | None = None
    iso_dates: bool = False
    # Columns that the files do not carry.
    left_out: tuple[str, ...] = ("loaded_at",)

    @property
    def target_name(self) -> str:
        """The delivery target (lower case) this rule applies to."""
        return self.target or self.table

    @property
    def columns(self) -> list[T.StructField]:
        return [f for f in TABLES[self.table].data_fields if f.name not in self.left_out]


RULES = {
    "ft_posting_f": TargetRule("ft_posting_f", ("oper_date", "credit_account_rk", "debet_account_rk"),
                               ("oper_date", "credit_account_rk", "debet_account_rk")),
    "ft_balance_f": TargetRule("ft_balance_f", ("on_date", "account_rk"), ("on_date", "account_rk")),
    "md_account_d": TargetRule("md_account_d", ("data_actual_date", "account_rk"), ("data_actual_date", "account_rk")),
    "md_ledger_account_s": TargetRule("md_ledger_account_s", (), ()),
    RATE_TABLE: TargetRule(RATE_TABLE, ("data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource",
                                        "code_iso_num"), ("data_actual_date", "currency_rk")),
}
# What loads enforce: of the text lengths only that of account numbers, and
# rate files may carry further columns.
STAGING_RULES = {t: replace(RULES[t], text_limits={"account_number": TEXT_LIMITS["account_number"]}) for t in STAGING_TABLES}
RATE_RULES = {RATE_TABLE: replace(RULES[RATE_TABLE], text_limits={}, reject_unknown=False)}
LOAD_RULES = STAGING_RULES | RATE_RULES


def value_of(name: str) -> Column:
    """The record's value for a table column, bound by header name ignoring case."""
    names = F.transform(F.col("header"), lambda h: F.lower(F.trim(h)))
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos.cast("int")))


def typed(text: Column, dtype: T.DataType, iso_dates: bool = False) -> tuple[Column, Column]:
    """(parsed value, parse succeeded) for a non-NULL text of a column type."""
    if isinstance(dtype, T.DateType):
        v = parse_date(text)
        if iso_dates:
            v = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), v)
        return v, v.isNotNull()
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        v = F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(dtype))
        return v, v.isNotNull()
    if isinstance(dtype, T.DecimalType):
        pattern = r"^-?[0-9]+(\.[0-9]{1,%d})?$" % dtype.scale if dtype.scale else r"^-?[0-9]+$"
        v = F.when(text.rlike(pattern), text.try_cast(dtype))
        return v, v.isNotNull()
    if isinstance(dtype, T.TimestampType):
        v = F.try_to_timestamp(text)
        return v, v.isNotNull()
    return text, F.lit(True)


def header_faults(rule: TargetRule) -> Column:
    """Required columns missing from the header plus header columns unknown to the table."""
    names = F.transform(F.col("header"), lambda h: F.lower(F.trim(h)))
    known = F.array(*[F.lit(f.name) for f in rule.columns])
    missing = F.size(F.array_except(F.array(*[F.lit(c) for c in rule.required]), names)) if rule.required else F.lit(0)
    unknown = F.size(F.array_except(names, known))
    return (missing + unknown).cast("bigint"), missing.cast("bigint")


def checked_records(recs: DataFrame, rule: TargetRule) -> DataFrame:
    """Records of one target with typed columns and their first failed check.

    ``fault`` is NULL for a good record, else the first failed class among
    'field_count', 'parse', 'null' and 'too_long'.
    """
    cols = rule.columns
    texts = {f.name: value_of(f.name) for f in cols}
    parsed = {f.name: typed(texts[f.name], f.dataType, rule.iso_dates) for f in cols}
    bad_parse = F.lit(False)
    for f in cols:
        bad_parse = bad_parse | (texts[f.name].isNotNull() & ~parsed[f.name][1])
    bad_null = F.lit(False)
    for c in rule.not_null:
        bad_null = bad_null | texts[c].isNull()
    too_long = F.lit(False)
    for c, n in rule.text_limits.items():
        if c in texts:
            too_long = too_long | (F.length(texts[c]) > n)
    wrong_count = F.size("values") != F.size("header")
    fault = (
        F.when(wrong_count, F.lit("field_count"))
        .when(bad_parse, F.lit("parse"))
        .when(bad_null, F.lit("null"))
        .when(too_long, F.lit("too_long"))
    )
    return recs.where(F.col("target") == rule.target_name).select(
        *KEY, "target", "header", "header_raw", "record_no", "raw", fault.alias("fault"),
        *[F.coalesce(parsed[f.name][0].cast(f.dataType), F.lit(None).cast(f.dataType)).alias(f.name) for f in cols],
    )


def file_checks(files: DataFrame, checked: DataFrame, rule: TargetRule) -> DataFrame:
    """Per delivery of one target: fault counts by class and whether it is accepted.

    Deliveries with no data record still get a row.
    """
    faults, missing = header_faults(rule)
    heads = headers(files).where(F.col("target") == rule.target_name).select(
        *KEY, "target", "header_raw", faults.alias("header_faults"), missing.alias("missing_required"))
    counts = checked.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("fault") == "field_count", 1)).alias("field_count"),
        F.count(F.when(F.col("fault") == "parse", 1)).alias("parse"),
        F.count(F.when(F.col("fault") == "null", 1)).alias("nulls"),
        F.count(F.when(F.col("fault") == "too_long", 1)).alias("too_long"),
    )
    z = F.lit(0).cast("bigint")
    v = heads.join(counts, KEY, "left").select(
        *KEY, "target", "header_raw", "header_faults", "missing_required",
        *[F.coalesce(F.col(c), z).alias(c) for c in ("n_records", "field_count", "parse", "nulls", "too_long")],
    )
    blocking = F.col("missing_required") + (F.col("header_faults") - F.col("missing_required")) * F.lit(
        1 if rule.reject_unknown else 0)
    return v.withColumn(
        "accepted", (F.col("header_faults") + F.col("field_count") + F.col("parse") + F.col("nulls")
                     + F.col("too_long")) == 0
    ).withColumn(
        "loadable", (blocking + F.col("field_count") + F.col("parse") + F.col("nulls") + F.col("too_long")) == 0
    )


def table_rows(checked: DataFrame, rule: TargetRule) -> DataFrame:
    """Typed rows in the table's column order; absent columns are NULL."""
    out = []
    for f in TABLES[rule.table].data_fields:
        out.append((F.col(f.name) if f.name in checked.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return checked.select(*KEY, *out)


def deliveries_from_files(spark, path: str, target_table: str):
    """Files under ``path`` (a folder or glob) as deliveries for ``target_table``.

    Each file becomes one row (file_name, target_table, received_at,
    content) with its modification time as arrival time, ready for the
    loaders.
    """
    return spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file_name"), F.lit(target_table).alias("target_table"),
        F.col("modificationTime").alias("received_at"), "content")
