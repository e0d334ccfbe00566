"""Importing delimited text files into any declared table.

Spark's reader splits the records.  Each file is bound to the table by the names
in its header, and a file with any bad record is left out whole.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.plans.storage import Warehouse
from saldo.schemas import LOAD_ID, TABLES
from saldo.session import stored
from saldo.sources import extracts as E

# Archived postings keep the time at which they were first loaded.
POSTING_ARCHIVE_RULE = dataclasses.replace(E.RULES["ft_posting_f"], left_out=(), iso_dates=True)
BROKEN = "_broken_record"


def table_rule(table: str) -> E.TargetRule:
    """What a file must meet to be imported into a declared table: its types, text lengths and NOT NULL columns."""
    not_null = tuple(c for c in TABLES[table].required if c != LOAD_ID)
    return E.TargetRule(table, (), not_null, iso_dates=True, left_out=())


def file_records(spark: SparkSession, path: str, rule: E.TargetRule, sep: str, line_breaks: bool) -> tuple[DataFrame, DataFrame]:
    """Records and headers of the UTF-8 files under ``path``, in the shape of delivered records.

    Quoted fields may hold separators and doubled quotes.  With ``line_breaks``
    they may also hold line breaks, and one task reads a file from end to end.
    Without it, a file of any size is shared among many tasks.
    """
    reader = functools.partial(spark.read.csv, header=True, sep=sep, quote='"', escape='"', multiLine=line_breaks)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = [tuple(r) for r in listed.select("path", "modificationTime").collect()]

    def layout(file: tuple) -> tuple[tuple[str, ...], str | None]:
        """Column names, and what ends a record where that must be told apart from line breaks in fields."""
        names = reader(file[0], lineSep="\n" if line_breaks else None).columns
        ends = "\r\n" if names and names[-1].endswith("\r") else "\n"
        return tuple(n.removesuffix("\r") for n in names), ends if line_breaks else None

    with ThreadPoolExecutor(8) as pool:
        layouts = list(pool.map(layout, files))
    heads = spark.createDataFrame(
        [(*file, list(header)) for file, (header, _) in zip(files, layouts)], "file_name string, received_at timestamp, header array<string>"
    ).withColumn("header_raw", F.array_join("header", sep))

    def of_layout(header: tuple[str, ...], ends: str | None) -> DataFrame:
        # A record with too many or too few fields is kept whole in a column of its own.
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, BROKEN]])
        same = [file for (file, _), found in zip(files, layouts) if found == (header, ends)]
        rows = reader(same, schema=schema, lineSep=ends, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)
        texts = F.array(*[F.nullif(F.col(f"`{c.replace('`', '``')}`"), F.lit("")) for c in header])
        return rows.select(
            F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("received_at"),
            F.lit(rule.target_name).alias("target"), F.lit(sep.join(header)).alias("header_raw"), F.array(*map(F.lit, header)).alias("header"),
            F.lit(None).cast("bigint").alias("record_no"), F.col(BROKEN).alias("raw"),
            F.when(F.col(BROKEN).isNull(), texts).otherwise(F.array().cast("array<string>")).alias("values"))

    none = heads.limit(0).select(
        *E.KEY, F.lit(rule.target_name).alias("target"), "header_raw", "header", F.lit(None).cast("bigint").alias("record_no"),
        F.lit(None).cast("string").alias("raw"), F.col("header").alias("values"))
    return functools.reduce(DataFrame.unionByName, [of_layout(*x) for x in dict.fromkeys(layouts) if x[0]], none), heads


def loaded_records(checked: DataFrame, files: DataFrame) -> DataFrame:
    """The records of the files marked as loaded.

    The list of files goes to every task, whatever the planner takes it for:
    a join by file would bring each large file together in one task.
    """
    return checked.join(F.broadcast(files.where("loaded")), E.KEY, "left_semi")


def load_files(wh: Warehouse, path: str, rule: E.TargetRule, sep: str = ",", line_breaks: bool = True, load_id: str | None = None) -> DataFrame:
    """Append the files under ``path`` to the rule's table; a file with any bad record is left out whole.

    Columns are bound by header name in any order and case.  An empty field, or
    a column that the header lacks, is NULL; other text stays as it is.  Each
    loaded file gets an audit row.  Returns one row per file that is not empty:
    file_name, received_at, loaded and row_count.  Loading again under the same ``load_id``
    replaces the rows if the table is partitioned by load.
    """
    run_id = load_id or uuid.uuid4().hex
    start = dt.datetime.now()
    recs, heads = file_records(wh.spark, path, rule, sep, line_breaks)
    checked = stored(E.checked_records(recs, rule).drop("raw", "header", "header_raw"), "file-records")
    counts = checked.groupBy(*E.KEY).agg(F.count(F.lit(1)).alias("n"), F.count("fault").alias("n_bad"))
    header_faults, _ = E.header_faults(rule)
    sound = (header_faults == 0) & (F.size("header") > 0) & (F.coalesce("n_bad", F.lit(0)) == 0)
    files = stored(heads.join(counts, E.KEY, "left").select(
        *E.KEY, sound.alias("loaded"), F.when(sound, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("row_count")
    ), "loaded-files")
    wh.append(rule.table, E.table_rows(loaded_records(checked, files), rule).drop(*E.KEY), run_id)
    wh.append("load_logs", files.where("loaded").select(
        F.expr("uuid()").alias("log_id"), F.lit(rule.table).alias("table_name"), F.lit(start).alias("start_time"),
        F.lit(dt.datetime.now()).alias("end_time"), "row_count"), run_id)
    return files


def load_archive(wh: Warehouse, path: str, load_id: str | None = None) -> DataFrame:
    """Append a folder of large posting files, separated by semicolons, as :func:`load_files` does."""
    return load_files(wh, path, POSTING_ARCHIVE_RULE, sep=";", line_breaks=False, load_id=load_id)
