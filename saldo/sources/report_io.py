"""Exchanging reports and query results: CSV export and import, and JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.plans.storage import Warehouse
from saldo.schemas import DM_F101_ROUND_F, REPORT_COPY_TABLE
from saldo.session import stored
from saldo.sources import extracts as E

REPORT_RULE = E.TargetRule("dm_f101_round_f_v2", (), (), reject_unknown=False, text_limits={},
                           target=REPORT_COPY_TABLE, iso_dates=True)


def csv_field(value: Column) -> Column:
    """A field of the report file: quoted if it holds a comma, quote, line break or edge space; NULL is empty."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]|^\s|\s$'), quoted).otherwise(text)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one UTF-8 CSV file with a header into folder ``path``, replacing earlier output.

    The report is small (ledger accounts × sides × periods), so one task
    writes it.  Returns the path of the written file.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([(0, ",".join(df.columns))], "part int, value string")
    lines = df.select(F.lit(1).alias("part"), F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))
    ordered = header.unionByName(lines).repartition(1).sortWithinPartitions("part")
    ordered.select("value").write.mode("overwrite").text(path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path").collect()
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {len(files)}")
    return files[0]["path"]


def export_query(spark: SparkSession, text: str, args: dict, path: str) -> DataFrame:
    """Write the result of a reading SQL query as :func:`export_csv` does and return the file's records in the result's types.

    ``args`` are bound to the query's named parameters (``:name``) as values and
    never become part of its text.  Empty text comes back as NULL.  The result is
    complete before an earlier file is touched, so a query that fails or lacks a
    value leaves that file as it was.  Statements that write are refused.
    """
    # Only a query can stand in parentheses.
    result = stored(spark.sql(f"SELECT * FROM ({text.rstrip().rstrip(';')}\n)", args=args), "query-result")
    written = export_csv(result, path)
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in result.schema])
    records = spark.read.csv(written, schema=texts, header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="FAILFAST")
    return records.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in result.schema])


def csv_file_as_delivery(spark: SparkSession, file_path: str) -> DataFrame:
    """A written CSV file in the shape of a delivery (file_name, target_table, received_at, content)."""
    return spark.read.format("binaryFile").load(file_path).select(
        F.col("path").alias("file_name"), F.lit(REPORT_COPY_TABLE).alias("target_table"),
        F.col("modificationTime").alias("received_at"), "content")


def parsed_records(files: DataFrame) -> DataFrame:
    """Data records of CSV files as arrays of field texts ('' for an empty field)."""
    recs = E.records(files)
    return recs.select(*E.KEY, "record_no", F.transform("values", lambda v: F.coalesce(v, F.lit(""))).alias("fields"))


def import_reports(files: DataFrame, wh: Warehouse, load_id: str | None = None) -> DataFrame:
    """Append report deliveries to the copy table by header name; a bad file is rejected whole.

    Returns one status row per delivery.
    """
    files = files.where(F.lower("target_table") == REPORT_COPY_TABLE)
    checked = E.checked_records(E.records(files), REPORT_RULE).drop("target")
    bad = checked.groupBy(*E.KEY).agg(F.count(F.when(F.col("fault").isNotNull(), 1)).alias("n_bad"),
                                      F.count(F.lit(1)).alias("n"))
    heads = files.select(*E.KEY)
    ver = heads.join(bad, E.KEY, "left").select(
        *E.KEY, (F.coalesce("n_bad", F.lit(0)) == 0).alias("ok"), F.coalesce("n", F.lit(0)).alias("n"))
    ver = ver.checkpoint()
    good = checked.join(ver.where("ok").select(*E.KEY), E.KEY, "left_semi")
    rows = good.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DM_F101_ROUND_F.fields])
    wh.append("dm_f101_round_f_v2", rows, load_id or uuid.uuid4().hex)
    return ver.select(*E.KEY, F.when(F.col("ok"), "loaded").otherwise("rejected").alias("status"),
                      F.when(F.col("ok"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("row_count"))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower, upper, partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel slices of a numeric or date column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
