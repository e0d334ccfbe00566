"""Partitioned Parquet storage for marts and reports.

Marts are partitioned by ``on_date`` and the report by ``(from_date,
to_date)``.  Replacing a slice writes with dynamic partition overwrite, so
only the partitions present in the new result are touched, each replaced in
one commit.  A requested slice for which the new result has no rows is
emptied with a static ``INSERT OVERWRITE ... PARTITION`` through a catalog
table over the same folder, so stale rows never survive a rerun.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.schemas import LOAD_ID, TABLES, TableSpec


def _sql_literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def holds_files(spark: SparkSession, path: str) -> bool:
    """True if the folder exists and holds anything but hidden files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(folder))


class Warehouse:
    """Tables kept under one root folder: ``<root>/<database>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = "w" + hashlib.sha1(self.root.encode()).hexdigest()[:10] + "_"

    def path(self, table: str) -> str:
        spec = TABLES[table]
        return f"{self.root}/{spec.database}/{spec.name}"

    def catalog_name(self, table: str) -> str:
        spec = TABLES[table]
        return f"{self.prefix}{spec.database}.{spec.name}"

    # ------------------------------------------------------------ declaration
    def declare(self, tables: Iterable[str] = tuple(TABLES)) -> list[str]:
        """Create the databases and tables if absent; rerunning changes nothing."""
        made = []
        for table in tables:
            spec = TABLES[table]
            db = f"{self.prefix}{spec.database}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{spec.database}'")
            self.spark.sql(ddl(spec, self.catalog_name(table), self.path(table)))
            made.append(self.catalog_name(table))
        return made

    def not_null_columns(self, table: str) -> list[str]:
        """The NOT NULL marks recorded on a declared table."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name(table)} ('not_null_columns')").collect()
        value = rows[0]["value"] if rows else ""
        return [c for c in value.split(",") if c]

    # ---------------------------------------------------------------- reading
    def exists(self, table: str) -> bool:
        return holds_files(self.spark, self.path(table))

    def read(self, table: str, with_load_id: bool = False) -> DataFrame:
        """The stored rows, or an empty frame of the table's schema when nothing is stored."""
        spec = TABLES[table]
        fields = spec.schema.fields if with_load_id else spec.data_fields
        if not self.exists(table):
            return self.spark.createDataFrame([], T.StructType(list(fields)))
        df = self.spark.read.schema(_file_schema(spec)).parquet(self.path(table))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in fields])

    # ---------------------------------------------------------------- writing
    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Store ``df`` as the rows of load ``load_id``; writing the same load again replaces them.

        The load's partition is emptied first and then written, so a repeated
        load, or a rerun after a failure between the two steps, ends with
        exactly one copy of its rows.  Marts are partitioned by their dates
        instead, so there the rows are only added.
        """
        spec = TABLES[table]
        if LOAD_ID in spec.partition_by and self.exists(table):
            self._clear(table, [(load_id,)])
        rows = _conform(df.withColumn(LOAD_ID, F.lit(load_id)), spec)
        rows.write.mode("append").partitionBy(*spec.partition_by).parquet(self.path(table))

    def replace_slices(self, table: str, df: DataFrame, slices: Sequence[tuple], gathered: bool = False) -> None:
        """Replace the partitions named in ``slices`` by the rows of ``df``.

        ``slices`` are tuples of partition values.  Rows of ``df`` outside
        them are refused; requested slices with no rows end up empty.  With
        ``gathered`` the rows of a slice already lie in few tasks and are written
        from there, without another shuffle.
        """
        spec = TABLES[table]
        keys = list(spec.partition_by)
        wanted = [tuple(s) for s in slices]
        in_slices = F.lit(False)
        for s in wanted:
            cond = F.lit(True)
            for k, v in zip(keys, s):
                cond = cond & (F.col(k) == F.lit(v))
            in_slices = in_slices | cond
        rows = _conform(df, spec)
        rows = rows.where(F.when(~in_slices, F.raise_error(F.lit(f"row outside the requested slices of {table}")))
                          .otherwise(F.lit(True)))
        obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
        rows = rows.observe(obs, F.collect_set(F.struct(*keys)).alias("written"))
        # Rebalancing on the partition keys gives each slice a few large files
        # instead of one small file per task, and splits an oversized slice.
        rows = rows if gathered else rows.hint("rebalance", *keys)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*keys).parquet(self.path(table))
        try:
            written = {tuple(r) for r in obs.get["written"]}
        except Py4JJavaError:
            # Spark drops the observation along with a plan that it proves to have no rows.
            written = set()
        empty = [s for s in wanted if s not in written]
        self.clear(table, empty)

    def clear(self, table: str, slices: Sequence[tuple]) -> None:
        """Empty the partitions named in ``slices``."""
        if slices and self.exists(table):
            self._clear(table, list(slices))

    def _clear(self, table: str, slices: list[tuple]) -> None:
        spec = TABLES[table]
        name = f"{self.prefix}clear_{uuid.uuid4().hex[:8]}"
        self.spark.sql(ddl(spec, name, self.path(table)))
        try:
            data_cols = [f for f in spec.schema.fields if f.name not in spec.partition_by]
            select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in data_cols)
            for s in slices:
                part = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in zip(spec.partition_by, s))
                self.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({part}) SELECT {select} WHERE 1 = 0")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def ddl(spec: TableSpec, name: str, location: str) -> str:
    """CREATE TABLE IF NOT EXISTS text with NOT NULL marks, partitioning and location."""
    data = [f for f in spec.schema.fields if f.name not in spec.partition_by]
    parts = [spec.schema[p] for p in spec.partition_by]
    cols = ", ".join(
        f"{f.name} {_type_sql(f.dataType)}{'' if f.nullable else ' NOT NULL'}" for f in data + parts
    )
    partition = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    # Parquet tables accept NOT NULL but the catalog reports such columns as
    # nullable, so the marks are also kept as a table property.
    props = f" TBLPROPERTIES ('not_null_columns' = '{','.join(spec.required)}')"
    return (f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{partition} LOCATION '{location}'"
            f"{props}")


def _type_sql(t: T.DataType) -> str:
    if isinstance(t, T.TimestampType):
        return "TIMESTAMP"
    return t.simpleString().upper()


def _file_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in spec.schema.fields])


def _conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of the table schema in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
