"""Query results written to a file and read back."""

import datetime as dt
import pathlib
from decimal import Decimal

import pytest

from saldo.jobs.exchange import SQL_QUERY_EXPORT_SQL, sql_query_export
from saldo.sources.report_io import export_query
from tests.oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_default_export(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(sql_query_export(spark, folder), duckdb_over(folder), SQL_QUERY_EXPORT_SQL)


def test_values_are_never_sql(spark, small):
    assert sql_query_export(spark, small, code="036' OR '1' = '1").count() == 0


def test_types_and_texts_come_back(spark, tmp_path):
    rows = [("007", dt.date(2025, 1, 2), Decimal("1.50"), dt.datetime(2025, 1, 2, 3, 4, 5, 6), True), (' a "b",\r\nc ', None, None, None, None), ("", None, None, None, False)]
    spark.createDataFrame(rows, "text string, day date, amount decimal(18,2), at timestamp, flag boolean").createOrReplaceTempView("made_up")
    found = export_query(spark, "WITH m AS (SELECT * FROM made_up) SELECT * FROM m WHERE text <> :other;", {"other": "x"}, str(tmp_path / "out"))
    assert {tuple(r) for r in found.collect()} == {*rows[:2], (None, *rows[2][1:])}


def test_a_failed_query_leaves_the_file(spark, tmp_path):
    path = str(tmp_path / "out")
    export_query(spark, "SELECT 1 AS a", {}, path)
    (before,) = pathlib.Path(path).glob("part-*")
    for bad in ("SELECT :missing AS a", "SELECT raise_error('stop') AS a", "DROP VIEW IF EXISTS made_up", "SELECT a FROM no_such_table"):
        with pytest.raises(Exception):
            export_query(spark, bad, {}, path)
    assert list(pathlib.Path(path).glob("part-*")) == [before] and before.read_text() == "a\n1\n"
