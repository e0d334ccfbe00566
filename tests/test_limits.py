"""Limit alerts of a posting stream that is cut anywhere against SQL over the whole table."""

import collections

from pyspark.sql import functions as F

from saldo.plans.storage import Warehouse
from saldo.schemas import FT_POSTING_F
from saldo.sources.tables import read_table
from saldo.streaming.limits import ALERTS, LIMIT_ALERTS_SQL, run_limit_stream
from tests.oracle import assert_same_rows, duckdb_over


def test_alerts_do_not_depend_on_batches(spark, small, tmp_path):
    postings, rates = read_table(spark, small, "ft_posting_f"), read_table(spark, small, "md_exchange_rate_d")
    wh, landing = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "landing")
    seen = []
    # Postings of one moment fall into both batches, and the stream stops in between.
    for part in range(2):
        postings.where(F.pmod(F.xxhash64(*postings.columns), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(landing)
        run_limit_stream(spark.readStream.schema(FT_POSTING_F).parquet(landing), wh, rates, str(tmp_path / "checkpoint"))
        seen.append(wh.read(ALERTS).count())
    assert 0 < seen[0] < seen[1]
    assert_same_rows(wh.read(ALERTS), duckdb_over(small), LIMIT_ALERTS_SQL)
    late = postings.where("loaded_at >= timestamp(date_add(oper_date, 8))")
    aside = wh.read("posting_quarantine").select(postings.columns)
    assert collections.Counter(map(tuple, aside.collect())) == collections.Counter(map(tuple, late.collect()))
