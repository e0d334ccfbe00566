"""Column helpers on small hand-built rows, including NULLs and odd values."""

import datetime as dt

from pyspark.sql import functions as F
from saldo.functions.money import currency_class, side_sign, signed_movement


def test_currency_class_and_sides(spark):
    df = spark.createDataFrame([("810", "А"), ("643", "П"), ("036", "A"), (None, None), (" 810", "П")],
                               "code string, side string")
    out = df.select(currency_class(F.col("code")).alias("c"), side_sign(F.col("side")).alias("s"),
                    signed_movement(F.col("side"), F.lit(5), F.lit(3)).alias("m")).collect()
    assert [(r.c, r.s, r.m) for r in out] == [
        ("rub", 1, 2), ("rub", -1, -2), ("val", None, None), (None, None, None), ("val", -1, -2)]
