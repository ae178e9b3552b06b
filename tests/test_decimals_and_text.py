"""Exact lab means and the text forms of values."""

from decimal import Decimal

from pyspark.sql import functions as F

from cohortflow.functions.csvtext import quoted_when_needed, trimmed_decimal
from cohortflow.functions.decimals import rounded_mean, scaled_product


def test_mean_rounds_half_away_from_zero(spark):
    rows = [(1, "1.00002", "1"), (1, "1.00003", "1"), (2, "0.000005", "1"), (3, "2", "0.000005")]
    df = spark.createDataFrame(rows, "k int, v string, f string").select(
        "k", scaled_product(F.col("v").cast("decimal(18,5)"), F.col("f").cast("decimal(18,6)")).alias("x")
    )
    out = df.groupBy("k").agg(F.sum("x").alias("s"), F.count("x").alias("n")).select(
        "k", rounded_mean("s", "n").alias("m")
    )
    got = {r.k: r.m for r in out.collect()}
    assert got[1] == Decimal("1.00003")
    assert got[2] == Decimal("0.00001")  # 0.000005 is stored as 0.00001 in decimal(18,5)
    assert got[3] == Decimal("0.00001")  # 2 * 0.000005 = 0.00001


def test_mean_of_many_readings_is_exact(spark):
    # 3 readings 1, 1, 2 of one key: 4/3 = 1.333333... -> 1.33333
    df = spark.createDataFrame([(1, "1"), (1, "1"), (1, "2")], "k int, v string").select(
        "k", scaled_product(F.col("v").cast("decimal(18,5)"), F.lit(1)).alias("x")
    )
    out = df.groupBy("k").agg(F.sum("x").alias("s"), F.count("x").alias("n")).select(
        rounded_mean("s", "n").alias("m")
    )
    assert out.first().m == Decimal("1.33333")


def test_trimmed_numbers(spark):
    values = ["-999.00000", "0.50000", "17.25000", "0.00000", "100.00000", "-0.50000"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(trimmed_decimal(F.col("v")).alias("t")).collect()]
    assert got == ["-999", ".5", "17.25", "0", "100", "-.5"]


def test_quoting(spark):
    values = ["plain", "a,b", 'say "hi"', "", "line\nbreak"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.q for r in df.select(quoted_when_needed(F.col("v")).alias("q")).collect()]
    assert got == ["plain", '"a,b"', '"say ""hi"""', '""', '"line\nbreak"']
