"""A side is broadcast only when its size check passes."""

from cohortflow.functions.sizing import broadcast_if_small


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    small = spark.range(10)
    large = spark.range(11)
    assert _hinted(broadcast_if_small(small, 10))
    assert not _hinted(broadcast_if_small(large, 10))


def test_bound_frame_decides(spark):
    grouped = spark.range(100).selectExpr("id % 5 as k").groupBy("k").count()
    assert not _hinted(broadcast_if_small(grouped, 10, bound=spark.range(100)))
    assert _hinted(broadcast_if_small(grouped, 10, bound=spark.range(5)))
