"""The reusable operators on a schema unrelated to sales, with NULL keys and empty input."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderlens.operators import (
    band,
    duration_stats,
    latest_version,
    months_back_cutoff,
    period_over_period,
    relative_period_pivot,
    share_of_total,
    top_n,
    top_n_per_group,
)


def _scores(spark):
    # Made-up sensor readings: (site, sensor, value).
    return spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, 7.0), ("a", 3, 7.0), ("b", 4, 1.0), (None, 5, 3.0), (None, 6, 4.0)],
        "site string, sensor int, value double",
    )


def test_top_n_per_group_keeps_n_with_tie_break(spark):
    out = top_n_per_group(_scores(spark), ["site"], [F.col("value").desc(), F.col("sensor").asc()], 1)
    assert sorted((r.site or "", r.sensor) for r in out.collect()) == [("", 6), ("a", 2), ("b", 4)]


def test_top_n_is_global_and_exact(spark):
    out = top_n(_scores(spark), [F.col("value").desc(), F.col("sensor").asc()], 2)
    assert [r.sensor for r in out.collect()] == [2, 3]


def test_share_of_total_with_null_group(spark):
    out = share_of_total(_scores(spark), "value", ["site"], total_name="site_total", share_name="share")
    rows = {r.sensor: (r.site_total, r.share) for r in out.collect()}
    assert rows[5] == (7.0, 3.0 / 7.0)
    assert rows[1] == (19.0, 5.0 / 19.0)


def test_share_of_grand_total_and_empty(spark):
    out = share_of_total(_scores(spark), "value", (), total_name="t", share_name="s", scale=100)
    assert {r.t for r in out.collect()} == {27.0}
    assert share_of_total(_scores(spark).limit(0), "value", ["site"]).count() == 0


def test_latest_version_picks_newest(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (2, 1, "only")], "k int, v int, payload string"
    )
    assert sorted(tuple(r) for r in latest_version(df, "k", "v").collect()) == [(1, 2, "new"), (2, 1, "only")]


def test_band_edges_are_exact_decimals(spark):
    df = spark.createDataFrame([(D(x),) for x in ["0", "0.2", "0.201", "0.5", "0.9", "-0.1"]] + [(None,)], "d decimal(4,3)")
    labels = [r[0] for r in df.select(band(F.col("d"), ["0", "0.2", "0.5"], ["zero", "low", "mid", "high"])).collect()]
    assert labels == ["zero", "low", "mid", "mid", "high", None, None]


def test_duration_stats_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (0,), (None,), (4,)], "d int")
    assert tuple(df.agg(*duration_stats(F.col("d"))).first()) == (-3, 0, 4)
    df2 = spark.createDataFrame([(-3,), (-2,)], "d int")
    assert tuple(df2.agg(*duration_stats(F.col("d"))).first()) == (-3, -2, -2)


def test_period_over_period_counts_present_periods(spark):
    df = spark.createDataFrame([("x", "2020-01", 10.0), ("x", "2020-03", 5.0), ("y", "2020-01", 0.0), ("y", "2020-02", 3.0)], "g string, p string, v double")
    out = period_over_period(df, "p", "v", lags=(1,), keys=["g"])
    rows = {(r.g, r.p): (r.prev_1, r.pct_1, r.direction_1) for r in out.collect()}
    assert rows[("x", "2020-03")] == (10.0, -0.5, "DOWN")
    assert rows[("y", "2020-02")] == (0.0, None, "UP")


def test_month_cutoff_clamps_and_pivot(spark):
    df = spark.createDataFrame(
        [(date(2023, 8, 31), D("1")), (date(2023, 7, 1), D("2")), (date(2023, 6, 30), D("4")), (date(2023, 2, 28), D("8"))],
        "d date, v decimal(10,2)",
    )
    cutoff = df.select(months_back_cutoff(F.lit(date(2023, 8, 31)), 6)).first()[0]
    assert cutoff == date(2023, 2, 28)
    anchor = df.agg(F.max("d")).scalar()
    cols = relative_period_pivot(F.col("d"), F.col("v"), anchor, (1, 2, 6), "month", "m{k}", zero=F.lit(D("0")))
    assert tuple(df.agg(*cols).first()) == (D("2"), D("4"), D("8"))


def test_operators_on_empty_input(spark):
    empty = _scores(spark).limit(0)
    assert top_n(empty, [F.col("value").desc()], 3).count() == 0
    assert top_n_per_group(empty, ["site"], [F.col("value").desc()], 1).count() == 0
    assert share_of_total(empty, "value", ["site"]).count() == 0
    assert latest_version(empty, "site", "value").count() == 0
    assert period_over_period(empty, "sensor", "value", lags=(1, 2), keys=["site"]).count() == 0
    row = empty.agg(*duration_stats(F.col("sensor"))).first()
    assert tuple(row) == (None, None, None)


def test_preserving_join_equals_plain_left_join(spark):
    from orderlens.operators import preserving_join

    # Made-up parent and child rows: key 1 dominates the children; key 4 has no
    # children; key 9 has children but no parent.
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, name string")
    children = spark.createDataFrame(
        [(1, i) for i in range(300)] + [(2, 1), (3, 1), (3, 2), (9, 1), (None, 5)], "k int, v int"
    )
    split = preserving_join(parents, children, "k").select("k", "name", "v")
    plain = parents.join(children, "k", "left").select("k", "name", "v")
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
