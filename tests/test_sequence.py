"""Tests that bucketed window operators match a standard window partitioned by key alone."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    percentile,
    spark_partition_id,
)

from tests.comparing import assert_same_rows, get_physical_plan
from tests.samples import make_df
from tunemart.functions.epoch import HOUR_MS
from tunemart.operators.aggregates import exact_percentiles
from tunemart.operators.sequence import (
    Ordering,
    collapse_runs,
    with_lag_lead,
    with_running_aggregate,
)
from tunemart.operators.spans import fit_ordering_to_skew


def full_partition_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    times = sorted(rng.sample(range(-500, 500), 400))
    return [
        (rng.choice([1, 1, 2, None]), time, rng.choice([5, 5, 5, 8, None]))
        for time in times
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    # Disable AQE coalescing so that even this small dataset spans several range partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return make_df(session, "key int, time bigint, value bigint", records)


@pytest.fixture(
    params=[1, 16, 10_000, None, "hot keys only"], ids=lambda width: f"width {width}"
)
def ordering(request, rows):
    if isinstance(request.param, str):
        return fit_ordering_to_skew(
            rows.filter("key IS NULL OR key = 1"), Ordering(("key",), ("time",))
        )
    return Ordering(("key",), ("time",), request.param)


def test_lag_lead_cross_bucket_boundaries(rows, ordering):
    expected = rows.select(
        "*",
        lag("value").over(full_partition_window()),
        lead("time").over(full_partition_window()),
    )
    assert_same_rows(with_lag_lead(rows, ordering, ["value"], ["time"]), expected)


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregates_span_buckets_and_include_ties(rows, ordering, aggregate):
    tied_df = rows.withColumn("time", floor(col("time") / 7))
    expected = tied_df.select("*", aggregate("value").over(full_partition_window()))
    assert_same_rows(
        with_running_aggregate(tied_df, ordering, "so_far", aggregate, col("value")),
        expected,
    )


def test_runs_are_merged_across_buckets(rows, records, ordering):
    expected = []
    sorted_records = sorted(records, key=lambda record: str(record[0]))
    for (key, value), run in groupby(
        sorted_records, key=lambda record: (record[0], record[2])
    ):
        times = [time for _, time, _ in run]
        expected.append((key, value, times[0], times[-1], len(times)))
    runs_df = collapse_runs(rows, ordering, "value", {"length": lit(1)})
    assert_same_rows(
        runs_df.select("key", "value", "first_row.time", "last_row.time", "length"),
        expected,
    )


def test_exact_percentiles_match_builtin_percentile(rows):
    fractions = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    amounts_df = rows.select("key", (col("time") % 40 / col("value")).alias("amount"))
    expected = amounts_df.groupBy("key").agg(
        *(percentile("amount", p) for p in fractions.values())
    )
    assert_same_rows(
        exact_percentiles(amounts_df, ["key"], "amount", fractions), expected
    )


def test_lag_lead_reuses_exchange(rows):
    result = with_lag_lead(rows, Ordering(("key",), ("time",), 16), ["value"])
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


@pytest.mark.parametrize(
    "time",
    ["id * 10000", "id", "IF(id % 50 = 0, -id * 10000, id)", "5"],
    ids=["long history", "two minutes", "short batch with late rows", "stuck clock"],
)
def test_hot_key_is_distributed_across_partitions(rows, time):
    num_rows = 120_000
    skewed_df = rows.sparkSession.range(num_rows).selectExpr(
        "1 AS key", f"{time} AS time", "id"
    )
    ordering = fit_ordering_to_skew(
        skewed_df, Ordering(("key",), ("time", "id"), HOUR_MS)
    )
    result = with_lag_lead(skewed_df, ordering, previous=["id"])
    partition_counts = dict(
        result.groupBy(spark_partition_id()).agg(count("previous_id")).collect()
    )
    assert sum(partition_counts.values()) == num_rows - 1
    assert max(partition_counts.values()) < num_rows / 4


def test_unskewed_input_uses_single_window(spark):
    uniform_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS time")
    result = with_lag_lead(
        uniform_df,
        fit_ordering_to_skew(uniform_df, Ordering(("key",), ("time",))),
        ["time"],
    )
    assert (
        get_physical_plan(result).count(") Exchange")
        == get_physical_plan(result).count(") Sort")
        == 1
    )
