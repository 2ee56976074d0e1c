"""Test that skew-aware row numbers and running totals match standard window functions."""

import pytest

from guildbook.distributed.ordered import SkewPartitioner, number_rows, running
from guildbook.functions.expressions import with_columns


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key and nearly all positions in a narrow range."""
    return spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key",
        "if(id < 3, id - 4000000000000000000, id) AS position",
        "nullif(hash(id) % 100, 7) AS value",
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("last_row", ["CURRENT ROW", "1 PRECEDING"])
def test_running_totals_match_window_functions(skewed, by, last_row):
    partitioner = SkewPartitioner.of(skewed, by, ["position"])
    aggregations = {"total": ("sum", "value"), "peak": ("max", "value")}
    result_df = partitioner.running(
        skewed, include_current=last_row == "CURRENT ROW", **aggregations
    )

    partition_clause = "PARTITION BY key" if by else ""
    window = f"OVER ({partition_clause} ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND {last_row})"
    expected_df = skewed.selectExpr(
        "*", f"nvl(sum(value) {window}, 0)", f"max(value) {window}"
    )
    assert result_df.count() == 60_000
    assert result_df.exceptAll(expected_df).isEmpty()


def test_splits_only_hot_key_into_balanced_slices(skewed):
    partitioner = SkewPartitioner.of(skewed, ["key"], ["position"])
    slice_sizes_df = (
        with_columns(skewed, slice=partitioner.slice_number())
        .groupBy("key", "slice")
        .count()
    )
    assert slice_sizes_df.filter("key <> -1 AND slice >= 0").isEmpty()
    assert slice_sizes_df.filter("count > 9000").isEmpty()


def test_row_numbers_are_contiguous_across_partitions(spark):
    columns = "xxhash64(id) AS position", "nullif(id % 3, 0) AS series"
    df = spark.range(400_000).selectExpr(*columns)
    numbered_df = number_rows(df, "series", ["position"])
    row_number_expr = "nvl2(series, row_number() OVER (PARTITION BY series ORDER BY position) - 1, NULL)"
    assert len(numbered_df.inputFiles()) > 1
    assert df.selectExpr("*", row_number_expr).exceptAll(numbered_df).isEmpty()


def test_handles_empty_input(skewed):
    assert number_rows(skewed.limit(0), "0", ["position"]).isEmpty()
    assert running(skewed.limit(0), [], ["position"], n=("sum", "1")).isEmpty()
