"""Tests that long series are split across tasks and give the same results as short series."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, floor, lag, when, xxhash64

from playtide.operators.joins import join_lookup
from playtide.operators.ordering import (
    deduplicate_by_precedence,
    add_row_number,
    salted_sort,
)
from playtide.operators.series import MAX_ROWS_PER_TASK_CONF, SeriesSet
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import (
    get_final_plan,
    create_df,
    largest_partition_share,
    settings,
)

SERIES_LENGTHS = {("a", 1): 131, ("a", 2): 41, ("b", 1): 40, ("b", 2): 1}


@pytest.fixture
def table(spark, tiny_tasks):
    rows = [
        (*key, 10 * n)
        for key, length in SERIES_LENGTHS.items()
        for n in range(length, 0, -1)
    ]
    return create_df(spark, "name string, part int, value long", [*rows, (None, 1, 5)])


@pytest.fixture
def series(table):
    return SeriesSet.of(table, ["name", "part"], ["value"])


def make_position_rows():
    return [
        (key, pos)
        for key, length in SERIES_LENGTHS.items()
        for pos in range(1, length + 1)
    ]


def test_only_series_above_max_rows_per_task_are_split(series):
    assert set(series.long.select("name", "part").collect()) == {("a", 1), ("a", 2)}
    assert_same_rows(
        series.rows, [(*key, 10 * pos, pos) for key, pos in make_position_rows()]
    )


def test_many_long_series_are_all_split_without_broadcast(spark):
    df = spark.range(3 * 12_000 + 2).select(floor(col("id") / 3).alias("key"), "id")
    with settings(
        spark, {MAX_ROWS_PER_TASK_CONF: 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        series = SeriesSet.of(df, ["key"], ["id"]).with_totals(n=count("*"))
        assert "Broadcast" not in get_final_plan(series.rows)
    assert series.long.filter("pos = id % 3 + 1 AND n = 3").count() == 3 * 12_000
    assert collect_tuples(series.short.select("key", "n")) == [(12_000, 2)] * 2


@pytest.mark.parametrize("reach", [1, 40, 55])
def test_look_back_crosses_block_boundaries(series, reach):
    lagged = series.look_back(
        reach, lambda window: {"back": lag("value", reach).over(window)}
    )
    expected = [
        (*key, pos, 10 * (pos - reach) if pos > reach else None)
        for key, pos in make_position_rows()
    ]
    assert_same_rows(lagged.rows.drop("value"), expected)


def test_filtered_rows_are_renumbered_and_totals_recomputed(series):
    flagged = series.with_columns({"third": when(col("value") % 30 == 0, True)})
    filtered = flagged.with_totals(n=count("*")).with_complete_lags(
        "third", {"same": 0}
    )
    expected = [
        (*key, 10 * pos, pos // 3, SERIES_LENGTHS[key] // 3)
        for key, pos in make_position_rows()
        if pos % 3 == 0
    ]
    assert_same_rows(
        filtered.with_totals(n=count("*")).rows.drop("third", "same"), expected
    )


@pytest.mark.parametrize(
    "lags, missing",
    [((1, 2, 3), [2, 39, 40, 81, 131]), ((2, 45), [30, 44, 90]), ((1,), range(38, 85))],
)
def test_complete_lags_drop_rows_with_null_lags_across_blocks(series, lags, missing):
    series_with_nulls = series.with_columns(
        {"value": when(~col("pos").isin(*missing), col("value"))}
    )
    expected = []
    for key, length in SERIES_LENGTHS.items():
        required_positions = (
            [pos - n for n in (0, *lags)] for pos in range(max(lags) + 1, length + 1)
        )
        complete_rows = (
            [10 * pos for pos in positions]
            for positions in required_positions
            if set(positions).isdisjoint(missing)
        )
        expected += [
            (*key, value, pos, *lag_values)
            for pos, (value, *lag_values) in enumerate(complete_rows, 1)
        ]
    assert_same_rows(
        series_with_nulls.with_complete_lags(
            "value", {f"lag{n}": n for n in lags}
        ).rows,
        expected,
    )


def test_complete_lags_materialize_only_block_offsets(spark, series):
    lagged = series.with_complete_lags("value", {"lag1": 1})
    new_files = set(lagged.long.inputFiles()) - set(series.long.inputFiles())
    assert spark.read.parquet(*new_files).count() == 4 + 2


def test_map_batches_processes_each_row_once_with_preceding_rows(series):
    def replace_with_lagged_value(batch, row_indices):
        row_indices = row_indices[batch["pos"].to_numpy()[row_indices] > 20]
        rows = batch.take(row_indices).select(["name", "part", "value", "pos"])
        return rows.set_column(
            2, "value", batch["value"].take(pa.array(row_indices - 20))
        )

    result_df = series.map_batches(20, replace_with_lagged_value, series.short.schema)
    assert_same_rows(
        result_df,
        [(*key, 10 * (pos - 20), pos) for key, pos in make_position_rows() if pos > 20],
    )


@pytest.fixture
def copies(spark):
    """Return a DataFrame of 20,000 identical rows."""
    return spark.range(20_000, numPartitions=16).select((col("id") * 0).alias("key"))


def test_duplicate_rows_are_distributed_across_partitions(spark, copies):
    with settings(spark, {MAX_ROWS_PER_TASK_CONF: 200}):
        series = SeriesSet.of(copies, ["key"], ["key"])
    lagged_df = series.look_back(
        1, lambda window: {"back": lag("pos", 1, 0).over(window)}
    ).rows
    assert largest_partition_share(lagged_df) < 0.25
    assert sorted(collect_tuples(lagged_df)) == [
        (0, pos + 1, pos) for pos in range(20_000)
    ]


def test_salted_sort_and_row_numbering_distribute_duplicate_rows(copies, tiny_tasks):
    assert largest_partition_share(salted_sort(copies, ["key"])) < 0.25
    numbered_df = add_row_number(copies, ["key"], "n")
    assert len(numbered_df.inputFiles()) > 4
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 20_001))


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(90_000, numPartitions=8).select(
        "id", skewed_key, xxhash64("id").alias("load")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_deduplicate_keeps_highest_precedence_row_intact_and_ranks_nulls_lowest(spark):
    rows = [
        (1, "old", 1, 9),
        (1, "tie", 2, None),
        (1, None, 2, 0),
        (2, "only", None, None),
    ]
    df = create_df(spark, "key int, note string, time int, value int", rows)
    assert_same_rows(
        deduplicate_by_precedence(df, ["key"], ["time", "value"]), rows[2:]
    )
