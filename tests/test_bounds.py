"""Tests that per-task memory and shuffle size stay bounded as the input grows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from playtide.functions.markup import table_rows
from playtide.jobs.load import run_load
from playtide.operators import charts, extraction, joins, ordering
from playtide.operators.loading import load_tables
from playtide.plans import collection, streams
from playtide.sources.tables import stream_table
from playtide.streaming import activation, forecasts
from tests.support import awkward
from tests.support.awkward import FETCHED_AT, BASE_URL, label
from tests.support.spark import (
    AS_OF,
    get_final_plan,
    create_df,
    largest_partition_share,
    make_monthly_records,
    settings,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def n_long_pages(spark, tmp_path, monkeypatch):
    """Write 5 MB of ranked game pages per core and make the parser reject batches over 3 MB."""

    @arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 3 << 20:
            raise ValueError(f"{pages.nbytes} bytes of pages in one batch")
        return pages

    monkeypatch.setattr(
        extraction,
        "table_rows",
        lambda html, css: table_rows(check_batch_size(html), css),
    )
    ids = range(1, 50 * spark.sparkContext.defaultParallelism + 1)
    # Synthetic pages: one valid row, one invalid row and padding.
    page = (
        awkward.render_history_page([("May 2020", 1.5, 2), ("June 2020", 1, 2.5)])
        + " " * 100_000
    )
    ranking = '<table id="top-games">' + "".join(
        f'<a href="/app/{n}">G{n}</a>' for n in ids
    )
    tables = {
        "game_pages": [(n, f"{BASE_URL}{n}", 200, page, FETCHED_AT) for n in ids],
        "ranking_pages": [(1, BASE_URL, 200, ranking, FETCHED_AT)],
    }
    for name, rows in tables.items():
        awkward.write_parquet_file(tmp_path / f"{name}.parquet", name, rows)
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    yield len(ids)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


def test_table_row_extraction_limits_batch_size(spark, tmp_path, n_long_pages):
    df = collection.extract_table_rows(spark, str(tmp_path))
    assert df.filter("row_pos > 0").count() == 2 * n_long_pages
    assert collection.rejected_page_rows(spark, str(tmp_path)).count() == n_long_pages


def test_trend_panel_for_hot_key_is_sorted_across_partitions(spark):
    scrape_df = make_monthly_records(spark, {"A": [500, 600, 700, 800] * 3})
    raw_df = spark.range(10_000).crossJoin(scrape_df).drop("id")
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8m"}
    ):
        panels_df = charts.build_trend_panels(raw_df, ["A"])
        assert largest_partition_share(panels_df) < 0.5
        dates = panels_df.toArrow()["date"].to_pylist()
    assert len(dates) == 120_000 and dates == sorted(dates)


def test_partition_count_scales_with_row_count(spark):
    assert 10**10 / ordering.compute_num_partitions(spark, 10**10) <= 1_000_000


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_filter_games_avoids_sort_merge_join(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", max_broadcast_bytes)
    names_df = create_df(spark, "game_name string", [("A",), ("A",), (None,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = joins.filter_games(
            make_monthly_records(spark, {"A": [1, 2], None: [3]}), names_df
        )
        assert "Sort" not in get_final_plan(filtered_df) and filtered_df.count() == 2


def test_pre_aggregation_flushes_before_buffering_many_batches():
    ids = np.arange(10_000)
    batch = pa.record_batch({"appid": ids, "day": ids.astype("int32"), "stamp": ids})
    input_batches = iter([batch] * 100)
    next(activation._pre_aggregate(input_batches))
    assert len(list(input_batches)) > 80


def test_state_update_limits_batch_size(spark, tmp_path, monkeypatch):
    update_games = activation._update_games

    def check_batch_size(batch):
        if batch["readings"].map(len).sum() > 3 << 20:
            raise ValueError("too many readings in one batch")
        return batch

    def update_with_size_check(run_length, id_range, batches, state):
        return update_games(run_length, id_range, map(check_batch_size, batches), state)

    monkeypatch.setattr(activation, "_update_games", update_with_size_check)
    spark.range(0, 256_000, numPartitions=8).selectExpr(
        "id % 256 AS appid",
        "concat('May ', 2000 + id DIV 256) AS month",
        "600D AS avg_players",
        "TIMESTAMP_NTZ '2025-08-01' AS scraped_at",
    ).write.parquet(str(tmp_path / "raw_history.parquet"))
    with settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        games_df = streams.stream_activation_month(spark, str(tmp_path))
    assert (
        games_df.filter("n_months = 1000 AND active_from = '2000-05-01'").count() == 256
    )


def test_streaming_page_ingest_limits_batch_size(spark, tmp_path, n_long_pages):
    assert streams.stream_page_ingest(spark, str(tmp_path)).count() == n_long_pages


def test_ingest_report_limits_batch_size(spark, tmp_path, n_long_pages):
    report_df = collection.ingest_report(spark, str(tmp_path))
    assert [row.n_records for row in report_df.collect()] == [1] * n_long_pages


def test_collect_history_limits_batch_size(spark, tmp_path, n_long_pages):
    assert collection.collect_history(spark, str(tmp_path)).count() == n_long_pages


def test_months_without_forecast_are_filtered_before_join(spark, tmp_path, monkeypatch):
    join_input_counts = []

    def join_lookup_spy(df, *args):
        if not df.isStreaming:
            join_input_counts.append(df.count())
        return joins.join_lookup(df, *args)

    monkeypatch.setattr(forecasts, "join_lookup", join_lookup_spy)
    scraped_rows = [(1, "A", label(n), 100 + n, 0, FETCHED_AT) for n in range(150)]
    awkward.write_parquet_file(
        tmp_path / "raw_history.parquet", "raw_history", scraped_rows
    )
    tables = load_tables(make_monthly_records(spark, {"A": range(20)}), AS_OF)
    raw_stream = stream_table(spark, str(tmp_path), "raw_history")
    errors_df = forecasts.forecast_errors(
        raw_stream, str(tmp_path / "job"), *tables
    ).catch_up()
    assert [row.actual for row in errors_df.collect()] == [
        120
    ] and join_input_counts == [1]


@pytest.mark.parametrize("n_slots", [1, 1000])
def test_bloom_filter_has_no_false_negatives_when_saturated(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(joins, "_SCREEN_SLOTS", n_slots)
    filtered_df = joins.build_bloom_filter(spark.range(0, 9000, 9), ["id"])(
        spark.range(9000)
    )
    assert filtered_df.filter("id % 9 = 0").count() == 1000
    assert "Exchange hashpartitioning" not in get_final_plan(filtered_df)


def test_load_splits_large_file_into_sorted_partitions(spark, tmp_path):
    # About 40 MB, mostly synthetic game names.
    spark.range(0, 20_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS appid",
        "rpad(string(id), 2000, 'x') AS game_name",
        "'May 2020' AS month",
        "1D AS avg_players",
        "1L AS peak_players",
    ).write.option("parquet.block.size", 1 << 20).parquet(
        str(tmp_path / "raw"), compression="none"
    )
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        history_df = run_load(raw_df, str(tmp_path / "store"), AS_OF).history
    ids_per_file = [
        spark.read.parquet(f).toArrow()["appid"].to_pylist()
        for f in history_df.inputFiles()
    ]
    assert sum(map(len, ids_per_file)) == 20_000
    assert all(len(ids) < 10_000 and ids == sorted(ids) for ids in ids_per_file)
