"""Tests that streaming results are independent of arrival order, batch size, restarts and replays."""

import datetime
import random

import pytest

from playtide.operators.loading import load_tables
from playtide.sources.storage import size_in_bytes
from playtide.sources.tables import scan_tables, stream_table
from playtide.sources.versions import list_superseded_versions
from playtide.streaming import activation, forecasts, history, pages
from playtide.streaming.upserts import UpsertTable
from tests.support import awkward
from tests.support.awkward import FETCHED_AT, BASE_URL, label
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import AS_OF, create_df, make_monthly_records

STREAMING_JOBS = [
    (pages.page_ingest, "game_pages", ()),
    (pages.fetch_health, "game_pages", ()),
    (history.history_upsert, "raw_history", ()),
    (history.yearly_trends, "raw_history", ()),
    (history.daily_leaders, "raw_history", ()),
    (activation.activation_month, "raw_history", ()),
    (forecasts.forecast_errors, "raw_history", ("games", "player_history")),
]


class StreamingJobHarness:
    """Writes input files to a source table and runs a new job instance after each delivery."""

    def __init__(self, spark, base_dir, make_job, table="raw_history", *job_args):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.make_job, self.arguments = make_job, job_args
        self.inbox = base_dir / f"{table}.parquet"
        self.inbox.mkdir()

    def job(self):
        stream_df = stream_table(
            self.spark, str(self.folder), self.table, max_files_per_batch=1
        )
        return self.make_job(stream_df, str(self.folder / "job"), *self.arguments)

    def deliver(self, *batches):
        for rows in batches:
            file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
            awkward.write_parquet_file(self.inbox / file_name, self.table, rows)
        return collect_tuples(self.job().catch_up())

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash between its write and its commit."""
        for file_name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "job" / "checkpoint" / "commits" / file_name).unlink()


def make_fetch_rows(hours, *averages, appid=1):
    fetched_at = FETCHED_AT + datetime.timedelta(hours=hours)
    return [
        (appid, "A", label(n), value, value, fetched_at)
        for n, value in enumerate(averages)
    ]


@pytest.mark.parametrize(
    ("make_job", "table", "stored"),
    STREAMING_JOBS,
    ids=[job[0].__name__ for job in STREAMING_JOBS],
)
def test_out_of_order_batches_with_crash_match_single_batch(
    spark, awkward_dir, tmp_path, make_job, table, stored
):
    stored = scan_tables(spark, awkward_dir, *stored)
    single_batch_job = make_job(
        stream_table(spark, awkward_dir, table), str(tmp_path / "once"), *stored
    )
    rows = awkward.tables()[table]
    random.Random(2).shuffle(rows)
    harness = StreamingJobHarness(spark, tmp_path, make_job, table, *stored)

    harness.deliver(rows[0::3], rows[1::3])
    harness.forget_commit(1)
    result = harness.deliver(rows[2::3])

    assert result
    assert_same_rows(single_batch_job.catch_up(), result)


def test_revision_lowers_yearly_peak_and_stale_fetch_is_ignored(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, history.yearly_trends)
    assert harness.deliver(make_fetch_rows(1, 10, 90)) == [(1, 2012, 2, 50, 90)]
    assert harness.deliver(
        make_fetch_rows(2, 10, 20), make_fetch_rows(0, 999, 999)
    ) == [(1, 2012, 2, 15, 20)]


def test_revision_updates_and_clears_activation_month(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, activation.activation_month)
    assert harness.deliver(make_fetch_rows(0, 1, 500, 600)) == [
        (1, 3, datetime.date(2012, 2, 1), 1)
    ]
    assert harness.deliver(make_fetch_rows(1, 700)) == [
        (1, 3, datetime.date(2012, 1, 1), 0)
    ]
    assert harness.deliver(make_fetch_rows(2, 700, None)) == [(1, 3, None, 0)]


def test_game_outside_top_n_is_promoted_when_leader_drops(spark, tmp_path):
    def make_last_30_days_row(appid, hours, average):
        return (
            appid,
            "A",
            "Last 30 Days",
            average,
            0,
            FETCHED_AT + datetime.timedelta(hours=hours),
        )

    harness = StreamingJobHarness(
        spark, tmp_path, history.daily_leaders, "raw_history", 1
    )
    assert harness.deliver(
        [make_last_30_days_row(1, 0, 90), make_last_30_days_row(2, 0, 50)]
    ) == [(FETCHED_AT.date(), 1, 1, 90)]
    assert harness.deliver([make_last_30_days_row(1, 1, 10)]) == [
        (FETCHED_AT.date(), 1, 2, 50)
    ]


def test_unlabelled_rows_are_quarantined_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, history.history_upsert)
    assert harness.deliver([(1, "A", None, 5, 5, FETCHED_AT)] * 2) == []
    harness.forget_commit(0)
    harness.deliver()
    quarantined_df = harness.job().side_tables["unlabelled_rows"]()
    assert collect_tuples(quarantined_df.select("appid", "n_rows")) == [(1, 2)]


def test_page_ingest_quarantines_failed_fetches_and_rejected_rows(spark, tmp_path):
    html = awkward.render_history_page([("May 2020", 1.5, 2), ("June 2020", 1, 2.5)])
    fetches = [
        (f"{BASE_URL}7", 200, html),
        (f"{BASE_URL}7", 500, html),
        (f"{BASE_URL}7?all", 200, html),
    ]
    harness = StreamingJobHarness(spark, tmp_path, pages.page_ingest, "game_pages")

    accepted_rows = harness.deliver(
        [(n, *fetch, FETCHED_AT) for n, fetch in enumerate(fetches)]
    )

    assert accepted_rows == [(0, 1, 7, "May 2020", 1.5, 2)]
    reasons_by_table = {
        name: dict(read_table().select("fetch_id", "reason").collect())
        for name, read_table in harness.job().side_tables.items()
    }
    assert reasons_by_table == {
        "rejected_rows": {0: "peak_players"},
        "failed_fetches": {1: "bad_status", 2: "other_url"},
    }


def test_forecasts_persist_across_restarts_and_errors_are_reported(spark, tmp_path):
    def make_stored_tables(values):
        return load_tables(make_monthly_records(spark, {"A": values}), AS_OF)

    harness = StreamingJobHarness(
        spark,
        tmp_path,
        forecasts.forecast_errors,
        "raw_history",
        *make_stored_tables(range(20)),
    )
    assert harness.deliver(make_fetch_rows(0, 1)) == []
    harness.arguments = make_stored_tables([5] * 20)
    harness.deliver(make_fetch_rows(0, *[23] * 21))
    assert_same_rows(harness.job().side_tables["errors"](), [(1, 3.0, 4.0)])


def test_running_query_picks_up_new_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, history.history_upsert)
    job = harness.job()
    query = job.follow("100 milliseconds")
    try:
        assert job.result().isEmpty()
        awkward.write_parquet_file(
            tmp_path / "draft", "raw_history", make_fetch_rows(0, 1, 2)
        )
        (tmp_path / "draft").rename(harness.inbox / "0.parquet")
        query.processAllAvailable()
        assert job.result().count() == 2
    finally:
        query.stop()


def test_compaction_preserves_rows_without_rewriting_large_base(spark, tmp_path):
    def make_batch(batch_id):
        return create_df(
            spark,
            "key long, value long",
            [(batch_id % 3, -batch_id), (100 + batch_id, 0)],
        )

    def open_table():
        return UpsertTable(str(tmp_path), make_batch(0), ["key"], max_parts=3)

    open_table().upsert(make_batch(0), 0)
    table = open_table()
    table.upsert(
        spark.range(1000, 50_000).selectExpr("id AS key", "xxhash64(id) AS value"), 0
    )
    for batch_id in range(1, 9):
        table.upsert(make_batch(batch_id), batch_id)

    expected = [(0, -6), (1, -7), (2, -8), *((100 + n, 0) for n in range(9))]
    assert_same_rows(table.read().filter("key < 1000"), expected)
    assert table.read().count() == 49_000 + len(expected)
    part_sizes = {
        path.name: size_in_bytes(spark, str(path))
        for path in sorted(tmp_path.iterdir())
    }
    assert [name for name, size in part_sizes.items() if size > 100_000] == ["v000002"]
    assert "v000001" in part_sizes and len(part_sizes) <= 6
    assert len(list_superseded_versions(spark, str(tmp_path))) == 2


def test_late_data_reranks_only_affected_days(spark, tmp_path):
    def make_last_30_days_row(days, average):
        return (
            1,
            "A",
            "Last 30 Days",
            average,
            0,
            FETCHED_AT + datetime.timedelta(days=days),
        )

    harness = StreamingJobHarness(spark, tmp_path, history.daily_leaders)
    harness.deliver([make_last_30_days_row(days, 1) for days in range(9)])
    assert (
        len(harness.deliver([make_last_30_days_row(0, 2), make_last_30_days_row(8, 2)]))
        == 9
    )
    assert (
        spark.read.parquet(str(tmp_path / "job/result/v000002/rows.parquet")).count()
        == 2
    )


def test_page_ingest_parses_long_page_without_closing_tags(spark, tmp_path):
    html = '<table class="common-table">' + "<tr><td>May 2020<td>1<td><td><td>2" * 5001
    harness = StreamingJobHarness(spark, tmp_path, pages.page_ingest, "game_pages")
    accepted_rows = harness.deliver([(0, f"{BASE_URL}7", 200, html, FETCHED_AT)])
    assert sorted(accepted_rows) == [
        (0, pos, 7, "May 2020", 1, 2) for pos in range(1, 5001)
    ]
