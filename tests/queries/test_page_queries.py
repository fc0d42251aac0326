"""Test the page queries against a pure-Python DOM traversal."""

from collections import Counter, defaultdict

from playtide.plans import collection, streams
from tests.support import pages, records, series
from tests.support.awkward import BASE_URL
from tests.support.compare import assert_same_rows


def test_extract_ranking(spark, data_dir):
    assert_same_rows(
        collection.extract_ranking(spark, data_dir), pages.expected_ranking(data_dir)
    )


def test_extract_table_rows(spark, data_dir):
    expected = [
        (fetch["fetch_id"], fetch["url"], pos, cells)
        for fetch in pages.read_successful_fetches(data_dir)
        for pos, cells in enumerate(pages.extract_cell_rows(fetch["html"]))
    ]
    assert_same_rows(collection.extract_table_rows(spark, data_dir), expected)


def test_rejected_page_rows(spark, data_dir):
    expected = [
        (fetch["fetch_id"], fetch["url"], pos, cells[0], cells[1], cells[4])
        + ("avg_players" if avg is None else "peak_players",)
        for fetch in pages.read_successful_fetches(data_dir)
        for pos, cells, avg, peak in pages.parse_data_rows(fetch["html"])
        if None in (avg, peak)
    ]
    assert_same_rows(collection.rejected_page_rows(spark, data_dir), expected)


def test_collect_history(spark, data_dir):
    expected = [row[1:] for row in pages.collected(data_dir)]
    assert_same_rows(collection.collect_history(spark, data_dir), expected)


def test_collect_history_trial(spark, data_dir):
    expected = [row for row in pages.collected(data_dir) if row[0] <= 5]
    assert_same_rows(collection.collect_history_trial(spark, data_dir), expected)


def test_preview_rows(spark, data_dir):
    expected = [
        (pos, *row[1:]) for pos, row in enumerate(pages.collected(data_dir)[:10], 1)
    ]
    assert_same_rows(collection.preview_rows(spark, data_dir), expected)


def test_ingest_report(spark, data_dir):
    counts = Counter(row[0] for row in pages.collected(data_dir))
    expected = [
        (rank, *game, counts[rank])
        for rank, _, *game in pages.expected_ranking(data_dir)
    ]
    assert_same_rows(collection.ingest_report(spark, data_dir), expected)


def test_failed_fetches(spark, data_dir):
    statuses_by_url = defaultdict(list)
    for fetch in sorted(records.read(data_dir, "game_pages"), key=pages.fetch_order):
        statuses_by_url[fetch["url"]].append(fetch["status"])
    successful_urls = {
        fetch["url"] for fetch in pages.read_successful_fetches(data_dir)
    }
    expected = []
    for appid in {listing[2] for listing in pages.expected_ranking(data_dir)}:
        url = f"{BASE_URL}{appid}"
        if url not in statuses_by_url:
            expected.append((appid, url, 0, None, "never_fetched"))
        elif url not in successful_urls:
            last_status = statuses_by_url[url][-1]
            reason = {None: "no_answer", 200: "no_body"}.get(last_status, "bad_status")
            expected.append(
                (appid, url, len(statuses_by_url[url]), last_status, reason)
            )
    assert_same_rows(collection.failed_fetches(spark, data_dir), expected)


def test_stream_page_ingest(spark, data_dir):
    expected = [
        (fetch["fetch_id"], pos, int(url_suffix), *values)
        for fetch in pages.read_successful_fetches(data_dir)
        if (url_suffix := fetch["url"].removeprefix(BASE_URL)).isdigit()
        for pos, *values in pages.parse_valid_rows(fetch["html"])
    ]
    assert_same_rows(streams.stream_page_ingest(spark, data_dir), expected)


def test_pages_to_forecast(spark, data_dir):
    cleaned = records.clean_records(row[1:] for row in pages.collected(data_dir))
    expected = list(
        series.compute_test_scores(series.build_feature_rows(*records.load(cleaned)))
    )
    assert expected
    assert_same_rows(collection.pages_to_forecast(spark, data_dir), expected, abs_=1e-6)
