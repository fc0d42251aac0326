"""Test the export queries against a reference built on the standard library's CSV reader."""

from playtide.plans import exports
from tests.support import records
from tests.support.compare import assert_same_rows


def read_export_lines(data_dir, file_name):
    lines = records.read(data_dir, "export_lines")
    return [line["line_text"] for line in lines if line["file_name"] == file_name]


def read_export_records(data_dir, file_name):
    return list(
        filter(None, map(records.parse_line, read_export_lines(data_dir, file_name)))
    )


def is_eligible(file_name):
    return file_name.endswith(".csv") and "players" in file_name.lower()


def newest(data_dir):
    files = records.read(data_dir, "export_files")
    return max(
        (f["modified_at"], f["file_name"]) for f in files if is_eligible(f["file_name"])
    )[1]


def test_read_export_csv(spark, data_dir):
    expected = [
        (line["file_name"], *record, None)[:7]
        for line in records.read(data_dir, "export_lines")
        if (record := records.parse_line(line["line_text"]))
    ]
    assert_same_rows(exports.read_export_csv(spark, data_dir), expected)


def test_bad_export_lines(spark, data_dir):
    expected = [
        (line["file_name"], text)
        for line in records.read(data_dir, "export_lines")
        if (text := line["line_text"])
        if not text.startswith("appid,") and records.parse_line(text) is None
    ]
    assert_same_rows(exports.bad_export_lines(spark, data_dir), expected)


def test_export_file_audit(spark, data_dir):
    expected = []
    for name in (file["file_name"] for file in records.read(data_dir, "export_files")):
        lines = read_export_lines(data_dir, name)
        n_headers = sum(line.startswith("appid,") for line in lines)
        counts = lines.count(""), n_headers, len(read_export_records(data_dir, name))
        flags = is_eligible(name), name == newest(data_dir)
        expected.append((name, *flags, len(lines), *counts, len(lines) - sum(counts)))
    assert_same_rows(exports.export_file_audit(spark, data_dir), expected)


def test_clean_history_csv(spark, data_dir):
    expected = records.clean_records(read_export_records(data_dir, exports.RAW_EXPORT))
    assert_same_rows(exports.clean_history_csv(spark, data_dir), expected)


def test_load_newest_export(spark, data_dir):
    games, history = records.load(read_export_records(data_dir, newest(data_dir)))
    assert_same_rows(exports.load_newest_export(spark, data_dir), history)
    assert_same_rows(spark.table("games"), games)


def test_chart_named_games(spark, data_dir):
    raw = [record[:5] for record in read_export_records(data_dir, exports.RAW_EXPORT)]
    dated = [(*row, records.parse_date_strict(row[2])) for row in raw]
    cleaned = records.clean_records(raw)

    def build_section(name, title, rows, sort_index, limit=None, caption=None):
        points = [(row[2], row[5], row[3], row[4]) for row in rows if row[1] == name]
        points.sort(
            key=lambda point: records.nulls_last_key(
                point[sort_index], point[0], *point[2:]
            )
        )
        return [
            (name, title, pos, *point, caption)
            for pos, point in enumerate(points[:limit], 1)
        ]

    expected = []
    for name in {row["game_name"] for row in records.read(data_dir, "watchlist")} - {
        None
    }:
        dates = [row[5] for row in cleaned if row[1] == name and row[5]]
        caption = f"Data: {min(dates):%B %Y} to {max(dates):%B %Y}" if dates else None
        expected += build_section(name, "before", dated, 0, 5) or [
            (name, "missing", 1, *[None] * 5)
        ]
        expected += build_section(name, "after", cleaned, 0, 5)
        expected += build_section(name, "chart", cleaned, 1, caption=caption)
    assert_same_rows(exports.chart_named_games(spark, data_dir), expected)
