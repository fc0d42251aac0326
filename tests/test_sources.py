"""Tests for versioned output, scratch storage, CSV I/O and export folders."""

import datetime
import os
from itertools import product
from types import SimpleNamespace

import pytest

from playtide.errors import MissingInputError, MissingConfigError
from playtide.operators.quality import export_file_audit
from playtide.schemas import CLEANED_RECORD_SCHEMA
from playtide.sources import history_csv, storage, tables, versions
from playtide.sources.exports import ExportFolder
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.records import parse_line
from tests.support.spark import create_df, settings

CSV_HEADER = "appid,game_name,month,avg_players,peak_players\n"


def test_readers_see_previous_version_until_new_version_is_committed(spark, tmp_path):
    output_path = str(tmp_path / "odd [name]")

    def count_current_rows():
        version_dir = versions.get_current_version(spark, output_path)
        return tables.scan_parquet(spark, tables.table_path(version_dir, "t")).count()

    with pytest.raises(MissingInputError):
        count_current_rows()
    tables.replace_table(spark.range(1), output_path, "t")
    with pytest.raises(InterruptedError), versions.new_version(
        spark, output_path
    ) as version_dir:
        tables.write_table(spark.range(2), version_dir, "t")
        raise InterruptedError
    assert count_current_rows() == 1
    tables.replace_table(spark.range(3), output_path, "t")
    assert count_current_rows() == 3


def test_replace_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    tables.replace_table(spark.range(1), str(tmp_path), "t")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_process_deletes_only_its_own_superseded_versions_and_lists_the_rest(
    spark, tmp_path
):
    (tmp_path / "v000001").mkdir()
    with settings(spark, {versions.RETAINED_VERSIONS_CONF: 2}):
        for _ in range(5):
            tables.replace_table(spark.range(1), str(tmp_path), "t")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000005",
        "v000006",
    ]
    assert versions.list_superseded_versions(spark, str(tmp_path)) == [
        f"{tmp_path}/v00000{n}" for n in (1, 5)
    ]


def test_appended_parts_are_never_superseded(spark, tmp_path):
    for _ in range(5):
        with versions.new_part(spark, str(tmp_path)) as part_dir:
            storage.write_text(spark, f"{part_dir}/part", "")
    assert len(list(tmp_path.iterdir())) == 5
    assert versions.list_superseded_versions(spark, str(tmp_path)) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        storage.absolute_path(spark, checkpoint_dir) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingConfigError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(fake_spark, "test")


@pytest.mark.parametrize("width", [5, 6])
def test_csv_round_trip_is_lossless(spark, tmp_path, width):
    names = ['A "B", C', "ends in \\", '\\"', " padded ", "a\r\nb\n"]
    names += ["NA", "null", "#1", "霧灯 🎲", None]
    values = [0.1 + 0.2, 1e-7, 123456789.25, None]
    date = datetime.date(1500, 5, 1)
    rows = [
        (2**40 + index, name, "May 2020", values[index % 4], index, date)[:width]
        for index, name in enumerate(names)
    ]
    with versions.new_version(spark, str(tmp_path)) as version_dir:
        written_df = history_csv.write_csv(
            create_df(spark, CLEANED_RECORD_SCHEMA[:width], rows), version_dir
        )

    scanned_df = history_csv.scan_csv(spark, str(tmp_path))

    assert_same_rows(written_df, rows, rel=0, abs_=0)
    assert_same_rows(
        scanned_df.select(CLEANED_RECORD_SCHEMA.names[:width]), rows, rel=0, abs_=0
    )
    assert collect_tuples(scanned_df.select("has_date", "verdict").distinct()) == [
        (width == 6, "good")
    ]


def generate_all_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def test_csv_round_trips_all_short_strings_of_special_characters(spark, tmp_path):
    rows = [
        (n, text, text[::-1], 1.0, n)
        for n, text in enumerate(generate_all_strings('",\\ \r\nx', 5))
    ]
    written_df = history_csv.write_csv(
        create_df(spark, CLEANED_RECORD_SCHEMA[:5], rows), str(tmp_path)
    )
    assert_same_rows(written_df, rows)
    assert_same_rows(
        written_df.select("month", "peak_players"), [row[2::2] for row in rows]
    )


def test_line_validation_matches_strict_csv_parser_on_quotes_and_commas(spark):
    # Synthetic lines, most of them deliberately malformed.
    lines = [
        f"{n},{text},1,2" for n, text in enumerate(generate_all_strings('",\\ x', 6))
    ]
    validated_df = history_csv.validate_lines(
        create_df(
            spark, "file_name string, line_text string", [("f", line) for line in lines]
        )
    )
    expected = [record[:5] for record in map(parse_line, lines) if record]
    assert_same_rows(
        history_csv.select_valid_records(validated_df).drop("file_name", "date"),
        expected,
    )


@pytest.fixture
def exports(spark, tmp_path):
    # Synthetic export files, oldest first; one has a deliberately malformed line.
    files = {
        "players_empty.csv": "",
        "old players.csv": CSV_HEADER + "1,Old,May 2020,1,2\n",
        "New+PLAYERS, 100% [2].csv": CSV_HEADER
        + '2,"Open,May 2020,1,2\r\n\r\n3,New,May 2020,1,2\r\n',
        "players.csv.bak": CSV_HEADER,
    }
    export_dir = tmp_path / "work dir"
    export_dir.mkdir()
    for mtime, (name, text) in enumerate(files.items()):
        (export_dir / name).write_bytes(text.encode())
        os.utime(export_dir / name, (mtime, mtime))
    return ExportFolder(spark, str(export_dir))


def test_export_folder_selects_latest_eligible_file(exports):
    lines_df = exports.scan(exports.choose())
    assert collect_tuples(history_csv.select_records_with_dates(lines_df)) == [
        (3, "New", "May 2020", 1, 2, datetime.date(2020, 5, 1))
    ]
    assert collect_tuples(history_csv.bad_lines(lines_df)) == [
        ("New+PLAYERS, 100% [2].csv", '2,"Open,May 2020,1,2')
    ]
    assert exports.choose(token="OLD") == "old players.csv"
    assert exports.choose(file_name="players.csv.bak") == "players.csv.bak"
    with pytest.raises(MissingInputError, match="absent.csv"):
        exports.choose(file_name="absent.csv")


def test_export_audit_reports_line_counts_per_file(exports):
    assert_same_rows(
        export_file_audit(exports),
        [
            ("players_empty.csv", True, False, 0, 0, 0, 0, 0),
            ("old players.csv", True, False, 2, 0, 1, 1, 0),
            ("New+PLAYERS, 100% [2].csv", True, True, 4, 1, 1, 1, 1),
            ("players.csv.bak", False, False, 1, 0, 1, 0, 0),
        ],
    )


def test_export_folder_includes_only_committed_csv_job_output(spark, tmp_path):
    def run_audit():
        return export_file_audit(ExportFolder(spark, str(tmp_path))).select(
            "file_name", "n_good"
        )

    assert run_audit().isEmpty()
    record_df = create_df(
        spark, CLEANED_RECORD_SCHEMA, [(1, "A", "May 2020", 1, 2, None)]
    )
    for _ in range(2):
        with versions.new_version(spark, str(tmp_path / "players.csv")) as version_dir:
            history_csv.write_csv(record_df, version_dir)
    history_csv.write_csv(
        record_df, str(tmp_path / "players_unfinished.csv" / "v000001")
    )
    tables.replace_table(record_df, str(tmp_path / "store"), "t")

    assert collect_tuples(run_audit()) == [("players.csv", 1)]
    assert ExportFolder(spark, str(tmp_path)).choose() == "players.csv"


def test_latest_export_selection_ignores_uncommitted_rerun(spark, tmp_path):
    for name in ("players_old.csv", "players_new.csv"):
        with versions.new_version(spark, str(tmp_path / name)) as version_dir:
            history_csv.write_csv(
                create_df(spark, CLEANED_RECORD_SCHEMA, []), version_dir
            )
    (tmp_path / "players_old.csv" / "v000002").mkdir()
    assert ExportFolder(spark, str(tmp_path)).choose() == "players_new.csv"
