"""Tests for interrupting and resuming the job pipeline."""

from dataclasses import replace

import pytest

from playtide.errors import MissingInputError
from playtide.jobs import load
from playtide.jobs.chain import STAGES, Chain
from playtide.operators.cleaning import ActivityRule
from playtide.sources.tables import write_table
from tests.support import awkward, pages, records, series
from tests.support.compare import assert_same_rows
from tests.support.spark import AS_OF


@pytest.fixture
def chain(spark, tmp_path):
    page = awkward.render_history_page(
        [(awkward.label(n), 90.5 * n + n % 5, n) for n in range(30)]
    )
    page_tables = {
        "ranking_pages": [
            (1, "top", 200, awkward.render_ranking_page((1, "A")), awkward.FETCHED_AT)
        ],
        "game_pages": [(1, f"{awkward.BASE_URL}1", 200, page, awkward.FETCHED_AT)],
    }
    return Chain(
        spark,
        awkward.write_tables(tmp_path, page_tables),
        str(tmp_path / "work"),
        AS_OF,
    )


@pytest.mark.parametrize(("earlier", "stage"), list(zip(STAGES, list(STAGES)[1:])))
def test_missing_input_error_names_upstream_stage(chain, earlier, stage):
    with pytest.raises(MissingInputError, match=f"run stage {earlier} first"):
        chain.run_stage(stage)


def test_interrupted_run_resumes_from_failed_stage(chain, tmp_path, monkeypatch):
    def fail_on_history_write(df, directory, name):
        if name == "player_history":
            raise InterruptedError
        return write_table(df, directory, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "write_table", fail_on_history_write)
        chain.run()
    with pytest.raises(MissingInputError):
        chain.run_stage("forecast")

    scores_df = chain.run()

    cleaned = records.clean_records(row[1:] for row in pages.collected(chain.pages_dir))
    assert_same_rows(
        scores_df,
        series.compute_test_scores(series.build_feature_rows(*records.load(cleaned))),
    )
    attempt_counts = [
        len(list((tmp_path / "work" / name).iterdir())) for name in STAGES.values()
    ]
    assert attempt_counts == [1, 1, 1, 1]

    assert all(map(chain.is_done, STAGES))
    stricter_chain = replace(chain, rule=ActivityRule(900, 2))
    assert [stricter_chain.is_done(stage) for stage in ("collect", "clean")] == [
        True,
        False,
    ]
    stricter_chain.run_stage("clean")
    assert [stricter_chain.is_done(stage) for stage in ("clean", "load")] == [
        True,
        False,
    ]

    game_pages_path = tmp_path / "game_pages.parquet"
    game_pages_path.write_bytes(bytes(game_pages_path.stat().st_size))
    assert not chain.is_done("collect")


def test_collect_stage_requires_input_pages(chain, tmp_path):
    with pytest.raises(
        MissingInputError, match="stage collect not found: .*ranking_pages"
    ):
        replace(chain, pages_dir=str(tmp_path / "absent")).run()
