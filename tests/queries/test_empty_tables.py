"""Test that every query handles empty input tables."""

import pytest

from playtide.errors import MissingInputError
from playtide.plans.catalog import named_queries
from tests.support import awkward

# Reports that return a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "cleaning_report": 1,
    "constraint_report": 7,
    "database_summary": 1,
    "dataset_profile": 1,
    "trim_parameter_sweep": 9,
}
QUERIES_REQUIRING_FILE = ["load_newest_export"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() - QUERIES_REQUIRING_FILE)
)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(
        named_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_FILE)
def test_query_raises_on_missing_file(spark, empty_dir, name):
    with pytest.raises(MissingInputError, match="contains 'players'"):
        named_queries()[name](spark, empty_dir)
