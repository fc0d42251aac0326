"""Compare results as multisets of rows, with a tolerance for floating-point values."""

import math
from collections import defaultdict


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _group_by_exact_values(rows):
    groups = defaultdict(list)
    for row in rows:
        key = repr(["float" if isinstance(value, float) else value for value in row])
        groups[key].append([float(value) for value in row if isinstance(value, float)])
    return groups


def _round_floats(values):
    return [float(f"{value:.10g}") for value in values]


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    """Assert that ``actual`` (a DataFrame or list of rows) matches ``expected``, ignoring order."""
    actual_groups = _group_by_exact_values(
        actual if isinstance(actual, list) else collect_tuples(actual)
    )
    expected_groups = _group_by_exact_values(expected)
    extra = sorted(actual_groups.keys() - expected_groups.keys())
    missing = sorted(expected_groups.keys() - actual_groups.keys())
    assert not extra and not missing, f"unexpected {extra[:5]}, missing {missing[:5]}"
    for key, rows in actual_groups.items():
        assert len(rows) == len(
            expected_groups[key]
        ), f"{key}: {len(rows)} rows, not {len(expected_groups[key])}"
        for actual_row, expected_row in zip(
            sorted(rows, key=_round_floats),
            sorted(expected_groups[key], key=_round_floats),
        ):
            all_close = all(
                math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
                for a, b in zip(actual_row, expected_row)
            )
            assert all_close, f"{key}: {actual_row}, not {expected_row}"
