"""Tests for identity groups on long chains and hubs, the worst cases for label propagation."""

import random

from playtide.operators import components, identity
from playtide.schemas import TABLE_SCHEMAS
from playtide.sources.storage import iterate
from tests.support.compare import assert_same_rows
from tests.support.spark import create_df


def test_long_chain_and_hot_name_converge_with_bounded_iterations_and_edges(
    spark, monkeypatch
):
    chain_ids = random.Random(3).sample(range(300), 300)
    pairs = [
        (appid, f"Name {n + offset}")
        for n, appid in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    pairs += [(appid, "Placeholder") for appid in range(1000, 3000)] + [
        (5000, None),
        (5001, None),
    ]
    edge_counts = []

    def iterate_spy(df, step, is_done):
        return iterate(
            df,
            step,
            lambda edges_df: edge_counts.append(edges_df.count()) or is_done(edges_df),
        )

    monkeypatch.setattr(components, "iterate", iterate_spy)
    groups_df = identity.game_identity_groups(
        create_df(spark, TABLE_SCHEMAS["games"], pairs)
    )

    expected = [(appid, 0, 300, 301) for appid in chain_ids]
    expected += [(appid, 1000, 2000, 1) for appid in range(1000, 3000)]
    assert_same_rows(groups_df, [*expected, (5000, 5000, 1, 0), (5001, 5001, 1, 0)])
    assert len(edge_counts) < 14
    assert max(edge_counts) <= len(pairs)


def test_only_final_iteration_remains_on_disk(spark, tmp_path, monkeypatch):
    edges_df = create_df(
        spark, "a long, b long", [(n, n + 1) for n in range(20)] + [(30, 30)]
    )
    monkeypatch.setattr("playtide.sources.storage._shared_folder", lambda _: tmp_path)
    components_df = components.find_connected_components(edges_df)
    assert_same_rows(components_df, [(n, 0) for n in range(1, 21)])
    assert len(list(tmp_path.iterdir())) == 1
