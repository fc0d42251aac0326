"""Test benchmark matching against a brute-force alignment of every passage and document.

The benchmark items and the edits applied to their copies are synthetic.
"""

import random
import re

import pytest

from playtide.llm import decontamination, queries
from playtide.llm.decontamination import MatchRules, find_contamination
from playtide.llm.sharing import Shared
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    random_text,
)
from tests.support.spark import create_df

ITEM_SCHEMA = "item_id long, text string"


def normal(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(20, 20, 3), MatchRules(12, 0, 5)]
)
def test_matches_agree_with_brute_force_alignment(spark, monkeypatch, rules):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(rules.q)
    items = [random_text(rng, n_words) for n_words in (1, 2, 4, 9, 14, 30)]
    texts = []
    for item in items * 10:
        n_edits = rng.randrange(2 + len(item) * rules.edit_percent // 50)
        edited = "".join(
            apply_random_edits(rng, item, n_edits, lambda: rng.choice("xyz"))
        )
        texts.append(
            random_text(rng, rng.randrange(3))
            + edited
            + random_text(rng, rng.randrange(3))
        )

    def has_fuzzy_match(item, text):
        item, text, size = normal(item), normal(text), rules.passage_chars
        windows = [item[pos : pos + size] for pos in range(len(item) - size + 1)]
        passages = [
            (passage, rules.budget(len(passage)))
            for passage in rules.passages(item) + windows
        ]
        candidates = [
            (passage, max_edits)
            for passage, max_edits in passages
            if len(passage) - max_edits <= len(text)
        ]
        return any(
            edit_distance(passage, text, True) <= max_edits
            for passage, max_edits in candidates
        )

    expected = [
        [item_id for item_id, item in enumerate(items) if has_fuzzy_match(item, text)]
        for text in texts
    ]
    assert 10 < sum(map(bool, expected)) < len(texts)
    benchmark_df = create_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, rules, block_passages=25
    )
    assert collect_by_doc_id(result_df, "matches.item_id") == expected


@pytest.mark.parametrize("n_chars", [81, 159, 239, 400])
def test_finds_excerpt_at_any_offset(spark, n_chars):
    rng = random.Random(n_chars)
    item = "".join(rng.choices("abcdefghijklmnop", k=n_chars))
    excerpts = [item[pos : pos + 80] for pos in range(n_chars - 79)]
    edited = [
        "".join(apply_random_edits(rng, excerpt, 8, lambda: "z"))
        for excerpt in excerpts
    ]
    texts = [
        f"xx {text} yy"
        for text in excerpts + edited + [excerpt[:71] for excerpt in excerpts]
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts), create_df(spark, ITEM_SCHEMA, [(0, item)])
    )
    assert collect_by_doc_id(result_df, "contaminated") == [True] * 2 * len(
        excerpts
    ) + [False] * len(excerpts)


def test_passage_matches_when_every_window_exceeds_edit_budget(spark):
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=100))
    texts = [item[:45] + "z" * n + item[45 + n :] for n in (10, 11)]
    result_df = find_contamination(
        create_documents_df(spark, texts), create_df(spark, ITEM_SCHEMA, [(0, item)])
    )
    assert collect_by_doc_id(result_df, "matches") == [[(0, 0, 100, 10)], []]


def test_match_offsets_refer_to_original_text(spark):
    item = "Which river flows through the old town of Zürich, and where does it end?"
    uppercase_variant = (
        "WHICH  RIVER -- FLOWS\nTHROUGH THE OLD TOWN OF ZURICH AND WHERE DOES IT END"
    )
    texts = [
        f"雪... {uppercase_variant}!!",
        item[:35],
        item[35:],
        "to be " * 200_000 + item,
    ]
    benchmark_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(None, item), (None, item), (2, None), (3, ""), (4, "town")],
    )
    result_df = find_contamination(
        create_documents_df(spark, texts).coalesce(1), benchmark_df
    )
    assert collect_by_doc_id(result_df, "contaminated", "matches") == [
        (True, [(None, 5, 5 + len(uppercase_variant), 1)]),
        (False, []),
        (False, []),
        (True, [(None, 1_200_000, 1_200_000 + len(item) - 1, 0)]),
    ]
    empty_benchmark_result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df.limit(0)
    )
    assert collect_by_doc_id(empty_benchmark_result_df, "contaminated") == [False] * 4


def test_block_size_is_bounded_and_items_are_deduplicated(spark, monkeypatch):
    block_sizes = []

    def shared_spy(spark, build, block, rules):
        block_sizes.append(len(block))
        return Shared(spark, build, block, rules)

    monkeypatch.setattr(decontamination, "Shared", shared_spy)
    item = " ".join(f"w{n:03}" for n in range(100))
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(7, item), (7, item.upper())] * 500)
    documents_df = create_documents_df(
        spark, [item[:200], item[-200:], "nothing of the kind"]
    )
    result_df = find_contamination(documents_df, benchmark_df, block_passages=4)
    assert collect_by_doc_id(result_df, "matches.item_id") == [[7], [7], []]
    assert block_sizes == [4, 4, 3]


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="at least one passage"):
        find_contamination(
            create_documents_df(spark, ["text"]),
            create_df(spark, ITEM_SCHEMA, []),
            block_passages=0,
        )


def test_query_finds_all_verbatim_items_in_sample(spark, sample_dir):
    texts = collect_by_doc_id(queries.scan(spark, sample_dir, "documents"), "text")
    items = [
        normal(row.text)
        for row in queries.scan(spark, sample_dir, "benchmark").collect()
    ]
    expected = [any(item in text for item in items) for text in map(normal, texts)]
    assert any(expected)
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )
