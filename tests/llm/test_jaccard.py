"""Test the Jaccard join's connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from playtide.llm import jaccard, queries
from playtide.llm.jaccard import (
    count_near_duplicates,
    group_near_duplicates,
    list_similar_pairs,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    split_words,
)


def brute_force_components(texts, n_words, percent):
    """Return each text's shingle count and the smallest index in its connected component."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[pos : pos + n_words]) for pos in starts})
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= percent * (len(left) + len(right) - n_common):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


@pytest.mark.parametrize(
    ("n_words", "percent", "syllables"), [(5, 80, 2), (1, 80, 1), (2, 55, 1)]
)
def test_components_match_brute_force(
    spark, tiny_tasks, monkeypatch, n_words, percent, syllables
):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 4)
    rng = random.Random(n_words)
    word_lists = [
        split_words(random_text(rng, rng.randrange(20 * n_words), syllables))
        for _ in range(40)
    ]
    for _ in range(260):
        parent = rng.choice(word_lists)
        word_lists.append(
            apply_random_edits(
                rng, parent, rng.randrange(4), lambda: random_text(rng, 1, 2)
            )
        )
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        create_documents_df(spark, texts), n_words, percent
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_components(texts, n_words, percent)


def test_similar_pairs_and_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 4)
    rng = random.Random(3)
    word_lists = [[], [], *(split_words(random_text(rng, 20)) for _ in range(4))]
    for _ in range(120):
        word_lists.append(
            apply_random_edits(
                rng,
                rng.choice(word_lists),
                rng.randrange(3),
                lambda: random_text(rng, 1),
            )
        )
    shingle_sets = [
        set(" ".join(words).encode().lower().split()) for words in word_lists
    ]
    pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    distinct_pairs = [
        pair
        for pair in pairs
        if all(shingle_sets.index(shingle_sets[i]) == i for i in pair)
    ]
    assert len(shingle_sets) < len(distinct_pairs) < len(pairs)

    documents_df = create_documents_df(spark, [" ".join(words) for words in word_lists])
    assert (
        sorted(map(tuple, list_similar_pairs(documents_df, 1).collect()))
        == distinct_pairs
    )
    expected_counts = [
        sum(i in pair for pair in pairs) for i in range(len(shingle_sets))
    ]
    assert (
        collect_by_doc_id(count_near_duplicates(documents_df, 1), "n_links")
        == expected_counts
    )


def test_threshold_boundary_and_short_texts(spark):
    texts = ["a b c d e f g h i", "A B C D E F G H", "a b c d e f"]
    texts += ["É x", "é x", "é  X", " ", " "]
    result_df = group_near_duplicates(create_documents_df(spark, texts))
    expected = [(5, 0), (4, 0), (2, 2), (1, 3), (1, 4), (1, 4), (0, 6), (0, 7)]
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == expected


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = jaccard._verified
    base_words = split_words(random_text(rng, 200))
    texts = [
        " ".join(
            apply_random_edits(rng, base_words, i % 3, lambda: random_text(rng, 1, 6))
        )
        for i in range(3000)
    ]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert set(
        collect_by_doc_id(
            group_near_duplicates(create_documents_df(spark, texts)), "component_id"
        )
    ) == {0}
    assert sum(pair_counts) < 5 * len(texts)


def test_query_matches_reference_on_sample(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_by_doc_id(
            queries.scan(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (n_shingles, doc_ids[min_index])
        for n_shingles, min_index in brute_force_components(texts, 5, 80)
    ]
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == expected
