"""Test substring deduplication against brute-force window counts, and the index lifecycle."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error

from playtide.llm import queries
from playtide.llm.suffix_dedup import build_index_in_batches, remove_repeated_substrings
from playtide.llm.suffix_index import SuffixIndex
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    find_true_runs,
)
from tests.support.spark import get_final_plan


def brute_force_dedup(texts, min_length):
    """Yield the removed spans and remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(c[pos : pos + min_length]) for pos in range(len(c) - min_length + 1)]
        for c in contents
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    for content, hashes in zip(contents, hashes_by_doc):
        removed_mask = bytearray(len(content))
        for pos, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removed_mask[pos : pos + min_length] = b"\x01" * min_length
        yield find_true_runs(removed_mask), bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )


def make_edge_case_texts(rng, length):
    passage = random_text(rng, length // 3)
    base_text = random_text(rng, length)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (length, length - 1)
    )
    return [
        *(f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(25)),
        *(
            "".join(apply_random_edits(rng, base_text, 5, lambda: "#"))
            for _ in range(15)
        ),
        *[base_text] * 9,
        *(
            f"{n}{substring}{n}"
            for substring in (at_threshold, below_threshold)
            for n in range(2)
        ),
        *("".join(rng.choices("a\0", [9, 1], k=4 * length)) for _ in range(6)),
        *(
            "x" * length,
            "y" * (length + 1),
            "to be " * length + random_text(rng, 20) + "to be " * length,
        ),
        *(
            at_threshold[:9] + "!" * (length - 10),
            "!" * 9,
            below_threshold,
            below_threshold,
            "",
            None,
        ),
    ]


@pytest.mark.parametrize(
    ("length", "depth", "max_group"), [(400, 64, 1024), (40, 7, 4), (12, 12, 8)]
)
def test_removes_exactly_the_repeated_windows(
    spark, tiny_tasks, length, depth, max_group
):
    rng = random.Random(length)
    texts = make_edge_case_texts(rng, length)
    rng.shuffle(texts)
    documents_df = create_documents_df(spark, texts)
    index = build_index_in_batches(documents_df, 3, min_length=length, depth=depth)
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents_df, index, max_group),
        "removed_spans",
        "kept_bytes",
    )
    assert actual == list(brute_force_dedup(texts, length))


def test_index_merges_equal_size_levels_and_persists_across_restart(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, 30) for _ in range(4)]
    texts.append(texts[0][20:90])
    documents_df = create_documents_df(spark, texts)
    level_size_history = []
    index = SuffixIndex(spark, str(tmp_path), 40, 8)
    for doc_id in range(4):
        index.add(documents_df.filter(col("doc_id") == doc_id))
        level_size_history.append(index.level_sizes)
    assert level_size_history == [[1], [2], [2, 1], [4]]
    assert [path.name for path in tmp_path.glob("*/level*")] == ["level4"]

    with pytest.raises(Exception, match="lost"):
        index.add(documents_df.withColumn("text", raise_error("lost").cast("string")))
    reopened_index = SuffixIndex(spark, str(tmp_path), 40, 8)
    reopened_index.add(documents_df.filter("doc_id = 4"))
    assert reopened_index.level_sizes == [4, 1]
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents_df, reopened_index),
        "removed_spans",
        "kept_bytes",
    )
    assert actual == list(brute_force_dedup(texts, 40))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

    merge_plan = get_final_plan(
        reopened_index._merge(*map(str, tmp_path.glob("*/level*")))
    )
    assert "SortMergeJoin" in merge_plan and "Exchange" not in merge_plan
    with pytest.raises(ValueError, match="min_length"):
        SuffixIndex(spark, str(tmp_path))


def test_query_matches_reference_on_sample(spark, sample_dir):
    texts = collect_by_doc_id(queries.scan(spark, sample_dir, "documents"), "text")
    expected = [
        (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n_bytes, (spans, kept_bytes) in zip(
            (len((text or "").encode()) for text in texts),
            brute_force_dedup(texts, 400),
        )
    ]
    result_df = queries.repeated_strings(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
