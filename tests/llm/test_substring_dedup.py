"""Test deduplication of lines, paragraphs and sentences."""

import re

import pytest
from pyspark.sql.functions import col, get, lit

from playtide.llm import queries
from playtide.llm.substring_dedup import remove_repeated_units
from tests.llm.corpus import collect_by_doc_id, create_documents_df, find_true_runs


def normal(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def test_line_matching_ignores_case_punctuation_and_whitespace(spark):
    texts = [
        "Über alles, 雪!\nok\nÜBER  ALLES 雪",
        "ok\n - über alles: 雪\r\nuber alles 雪",
    ]
    result_df = remove_repeated_units(create_documents_df(spark, texts), min_chars=5)
    assert collect_by_doc_id(result_df, "text", "removed_spans", "n_removed") == [
        ("Über alles, 雪!\nok\n", [(18, 31)], 13),
        ("uber alles 雪", [(0, 21)], 21),
    ]


def test_paragraph_matching_ignores_line_breaks(spark):
    texts = ["one two\nthree\n \nfour five", "one\ntwo three\n\nfour five\nsix"]
    result_df = remove_repeated_units(
        create_documents_df(spark, texts), ["paragraph"], 5
    )
    assert collect_by_doc_id(result_df, "text") == [texts[0], "four five\nsix"]


def test_removes_duplicate_sentences_within_line(spark):
    texts = ["It was copied. So was this!"]
    texts += ["Mine first. It was copied. Mine too. So was this!\nEnd"]
    result_df = remove_repeated_units(
        create_documents_df(spark, texts), ["line", "sentence"], 5
    )
    assert collect_by_doc_id(result_df, "text") == [
        texts[0],
        "Mine first. Mine too. \nEnd",
    ]


@pytest.mark.parametrize("units", [["line"], ["sentence"], ["line", "sentence"]])
def test_removes_entire_duplicate_passage_of_short_lines(spark, units):
    passage = "\n\n".join(f"verse number {n}" for n in range(20))
    texts = [
        passage,
        passage,
        "verse number 1\nmine\nverse number 2\nmine too\nverse number 3",
    ]
    result_df = remove_repeated_units(create_documents_df(spark, texts), units)
    assert collect_by_doc_id(result_df, "text") == [passage, "", texts[2]]


def test_min_chars_applies_to_normalized_run_length(spark):
    texts = ["one\ntwo\nfour", "One!!\n--\nTwo!!\nfirst", "One!!\n--\nFour!!\nsecond"]
    result_df = remove_repeated_units(
        create_documents_df(spark, texts), min_chars=len("one four")
    )
    assert collect_by_doc_id(result_df, "text") == [*texts[:2], "second"]


def test_keeps_occurrence_in_best_ranked_document(spark):
    rank = get(lit([None, 2, 1, 1]), col("doc_id").cast("int"))
    result_df = remove_repeated_units(
        create_documents_df(spark, ["same line"] * 4), min_chars=5, rank=rank
    )
    assert collect_by_doc_id(result_df, "text") == ["", "", "same line", ""]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="paragraph"):
        remove_repeated_units(create_documents_df(spark, []), ["page"])


def test_query_matches_reference_on_sample(spark, sample_dir, tiny_tasks):
    seen, expected = set(), []
    for text in collect_by_doc_id(queries.scan(spark, sample_dir, "documents"), "text"):
        duplicate_spans, removed_mask = [], bytearray(len(text or ""))
        for pattern in (r".*\n?", r".*?(?:[.!?] |$)"):
            for unit in re.finditer(pattern, text or "", re.MULTILINE):
                normalized = normal(unit[0])
                if normalized and (pattern, normalized) in seen:
                    duplicate_spans.append(unit.span())
                seen.add((pattern, normalized))
        merged_spans = []
        for start, end in sorted(duplicate_spans):
            if merged_spans and not normal(text[merged_spans[-1][1] : start]):
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])
        for start, end in merged_spans:
            if len(normal(text[start:end])) >= 32:
                removed_mask[start:end] = b"\x01" * (end - start)
        kept_text = text and "".join(
            char for char, is_removed in zip(text, removed_mask) if not is_removed
        )
        expected.append((kept_text, find_true_runs(removed_mask)))
    result_df = queries.deduplicated_passages(spark, sample_dir)
    assert collect_by_doc_id(result_df, "text", "removed_spans") == expected
