"""Test repetition metrics against brute-force n-gram counting."""

import random
from collections import Counter

from pyspark.sql.functions import col

from playtide.llm import queries
from playtide.llm.quality import QualityRules, assess_quality
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    random_text,
    split_words,
)
from tests.support.spark import get_final_plan

NGRAM_LENGTHS = sorted(QualityRules().max_ngram_coverage)
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
METRIC_COLUMNS += ["line_coverage", *(f"ngram{n}_coverage" for n in NGRAM_LENGTHS)]


def brute_force_metrics(text):
    words = split_words(text)
    n_chars = len("".join(words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for pos, line in enumerate(lines) if lines.index(line) < pos
    ]

    def find_repeated_positions(n, include_first):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts, first_positions = Counter(ngrams), {}
        return {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if (
                counts[ngram] > 1
                if include_first
                else first_positions.setdefault(ngram, pos) < pos
            )
            for offset in range(n)
        }

    n_repeat_words = len(find_repeated_positions(3, True))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    repeated_word_lists = [split_words(" ".join(duplicate_lines))]
    repeated_word_lists += (
        [words[pos] for pos in find_repeated_positions(n, False)] for n in NGRAM_LENGTHS
    )
    return (
        *(len(words), n_chars, n_symbols, len(duplicate_lines), n_repeat_words),
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
        *(
            len("".join(word_list)) / max(n_chars, 1)
            for word_list in repeated_word_lists
        ),
    )


def test_metrics_match_brute_force_on_edge_cases(spark, tiny_tasks):
    rng = random.Random(9)
    fragments = ["a", "é雪", "#|", "\0", "\N{NO-BREAK SPACE}", "nine-byte"]
    fragments += [" ", " ", "\n", "\r\n", "\v"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(n)))
        for n in [9] * 150 + [400] * 50
    ]
    texts += [None, "", "\n\n", "a a a a", "a b c", "a b c"]
    actual = collect_by_doc_id(
        assess_quality(create_documents_df(spark, texts)), *METRIC_COLUMNS
    )
    assert actual == [brute_force_metrics(text) for text in texts]


def test_each_rule_rejects_independently(spark):
    rng = random.Random(1)
    repeated_passage = random_text(rng, 24)
    repeated_line = random_text(rng, 1, 40)
    expected_by_text = {
        random_text(rng, 50): (False, True),
        random_text(rng, 49): (True, False),
        f"{repeated_passage} {repeated_passage} {random_text(rng, 47)}": (True, False),
        f"{repeated_passage} {repeated_passage} {random_text(rng, 48)}": (False, False),
        "\n".join(f"{repeated_line}\n{random_text(rng, 10)}" for _ in range(6)): (
            False,
            False,
        ),
        random_text(rng, 50).replace(" ", "$$ "): (False, False),
    }
    result_df = assess_quality(create_documents_df(spark, expected_by_text))
    assert collect_by_doc_id(result_df, "base_failed", "kept") == list(
        expected_by_text.values()
    )
    assert get_final_plan(result_df.filter("kept")).count("ArrowEvalPython") == 1


def test_query_keeps_sample_documents_labelled_good(spark, sample_dir):
    texts = collect_by_doc_id(queries.scan(spark, sample_dir, "documents"), "text")
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert collect_by_doc_id(result_df, *METRIC_COLUMNS) == [
        brute_force_metrics(text) for text in texts
    ]
    assert "Exchange" not in get_final_plan(result_df)
    labelled_good_df = result_df.join(
        queries.scan(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert labelled_good_df.filter(~col("base_failed") & ~col("kept")).isEmpty()
