"""Repetition-based text quality filters.

The metrics follow Rae et al. 2021 ("Scaling Language Models", appendix A): the fraction of a
text's characters that fall in duplicate lines, and in duplicate word n-grams of several
sizes. Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from playtide.llm import arrays
from playtide.llm.documents import make_temp_column_name, text_or_empty

# Characters typical of markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"
# Window size, in words, used to compute ``n_repeat_words``.
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for minimum text length, maximum repetition and maximum symbol ratio."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_line_coverage: float = 0.25
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.35, 3: 0.3, 5: 0.25, 10: 0.2}
    )


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of repeated values, and all but the first of each."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(arrays.is_run_start(hashes[order]))
    first_indices = np.minimum.reduceat(order, run_starts)
    is_duplicate = np.ones(len(hashes), dtype=bool)
    is_duplicate[first_indices] = False
    is_repeated = is_duplicate.copy()
    is_repeated[first_indices] = np.diff(run_starts, append=len(hashes)) > 1
    return is_repeated, is_duplicate


def _find_repeated_ngrams(
    words: arrays.WordSpans, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, repeated_starts, duplicate_starts)`` for each n from 2 to ``max_n``.

    ``repeated_starts`` indexes every occurrence of a repeated n-gram; ``duplicate_starts``
    excludes the first occurrence of each.

    An n-gram's hash is computed incrementally from that of its first n - 1 words. It can only
    repeat if that prefix does, so each iteration checks only the previous iteration's matches.
    """
    text_ids = arrays.sizes_to_segment_ids(np.diff(words.bounds))
    starts = np.arange(len(text_ids))
    words_remaining = words.bounds[1:][text_ids] - starts
    hashes = words.hashes + arrays.mix64(text_ids)
    for n in range(2, max_n + 1):
        in_bounds = words_remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * arrays.HASH_BASE + words.hashes[starts + n - 1]
        is_repeated, is_duplicate = _flag_duplicates(hashes)
        yield n, starts[is_repeated], starts[is_duplicate]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _build_coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, dtype=bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered


def _find_duplicate_lines(
    data: np.ndarray, bounds: np.ndarray, words: arrays.WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index range of each line that duplicates an earlier line of the same text."""
    line_bounds = np.union1d(bounds, np.flatnonzero(data == ord("\n")) + 1)
    word_bounds = np.searchsorted(words.starts, line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(word_bounds))
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    sizes = ends - starts - (data[ends - 1] == ord("\n"))
    text_ids = np.searchsorted(bounds, starts, side="right")
    _, is_duplicate = _flag_duplicates(
        arrays.hash_spans(data, starts, sizes) + arrays.mix64(text_ids)
    )
    return (
        word_bounds[nonblank_lines[is_duplicate]],
        word_bounds[nonblank_lines[is_duplicate] + 1],
    )


def _compute_text_metrics(texts: pa.Array, ngram_sizes: list[int]) -> pa.StructArray:
    data, bounds = arrays.get_utf8_buffers(texts)
    words = arrays.split_words(data, bounds)
    is_char_start = arrays.is_word_byte(data) & (data & 0xC0 != 0x80)
    word_lengths = np.add.reduceat(is_char_start, words.starts, dtype=np.int32)
    char_offsets = arrays.sizes_to_bounds(word_lengths)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
    )
    line_starts, line_ends = _find_duplicate_lines(data, bounds, words)
    line_bounds = np.searchsorted(line_starts, words.bounds)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, bounds)),
        "n_dup_lines": np.diff(line_bounds),
        "line": arrays.sum_segments(
            char_offsets[line_ends] - char_offsets[line_starts], line_bounds
        ),
    }
    for n, repeated_starts, duplicate_starts in _find_repeated_ngrams(
        words, max([_REPEAT_WINDOW, *ngram_sizes])
    ):
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = arrays.sum_segments(
                _build_coverage_mask(repeated_starts, n, len(word_lengths)),
                words.bounds,
            )
        if n in ngram_sizes:
            metrics[f"ngram{n}"] = arrays.sum_segments(
                _build_coverage_mask(duplicate_starts, n, len(word_lengths))
                * word_lengths,
                words.bounds,
            )
    field_names = [*_COUNT_COLUMNS, "line", *(f"ngram{n}" for n in ngram_sizes)]
    return pa.StructArray.from_arrays(
        [metrics[name] for name in field_names], field_names
    )


def assess_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated three-word windows, including the first occurrence.
    - ``line_coverage`` and ``ngram<n>_coverage``: the fraction of ``word_chars`` in lines or
      n-grams that occur earlier in the text.
    - ``base_failed``: the text has too few words, or too many of them in repeated windows.
    - ``kept``: ``base_failed`` is false, and all coverages and the symbol-to-word ratio are
      within their thresholds.

    A null or empty text scores 0 on every metric and fails as too short. Only ``text`` is read,
    so ids and duplicate rows do not affect the result. See ``playtide.llm`` for how other
    columns are handled.
    """
    ngram_sizes = sorted(rules.max_ngram_coverage)
    if min(ngram_sizes, default=2) < 2:
        raise ValueError("n-grams have at least two words")
    thresholds = {"line": rules.max_line_coverage}
    thresholds |= {f"ngram{n}": rules.max_ngram_coverage[n] for n in ngram_sizes}

    @arrow_udf(", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, *thresholds)))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = arrays.chunk_texts(texts)
        return pa.concat_arrays(
            [_compute_text_metrics(texts[chunk], ngram_sizes) for chunk in chunks]
        )

    temp_col_name = make_temp_column_name(documents_df, "measures")
    metrics = col(temp_col_name)
    coverage = {
        unit: metrics[unit] / greatest(metrics["word_chars"], lit(1))
        for unit in thresholds
    }
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_words_percent * metrics["n_words"]
    )
    symbols_ok = metrics["n_symbols"] <= rules.max_symbols_per_word * metrics["n_words"]
    coverage_ok = reduce(
        and_, (coverage[unit] <= threshold for unit, threshold in thresholds.items())
    )
    # Mark the UDF nondeterministic so that filtering on the flags does not evaluate it twice.
    return (
        documents_df.withColumn(
            temp_col_name, compute_metrics.asNondeterministic()(text_or_empty())
        )
        .withColumns({name: metrics[name] for name in _COUNT_COLUMNS})
        .withColumns(
            {f"{unit}_coverage": fraction for unit, fraction in coverage.items()}
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & symbols_ok & coverage_ok,
            }
        )
        .drop(temp_col_name)
    )
