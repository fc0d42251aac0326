"""Passage deduplication by hashing text units (paragraphs, lines or sentences).

Each unit is normalized and hashed, and the digests are grouped across the corpus. The
best-ranked occurrence of each is kept, and runs of duplicates are removed from their documents.
Only digests and offsets are shuffled until the spans to remove are joined back to the texts.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from playtide.llm import arrays
from playtide.llm.documents import (
    DOC_TYPE,
    SPANS_TYPE,
    document_key,
    find_later_occurrences,
    text_or_empty,
    with_removed_spans,
    filter_duplicate_keys,
    strip_removed_spans,
)
from playtide.llm.folding import SPACE, TextNormalizer, to_code_points
from playtide.sources.storage import materialize, workspace


def _find_line_boundaries(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``bounds`` with a boundary added after each newline."""
    return np.union1d(bounds, np.flatnonzero(points == ord("\n")) + 1)


def _find_paragraph_boundaries(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``bounds`` with a boundary added after each blank line."""
    line_bounds = _find_line_boundaries(points, bounds)
    return np.union1d(
        bounds, line_bounds[1:][arrays.sum_segments(points > SPACE, line_bounds) == 0]
    )


def _find_sentence_boundaries(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``bounds`` with a boundary added after each ``.``, ``!`` or ``?`` and its trailing space.

    Boundaries are also added on both sides of each newline, so that newlines adjacent to a
    removed run are preserved.
    """
    is_terminator = np.logical_or.reduce(
        [points[:-1] == terminator for terminator in b".!?"]
    )
    sentence_ends = np.flatnonzero(is_terminator & (points[1:] == SPACE))
    newlines = np.flatnonzero(points == ord("\n"))
    return np.union1d(
        bounds, np.concatenate([sentence_ends + 2, newlines, newlines + 1])
    )


_BOUNDARY_FINDERS = {
    "paragraph": _find_paragraph_boundaries,
    "line": _find_line_boundaries,
    "sentence": _find_sentence_boundaries,
}


def _hash_units(
    batches: Iterable[pa.RecordBatch], units: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per unit that has a word. ``offset`` and ``size`` refer to the normalized text."""
    normalizer = TextNormalizer()
    for batch in arrays.split_batches(batches):
        points, bounds = to_code_points(batch["text"].to_pylist())
        for unit_idx, unit in enumerate(units):
            unit_bounds = _BOUNDARY_FINDERS[unit](points, bounds)
            normalized = normalizer.fold(points, unit_bounds)
            sizes = np.diff(normalized.bounds)
            nonempty_units = np.flatnonzero(sizes)
            row_indices = (
                np.searchsorted(bounds, unit_bounds[nonempty_units], side="right") - 1
            )
            offsets = arrays.sizes_to_bounds(sizes[nonempty_units] + 1)[:-1]
            yield pa.record_batch(
                {
                    "digest": arrays.digest_spans(
                        normalized.points,
                        normalized.bounds[nonempty_units],
                        normalized.bounds[nonempty_units + 1],
                        seed=unit_idx,
                    ),
                    "rank": batch["rank"].take(row_indices),
                    "doc": batch["doc"].take(row_indices),
                    "start": unit_bounds[nonempty_units] - bounds[row_indices],
                    "end": unit_bounds[nonempty_units + 1] - bounds[row_indices],
                    "offset": (
                        offsets - offsets[np.searchsorted(row_indices, row_indices)]
                    ).astype(np.int32),
                    "size": sizes[nonempty_units].astype(np.int32),
                }
            )


def _runs(units: list[dict], min_chars: int) -> Iterator[dict]:
    """Merge units with no word between them and return the spans of runs of at least ``min_chars``."""
    runs = []
    for unit in units:
        if not runs or unit["offset"] > runs[-1]["offset"] + runs[-1]["size"] + 1:
            runs.append(unit)
        run = runs[-1]
        run["size"] = max(run["size"], unit["offset"] + unit["size"] - run["offset"])
        run["start"], run["end"] = min(run["start"], unit["start"]), max(
            run["end"], unit["end"]
        )
    return (
        {"start": run["start"], "end": run["end"]}
        for run in runs
        if run["size"] >= min_chars
    )


def _find_long_duplicate_runs(duplicates_df: DataFrame, min_chars: int) -> DataFrame:
    """Return ``(doc, removed_spans)`` with each document's duplicate runs of at least ``min_chars``."""

    @arrow_udf(SPANS_TYPE)
    def merge_units(unit_lists: pa.Array) -> pa.Array:
        spans = [
            list(_runs(doc_units, min_chars)) for doc_units in unit_lists.to_pylist()
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    sorted_units = sort_array(collect_set(struct("offset", "size", "start", "end")))
    doc_units_df = duplicates_df.groupBy("doc").agg(sorted_units.alias("units"))
    return doc_units_df.select("doc", merge_units("units").alias("removed_spans"))


def remove_repeated_units(
    documents_df: DataFrame,
    units: Sequence[str] = ("line",),
    min_chars: int = 32,
    rank: Column | None = None,
) -> DataFrame:
    """Remove runs of units from ``text`` that, once normalized, match earlier units of the same type.

    ``units`` are any of ``"paragraph"``, ``"line"`` and ``"sentence"``; the last detects
    passages pasted into the middle of a line. Case, punctuation and whitespace are ignored.
    Duplicate units of any type and length form a run if no word separates them, regardless of
    where each first occurred. A run is removed in full unless its normalized length is below
    ``min_chars``, since such short text is too common to count as a duplicate.

    Occurrences are ordered by the numeric ``rank`` (e.g. source priority) with nulls last,
    then by document and position. Adds ``removed_spans``, in code points of the original text,
    and their total length ``n_removed``. A unit is removed along with its trailing separator.
    Fully removed documents are kept with empty text. See ``playtide.llm`` for edge-case rows.
    """
    if not units or not set(units) <= _BOUNDARY_FINDERS.keys():
        raise ValueError(f"units must be among {', '.join(_BOUNDARY_FINDERS)}")
    rank = lit(0) if rank is None else rank
    texts_df = documents_df.select(
        coalesce(rank.cast("double"), lit(float("inf"))).alias("rank"),
        document_key().alias("doc"),
        text_or_empty().alias("text"),
    )
    digests_df = texts_df.mapInArrow(
        lambda batches: _hash_units(batches, units),
        f"digest binary, rank double, doc {DOC_TYPE}, start long, end long, offset int, size int",
    )
    location = struct("rank", "doc", "start", "end", "offset", "size").alias("place")
    with workspace(documents_df.sparkSession) as stage:
        occurrences_df = stage(digests_df).select("digest", location)
        later_occurrences_df = find_later_occurrences(
            stage(filter_duplicate_keys(occurrences_df, "digest")), "digest"
        )
        # A document can appear in several rows with different ranks; exclude those self-matches.
        duplicates_df = later_occurrences_df.filter(
            "place.doc != first.doc OR place.start != first.start"
        )
        spans_df = materialize(
            _find_long_duplicate_runs(duplicates_df.select("place.*"), min_chars)
        )
    annotated_df = with_removed_spans(documents_df, spans_df)
    return annotated_df.withColumn("text", strip_removed_spans(col("text")))
