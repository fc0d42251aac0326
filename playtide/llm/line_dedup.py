"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

An edit inserts, deletes or replaces a word. Two lines are within k edits if and only if
deleting the words in which they differ leaves the same variant, with at most k gaps (Bocek
et al. 2007, "Fast Similarity Search in Large Dictionaries"). A variant's key includes its gap
positions, so all lines with the same key are near duplicates of each other. Each line is
therefore compared only with the earliest line for that key, and the number of comparisons for
heavily templated text is linear rather than quadratic.

A line has about (2 * words)^k / k! variants. Two lossless steps skip variant generation for
most lines: exact duplicates are represented by their first occurrence, and a line that shares
none of its k + 1 segments with a different line is pruned, as it can have no near duplicate.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    xxhash64,
)

from playtide.llm import arrays
from playtide.llm.documents import (
    DOC_TYPE,
    select_keyed_texts,
    find_later_occurrences,
    merge_spans,
    with_removed_spans,
    filter_duplicate_keys,
    strip_removed_spans,
)
from playtide.operators.joins import join_lookup
from playtide.sources.storage import Transform, materialize, workspace

_LOCATION_TYPE = f"struct<doc: {DOC_TYPE}, start: long, end: long>"
_VARIANTS_PER_BATCH = 1 << 17
# Segment lengths grow in steps of this many words, so most near duplicates are split the same way.
_LENGTH_STEP = 4


class _WordPrefixHashes:
    """Prefix sums for the polynomial hash of any word range, shifted to any position in a line."""

    def __init__(self, hashes: np.ndarray, max_edits: int):
        n_powers = len(hashes) + max_edits + 1
        inverse = np.uint64(pow(int(arrays.HASH_BASE), -1, 1 << 64))
        self._powers = np.cumprod(np.full(n_powers, arrays.HASH_BASE))
        self._inverses = np.cumprod(np.full(n_powers, inverse))
        self._sums = np.cumulative_sum(
            hashes * self._powers[: len(hashes)], include_initial=True
        )

    def between(self, starts: np.ndarray, ends: np.ndarray, position) -> np.ndarray:
        shift_factor = self._inverses[starts] * self._powers[position]
        return (self._sums[ends] - self._sums[starts]) * shift_factor


class _PartialVariants(NamedTuple):
    """Variants built up to their last gap: line index, next word, positions filled and hash."""

    line: np.ndarray
    next_word: np.ndarray
    filled: np.ndarray
    hashes: np.ndarray


def _compute_segment_keys(
    words: arrays.WordSpans, lines: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a row of keys per line. Near duplicates keyed at the same length share at least one.

    Split ``lengths`` words of the shorter line into k + 1 segments. At least one segment is
    unedited and preceded by no more edits than segments (Li et al. 2011, "Pass-Join"), which
    bounds its shift in the other line. The last segment is anchored to the end of the line, so
    it needs no shift.
    """
    prefix_hashes = _WordPrefixHashes(words.hashes, max_edits)
    line_starts = words.bounds[lines]
    line_ends = words.bounds[lines + 1]
    size = lengths // (max_edits + 1)
    keys = [prefix_hashes.between(line_ends - size, line_ends, max_edits)]
    for segment in range(max_edits):
        for shift in range(-segment, segment + 1):
            starts = np.clip(
                line_starts + segment * size + shift, line_starts, line_ends - size
            )
            keys.append(prefix_hashes.between(starts, starts + size, segment))
    return (np.column_stack(keys) + arrays.mix64(lengths)[:, np.newaxis]).view(np.int64)


def _build_blocking_keys(
    words: arrays.WordSpans, lines: np.ndarray, max_edits: int, min_near_words: int
) -> pa.ListArray:
    """Build keys for each line's length bucket and that of its shortest possible near duplicate."""
    n_words = np.diff(words.bounds)[lines]
    step = _LENGTH_STEP * (max_edits + 1)
    extra_words = np.maximum(
        n_words[:, np.newaxis] - [0, max_edits] - min_near_words, 0
    )
    lengths = min_near_words + extra_words - extra_words % step
    is_used = np.column_stack(
        [n_words >= min_near_words, lengths[:, 1] < lengths[:, 0]]
    )
    keys = _compute_segment_keys(
        words, np.repeat(lines, is_used.sum(axis=1)), lengths[is_used], max_edits
    )
    bounds = arrays.sizes_to_bounds(is_used.sum(axis=1) * keys.shape[1])
    return pa.ListArray.from_arrays(bounds.astype(np.int32), keys.ravel())


def _index_lines(
    batches: Iterable[pa.RecordBatch],
    max_edits: int,
    min_words: int,
    min_near_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        line_texts = doc_lines.flatten()
        line_bounds = doc_lines.offsets.to_numpy()
        data, bounds = arrays.get_utf8_buffers(line_texts)
        words = arrays.split_words(data, bounds)
        lines = np.flatnonzero(np.diff(words.bounds) >= min_words)
        rows = np.searchsorted(line_bounds, lines, side="right") - 1

        char_offsets = arrays.sizes_to_bounds(pc.utf8_length(line_texts).to_numpy() + 1)
        doc_starts = char_offsets[line_bounds[rows]]
        doc_ends = char_offsets[line_bounds[rows + 1]] - 1
        starts = char_offsets[lines]
        ends = np.minimum(char_offsets[lines + 1], doc_ends)
        location_fields = [
            batch["doc"].take(rows),
            starts - doc_starts,
            ends - doc_starts,
        ]
        yield pa.record_batch(
            {
                "place": pa.StructArray.from_arrays(
                    location_fields, ["doc", "start", "end"]
                ),
                "digest": arrays.digest_spans(data, bounds[lines], bounds[lines + 1]),
                "segments": _build_blocking_keys(
                    words, lines, max_edits, min_near_words
                ),
            }
        )


def _slice_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        rows = zip(batch["text"].to_pylist(), batch["places"].to_pylist())
        lines = [
            text[span["start"] : span["end"]] for text, spans in rows for span in spans
        ]
        yield pa.record_batch({"place": batch["places"].flatten(), "text": lines})


def _find_candidate_lines(
    lines: DataFrame, texts: DataFrame, stage: Transform
) -> DataFrame:
    """Return ``(place, text, line)`` for the first occurrence of each line that shares a segment.

    ``line`` is a generated unique id.
    """
    segments = lines.select("place", "digest", explode("segments").alias("segment"))
    line_hash = xxhash64("digest")
    segment_flags = segments.groupBy("segment").agg(
        (F.min(line_hash) < F.max(line_hash)).alias("is_shared")
    )
    locations_by_doc = stage(
        join_lookup(
            segments, segment_flags.filter("is_shared"), ["segment"], "left_semi"
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
        .groupBy(col("place.doc").alias("doc"))
        .agg(collect_list("place").alias("places"))
    )
    candidates = texts.join(locations_by_doc, "doc").mapInArrow(
        _slice_lines, f"place {_LOCATION_TYPE}, text string"
    )
    return stage(
        candidates.distinct().withColumn("line", monotonically_increasing_id())
    )


def _add_gaps(
    partials: _PartialVariants,
    n_gaps: int,
    ends: np.ndarray,
    prefix_hashes: _WordPrefixHashes,
) -> Iterator[_PartialVariants]:
    """Yield every extension of ``partials`` with ``n_gaps`` more gaps, in chunks of bounded size.

    A gap either replaces a word, or is inserted between words where only the other line has a
    word to delete.
    """
    if n_gaps == 0:
        yield partials
        return
    n_extensions = 2 * (ends[partials.line] - partials.next_word) + 1
    for chunk in arrays.chunk_by_size(n_extensions, _VARIANTS_PER_BATCH):
        line, next_word, filled, hashes = (
            np.repeat(column[chunk], n_extensions[chunk]) for column in partials
        )
        n_kept, n_deleted = np.divmod(arrays.concat_ranges(0, n_extensions[chunk]), 2)
        hashes += prefix_hashes.between(next_word, next_word + n_kept, filled)
        extended = _PartialVariants(
            line, next_word + n_kept + n_deleted, filled + n_kept + 1, hashes
        )
        yield from _add_gaps(extended, n_gaps - 1, ends, prefix_hashes)


def _emit_variants(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(*arrays.get_utf8_buffers(batch["text"]))
        prefix_hashes = _WordPrefixHashes(words.hashes, max_edits)
        ends = words.bounds[1:]
        zeros = np.zeros(len(batch), np.int64)
        initial = _PartialVariants(
            np.arange(len(batch)), words.bounds[:-1], zeros, zeros.view(np.uint64)
        )
        for line, next_word, filled, hashes in _add_gaps(
            initial, max_edits, ends, prefix_hashes
        ):
            length_hash = arrays.mix64(filled + ends[line] - next_word)
            variants = (
                hashes
                + prefix_hashes.between(next_word, ends[line], filled)
                + length_hash
            )
            yield pa.record_batch(
                {"variant": variants.view(np.int64), "line": batch["line"].take(line)}
            )


def _is_within_edit_distance(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: int
) -> bool:
    """Return whether the edit distance between two word sequences is at most ``max_edits``."""
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_idx is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        _is_within_edit_distance(
            left[mismatch_idx + a :], right[mismatch_idx + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, stage: Transform
) -> DataFrame:
    """Return the ``place`` of each line that is within ``max_edits`` of an earlier line."""

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((a.as_py().encode(), b.as_py().encode()) for a, b in zip(left, right))
        return pa.array(
            [
                _is_within_edit_distance(a.split(), b.split(), max_edits)
                for a, b in pairs
            ]
        )

    variants = lines.select("line", "text").mapInArrow(
        lambda batches: _emit_variants(batches, max_edits), "variant long, line long"
    )
    duplicate_variants = filter_duplicate_keys(variants, "variant").join(
        lines.select("line", "place"), "line"
    )
    texts = lines.select("place", "text")
    return (
        find_later_occurrences(stage(duplicate_variants), "variant")
        .distinct()
        .join(texts, "place")
        .join(texts.toDF("first", "first_text"), "first")
        .filter(is_near_duplicate("text", "first_text"))
        .select("place")
    )


def remove_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 1,
    min_near_words: int = 8,
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier corpus line.

    Lines are split on line feeds and words on ASCII whitespace. A line with at least
    ``min_words`` words (by default, any non-blank line) is removed if an earlier line is
    identical. A line with at least ``min_near_words`` words is also removed if an earlier line
    that meets the same minimum is within ``max_edits`` word edits. Lines are compared against
    the original input, so the earlier line may itself be removed.

    Adds ``removed_spans``, in code points of the original text, and their total length,
    ``n_removed``. A line is removed together with its line feed. Documents that lose every line
    are kept with empty text. See ``playtide.llm`` for edge cases in the input rows.
    """
    if not 0 <= max_edits < min_near_words or not 1 <= min_words <= min_near_words:
        raise ValueError(
            "need 0 <= max_edits < min_near_words, 1 <= min_words <= min_near_words"
        )
    texts = select_keyed_texts(documents)
    line_index = texts.mapInArrow(
        lambda batches: _index_lines(batches, max_edits, min_words, min_near_words),
        f"place {_LOCATION_TYPE}, digest binary, segments array<long>",
    )
    with workspace(documents.sparkSession) as stage:
        lines = stage(line_index)
        line_digests = lines.drop("segments")
        exact_duplicates = find_later_occurrences(
            stage(filter_duplicate_keys(line_digests, "digest")), "digest"
        ).select("place")
        near_duplicates = _find_near_duplicate_lines(
            _find_candidate_lines(lines, texts, stage), max_edits, stage
        )
        spans = materialize(
            merge_spans(exact_duplicates.union(near_duplicates).select("place.*"))
        )
    annotated = with_removed_spans(documents, spans)
    return annotated.withColumn("text", strip_removed_spans(col("text")))
