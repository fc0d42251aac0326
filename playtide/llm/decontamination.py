"""Detect benchmark contamination in documents using approximate substring matching.

By the q-gram lemma, a passage of m characters that occurs with at most k edits preserves at
least m + 1 - q * (k + 1) of its q-grams, on at most k + 1 adjacent diagonals. Shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach this threshold are
aligned (Rasmussen et al. 2006, "Efficient q-gram filters for finding all epsilon-matches over
a given length"). The filter has no false negatives, and alignment removes false positives.

An excerpt may start at any offset, so every sliding window of an item is searched too. Each
passage is indexed as an extended passage that also covers the windows starting in its first
half. Within a band, the lemma is applied again to each window, with shorter q-grams, to select
the candidates for alignment.

The benchmark is indexed and broadcast in blocks of bounded size. The corpus is scanned once
per block, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    size,
    sort_array,
    struct,
)

from playtide.llm import arrays
from playtide.llm.documents import DOC_TYPE, left_join_with_defaults, select_keyed_texts
from playtide.llm.folding import TextNormalizer, to_code_points
from playtide.llm.sharing import Shared
from playtide.operators.joins import union_all
from playtide.operators.ordering import add_row_number
from playtide.sources.storage import materialize, workspace

_MATCH_SCHEMA = f"doc {DOC_TYPE}, item_id long, start long, end long, edits int"
_MATCHES_TYPE = "array<struct<item_id: long, start: long, end: long, edits: int>>"
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_CHUNK = 1 << 10
_SHORT_QGRAM_LENGTH = 4

# (item id, code points of the extended passage, length of the passage before extension)
_Passage = tuple[int | None, np.ndarray, int]


@dataclass(frozen=True)
class MatchRules:
    """Match criteria for benchmark items, and the q-gram length used by the filter.

    An item is split into equal passages of at least ``passage_chars`` with 50% overlap, or
    forms a single passage if it is too short for two. Its windows are all its substrings of
    exactly ``passage_chars``. A passage or window may differ by ``edit_percent`` of its length,
    capped so that at least one of its q-grams is always preserved.
    """

    passage_chars: int = 80
    edit_percent: int = 10
    q: int = 8

    def _cuts(self, length: int) -> list[tuple[int, int, int]]:
        """Return the start, middle and end offsets of each passage."""
        n_halves = 2 * max(length // self.passage_chars, 1)
        bounds = [i * length // n_halves for i in range(n_halves + 1)]
        return [
            span
            for span in zip(bounds, bounds[1:], bounds[2:])
            if span[2] - span[0] >= self.q
        ]

    def passages(self, item: Sequence) -> list[Sequence]:
        """Split a normalized item into passages. An item shorter than ``q`` has none."""
        return [item[start:end] for start, _, end in self._cuts(len(item))]

    def stretches(self, item: Sequence) -> list[Sequence]:
        """Return each passage, extended to cover every window that starts in its first half."""
        spans = self._cuts(len(item))
        extension = self.passage_chars - 1
        return [
            item[start : max(end, middle + extension)] for start, middle, end in spans
        ]

    def budget(self, length):
        """Return the maximum number of edits allowed for a passage of this length."""
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)


class _PassageIndex:
    """Inverted index from q-gram hash slots to their positions in a block of passages."""

    def __init__(self, block: Sequence[_Passage], rules: MatchRules):
        item_ids, extended_passages, passage_lengths = zip(*block)
        self.rules, self.q = rules, rules.q
        self.item_ids = pa.array(item_ids, pa.int64())
        self.points = np.concatenate(extended_passages)
        self.lengths = np.array([len(extended) for extended in extended_passages])
        self.passage_lengths = np.array(passage_lengths)
        self.firsts = arrays.sizes_to_bounds(self.lengths)[:-1]
        pattern_lengths = np.stack(
            [self.passage_lengths, np.minimum(self.lengths, rules.passage_chars)]
        )
        self.least_shared = (
            pattern_lengths + 1 - self.q * (rules.budget(pattern_lengths) + 1)
        ).min(axis=0)
        self.offset_bits = int(self.lengths.max()).bit_length()
        # A band is two adjacent strips of diagonals, each wider than the largest edit budget.
        self.strip_bits = int(rules.budget(pattern_lengths).max()).bit_length()
        # An alignment can drift from its q-grams by its edit budget, so pad one strip on each side.
        self.width = 4 << self.strip_bits

        n_grams = self.lengths - self.q + 1
        self.slot_bits = min(int(n_grams.sum()).bit_length() + 4, 24)
        slots = self.slots_of(self.points)[arrays.concat_ranges(self.firsts, n_grams)]
        order = np.argsort(slots)
        self.gram_passages = arrays.sizes_to_segment_ids(n_grams)[order]
        self.gram_offsets = arrays.concat_ranges(0, n_grams)[order]
        slot_counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.slot_bounds = arrays.sizes_to_bounds(slot_counts).astype(np.int32)
        self.is_used = slot_counts > 0

    def slots_of(self, points: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions only add candidate bands."""
        return arrays.hash_windows(points, self.q) >> (32 - self.slot_bits)


def _find_candidate_bands(index: _PassageIndex, text: np.ndarray) -> Iterator[tuple]:
    """Yield ``(passages, first diagonals)`` for bands that meet the shared q-gram threshold."""
    slots = index.slots_of(text)
    positions = np.flatnonzero(index.is_used.take(slots))
    slots = slots[positions]
    slot_starts = index.slot_bounds.take(slots)
    n_hits = index.slot_bounds.take(slots + 1) - slot_starts
    max_length = 1 << index.offset_bits
    for chunk in arrays.chunk_by_size(n_hits, _HITS_AT_ONCE):
        chunk = slice(
            chunk.start,
            np.searchsorted(positions, positions[chunk][-1] + 2 * max_length),
        )
        grams = arrays.concat_ranges(slot_starts[chunk], n_hits[chunk])
        offsets = index.gram_offsets[grams]
        strips = (
            np.repeat(positions[chunk] + max_length, n_hits[chunk]) - offsets
        ) >> index.strip_bits
        hits = np.sort(
            (index.gram_passages[grams] << 32 | strips) << index.offset_bits | offsets
        )
        # Deduplicate hits so each passage q-gram counts once per strip, even if the text repeats it.
        strip_keys = hits[arrays.is_run_start(hits)] >> index.offset_bits
        threshold_idx = (
            np.arange(len(strip_keys)) + index.least_shared[strip_keys >> 32] - 1
        )
        is_candidate = (threshold_idx < len(strip_keys)) & (
            strip_keys.take(threshold_idx, mode="clip") <= strip_keys + 1
        )
        passages, strips = np.divmod(np.unique(strip_keys[is_candidate]), 1 << 32)
        for start in range(0, len(passages), _BANDS_PER_CHUNK):
            bands = slice(start, start + _BANDS_PER_CHUNK)
            yield passages[bands], (strips[bands] << index.strip_bits) - max_length


def _gather_windows(points: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a matrix with one column of ``length`` code points for each offset in ``starts``."""
    return points.take(starts + np.arange(length)[:, None], mode="clip")


def _filter_candidates(
    index: _PassageIndex, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``(passages, offsets, lengths, origins)`` for the passages and windows to align.

    A candidate must share enough short q-grams with the text within its padded band.
    ``origins`` holds the text position where that band's first diagonal starts.
    """
    rules = index.rules
    short_q = min(_SHORT_QGRAM_LENGTH, index.q)
    window = index.rules.passage_chars
    origins = diagonals - index.width // 4
    max_length = index.lengths[passages].max()

    def hash_grams(points, starts, length):
        hashes = arrays.hash_windows(_gather_windows(points, starts, length), short_q)
        return (hashes >> 16).astype(np.uint16)

    def min_shared_grams(length):
        return length + 1 - short_q * (rules.budget(length) + 1)

    pattern_grams = hash_grams(index.points, index.firsts[passages], max_length)
    text_grams = hash_grams(text, origins, max_length + index.width)
    is_shared = np.zeros(pattern_grams.shape, bool)
    for shift in range(index.width):
        is_shared |= pattern_grams == text_grams[shift : shift + len(pattern_grams)]
    cum_shared = np.cumulative_sum(
        is_shared, axis=0, dtype=np.int32, include_initial=True
    )

    lengths = index.passage_lengths[passages]
    shared_per_passage = cum_shared[lengths - short_q + 1, np.arange(len(passages))]
    passage_idx = np.flatnonzero(shared_per_passage >= min_shared_grams(lengths))
    starts = np.arange(max_length - window + 1)
    is_candidate = cum_shared[starts + window - short_q + 1] - cum_shared[
        starts
    ] >= min_shared_grams(window)
    offsets, bands = np.nonzero(
        is_candidate & (starts[:, None] + window <= index.lengths[passages])
    )
    candidates = np.hstack(
        [
            [
                passages[passage_idx],
                np.zeros_like(passage_idx),
                lengths[passage_idx],
                origins[passage_idx],
            ],
            [
                passages[bands],
                offsets,
                np.full_like(bands, window),
                origins[bands] + offsets,
            ],
        ]
    )
    for chunk_start in range(0, candidates.shape[1], _BANDS_PER_CHUNK):
        yield candidates[:, chunk_start : chunk_start + _BANDS_PER_CHUNK]


def _align_candidates(
    index: _PassageIndex, text: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return ``(passages, starts, ends, edits)`` for each candidate's best alignment within budget.

    Computes a banded edit distance. Each DP cell stores ``edits * width`` plus the diagonal of
    the band on which its alignment started.
    """
    passages, offsets, lengths, origins = candidates[:, np.argsort(-candidates[2])]
    width = index.width
    max_length = int(lengths[0])
    budgets = index.rules.budget(lengths)
    patterns = _gather_windows(
        index.points, index.firsts[passages] + offsets, max_length
    )
    text_windows = _gather_windows(text, origins, max_length + width)
    edit_cost = np.min_scalar_type(width * (max_length + width)).type(width)
    costs = np.tile(np.arange(width, dtype=edit_cost.dtype)[:, None], len(passages))
    # Power-of-two steps combine to cover any run of insertions within the edit budget.
    steps = [1 << bit for bit in range(int(budgets.max()).bit_length())]
    for row in range(max_length):
        n_active = np.count_nonzero(lengths > row)
        cells = costs[:, :n_active]
        deletion_costs = cells[1:] + edit_cost
        cells += edit_cost * (
            text_windows[row : row + width, :n_active] != patterns[row, :n_active]
        )
        np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
        for step in steps:
            np.minimum(cells[step:], cells[:-step] + step * edit_cost, out=cells[step:])

    edits, start_diagonals = np.divmod(costs.min(axis=0).astype(np.int64), width)
    ends = origins + lengths + costs.argmin(axis=0)
    return np.stack([passages, origins + start_diagonals, ends, edits])[
        :, edits <= budgets
    ]


def _find_matches(
    batches: Iterable[pa.RecordBatch], index: _PassageIndex
) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer()
    # Pad each text with a full band width of zeros so that no band spans two texts.
    pad_width = index.width
    for batch in arrays.split_batches(batches):
        points, bounds = to_code_points(batch["text"].to_pylist())
        normalized = normalizer.fold(points, bounds)
        text = np.insert(normalized.points, np.repeat(normalized.bounds, pad_width), 0)
        padding = pad_width * np.arange(1, len(bounds) + 1)
        for bands in _find_candidate_bands(index, text):
            for candidates in _filter_candidates(index, text, *bands):
                passages, starts, ends, edits = _align_candidates(
                    index, text, candidates
                )
                rows = np.searchsorted(normalized.bounds + padding, ends) - 1
                first_idx = np.maximum(starts - padding[rows], normalized.bounds[rows])
                last_idx = (
                    np.minimum(ends - padding[rows], normalized.bounds[rows + 1]) - 1
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(rows),
                        "item_id": index.item_ids.take(passages),
                        "start": normalized.origins[first_idx] - bounds[rows],
                        "end": normalized.origins[last_idx] + 1 - bounds[rows],
                        "edits": edits.astype(np.int32),
                    }
                )


def _split_into_passages(
    batches: Iterable[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer()
    for batch in arrays.split_batches(batches):
        normalized = normalizer.fold(*to_code_points(batch["text"].to_pylist()))
        items = (
            normalized.points[start:end] for start, end in pairwise(normalized.bounds)
        )
        item_passages = [
            [
                (extended.tobytes(), len(passage))
                for extended, passage in zip(
                    rules.stretches(item), rules.passages(item)
                )
            ]
            for item in items
        ]
        passages = pa.array(
            item_passages,
            pa.list_(pa.struct({"points": pa.binary(), "length": pa.int32()})),
        )
        yield pa.record_batch({"item_id": batch["item_id"], "passages": passages})


def _iter_passage_blocks(
    benchmark: DataFrame, rules: MatchRules, block_passages: int
) -> Iterator[list[_Passage]]:
    """Split items on the executors and collect distinct passages, ``block_passages`` at a time."""
    schema = "item_id long, passages array<struct<points: binary, length: int>>"
    passages = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .mapInArrow(lambda batches: _split_into_passages(batches, rules), schema)
        .select("item_id", inline("passages"))
        .distinct()
    )
    numbered = add_row_number(passages, passages.columns, "number")
    for start in range(1, numbered.count() + 1, block_passages):
        block = numbered.filter(
            col("number").between(start, start + block_passages - 1)
        )
        rows = block.collect()
        yield [
            (row.item_id, np.frombuffer(row.points, np.uint32), row.length)
            for row in rows
        ]


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("doc", "item_id")
        .agg(F.min("start"), F.max("end"), F.min("edits"))
        .toDF(*matches.columns)
        .groupBy("doc")
        .agg(collect_list(struct("item_id", "start", "end", "edits")).alias("matches"))
        .withColumn("matches", sort_array("matches"))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Add ``matches`` and ``contaminated`` columns for the benchmark items found in each document.

    ``benchmark`` has the columns ``(item_id, text)``. Case, punctuation and spacing are ignored.
    An item matches if any of its passages or windows does, so an excerpt of
    ``rules.passage_chars`` is found at any offset. Each entry in ``matches`` has the ``start``
    and ``end`` covering all of the item's matches, in code points of the original text, and the
    ``edits`` of the closest match. At most ``block_passages`` passages are broadcast at a time,
    each shorter than twice ``rules.passage_chars`` after extension.

    Items that are null or shorter than ``rules.q`` never match, and an empty benchmark produces
    no matches. Items with the same id, including null, are merged into one entry. See
    ``playtide.llm`` for edge cases in the input rows.
    """
    if block_passages < 1:
        raise ValueError("a block holds at least one passage")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    match_dfs = [spark.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    with workspace(spark) as stage:
        for block in _iter_passage_blocks(benchmark, rules, block_passages):
            index = Shared(spark, _PassageIndex, block, rules)
            match_dfs.append(
                stage(
                    texts.mapInArrow(
                        lambda b: _find_matches(b, index.get()), _MATCH_SCHEMA
                    )
                )
            )
            index.release()
        matches = materialize(_group_matches_by_document(union_all(*match_dfs)))
    annotated = left_join_with_defaults(
        documents, matches, {"matches": array().cast(_MATCHES_TYPE)}
    )
    return annotated.withColumn("contaminated", size("matches") > 0)
