"""Removal of every long byte string that occurs more than once in a corpus.

This is exact-substring deduplication (Lee et al. 2022, "Deduplicating Training Data Makes
Language Models Better"), implemented as seed-and-extend. The suffix index finds the seeds that
share a *core*, initially the prefix of their suffix. This module co-locates their bytes and
extends the match: two windows are equal if they have a long enough common prefix both forward
from the core and backward from it. Both are checked by sorting, so hash collisions cannot
cause false matches.

A skewed core with too many seeds, such as part of a license notice, is salted into blocks that
are compared separately. Each block deduplicates its seeds and carries them over to the next
pass, split into parts whose windows overlap in a longer core. Longer cores are more selective,
and a core as long as a window groups only exact duplicates, so any group resolves in a few
passes.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from playtide.functions.batches import find_group_starts, align_batches_to_groups
from playtide.llm import arrays
from playtide.llm.documents import (
    DOC_TYPE,
    select_keyed_texts,
    merge_spans,
    text_or_empty,
    with_removed_spans,
    strip_removed_spans,
)
from playtide.llm.suffix_index import SuffixIndex
from playtide.operators.joins import join_lookup, union_all
from playtide.operators.ordering import compute_num_partitions
from playtide.sources.storage import materialize, create_scratch_folder, workspace

_SEED_SCHEMA = f"doc {DOC_TYPE}, start long, end long, lead long, content binary"
_SEEDS_PER_CHUNK = 256
# Number of parts that each pass splits the windows around a skewed core into.
_NUM_PARTS = 8


def _assign_blocks(seeds_df: DataFrame, max_group_size: int) -> DataFrame:
    """Replace ``core`` with a ``block`` key, salting skewed cores and flagging them ``is_partial``."""
    skewed_cores_df = (
        seeds_df.groupBy("core").count().filter(col("count") > max_group_size)
    )
    salt = pmod(xxhash64("doc", "start"), ceil(col("count") / max_group_size))
    return (
        join_lookup(seeds_df, skewed_cores_df, ["core"], "left")
        .withColumns({"block": xxhash64("core", salt), "is_partial": salt.isNotNull()})
        .drop("core", "count")
    )


def _slice_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, bounds = arrays.get_utf8_buffers(batch["text"])
        seeds = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
        row_indices = batch["seeds"].value_parent_indices().to_numpy()
        starts, ends = (
            (bounds[row_indices] + seeds[name]).tolist() for name in ("start", "end")
        )
        text_bytes = data.tobytes()
        contents = pa.array([text_bytes[start:end] for start, end in zip(starts, ends)])
        yield seeds.add_column(0, "doc", batch["doc"].take(row_indices)).add_column(
            4, "content", contents
        )


def _with_content(seeds_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    distinct_seeds = collect_set(struct("start", "end", "lead", "block", "is_partial"))
    return (
        select_keyed_texts(documents_df)
        .join(seeds_df.groupBy("doc").agg(distinct_seeds.alias("seeds")), "doc")
        .dropDuplicates(["doc"])
        .mapInArrow(_slice_seeds, f"{_SEED_SCHEMA}, block long, is_partial boolean")
    )


def _compute_prefix_classes(strings: list[bytes], depths: np.ndarray) -> np.ndarray:
    """For each depth, assign class ids that match iff the strings share a prefix of that length."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    sizes = np.array([len(strings[idx]) for idx in order])
    byte_matrix = (
        np.array(strings, f"S{sizes.max() + 1}")[order]
        .view(np.uint8)
        .reshape(len(order), -1)
    )
    is_mismatch = byte_matrix[1:] != byte_matrix[:-1]
    is_mismatch[np.arange(len(is_mismatch)), np.minimum(sizes[1:], sizes[:-1])] = True
    lcp_lengths = np.append(0, is_mismatch.argmax(axis=1))
    return np.cumsum(lcp_lengths < depths[:, None], axis=1).take(
        np.argsort(order), axis=1
    )


def _find_repeated_windows(
    contents: list[bytes], leads: list[int], min_length: int
) -> np.ndarray:
    """Return a mask, indexed by ``[bytes before the core, seed]``, of windows another seed also has."""
    lead_lengths = np.arange(max(leads) + 1)
    forward = [content[lead:] for content, lead in zip(contents, leads)]
    backward = [content[:lead][::-1] for content, lead in zip(contents, leads)]
    window_ids = _compute_prefix_classes(forward, min_length - lead_lengths) * (
        len(contents) + 1
    )
    window_ids += _compute_prefix_classes(backward, lead_lengths)
    order = np.argsort(window_ids, axis=1)
    equals_next = (
        np.diff(np.take_along_axis(window_ids, order, axis=1), axis=1, append=-1) == 0
    )
    is_repeated = np.empty_like(equals_next)
    np.put_along_axis(
        is_repeated, order, equals_next | np.roll(equals_next, 1, axis=1), axis=1
    )
    return is_repeated


def _compare_seeds(seeds: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans with null content, then the seeds still to compare across blocks."""
    encoded = seeds["content"].dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    starts, ends, leads = (seeds[name].to_numpy() for name in ("start", "end", "lead"))
    is_repeated = _find_repeated_windows(
        encoded.dictionary.to_pylist(), leads[first_indices].tolist(), min_length
    )

    # All windows of a seed overlap, so the first and last repeated ones bound the span.
    max_leads = len(is_repeated) - 1 - is_repeated[::-1].argmax(axis=0)
    min_leads = is_repeated.argmax(axis=0)
    is_duplicate = counts[content_ids] > 1
    core_starts = starts + leads
    spans = pa.record_batch(
        {
            "doc": seeds["doc"],
            "start": np.where(
                is_duplicate, starts, core_starts - max_leads[content_ids]
            ),
            "end": np.where(
                is_duplicate, ends, core_starts - min_leads[content_ids] + min_length
            ),
            "lead": leads,
            "content": pa.nulls(len(seeds), seeds["content"].type),
        }
    )
    yield spans.filter(is_duplicate | is_repeated.any(axis=0)[content_ids])
    distinct_seeds = seeds.take(first_indices)
    pending_seeds = distinct_seeds.filter(distinct_seeds["is_partial"])
    yield pa.record_batch({name: pending_seeds[name] for name in spans.column_names})


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["block"]):
        bounds = np.append(find_group_starts(batch, ["block"]), len(batch))
        for chunk in arrays.chunk_by_size(np.diff(bounds), _SEEDS_PER_CHUNK):
            yield from _compare_seeds(
                batch[bounds[chunk.start] : bounds[chunk.stop]], min_length
            )


def _extend_cores(seeds_df: DataFrame, min_length: int, n_windows: int) -> DataFrame:
    """Split seeds into parts of at most ``n_windows`` windows, at fixed offsets from the core."""
    lead = col("lead")
    last_lead = lead - (col("end") - col("start") - min_length)
    steps = sequence(last_lead - last_lead % n_windows, lead, lit(n_windows))
    step = col("step")
    max_lead = least(lead, step + n_windows - 1)
    min_lead = greatest(last_lead, step)
    parts_df = seeds_df.withColumn("step", explode(steps)).select(
        "doc",
        (col("start") + lead - max_lead).alias("start"),
        (col("start") + lead - min_lead + min_length).alias("end"),
        (max_lead - step).alias("lead"),
        substring(
            "content", lead - max_lead + 1, max_lead - min_lead + min_length
        ).alias("content"),
    )
    core = substring("content", lead + 1, lit(min_length - n_windows + 1))
    return parts_df.withColumn("core", xxhash64(core))


def remove_repeated_substrings(
    documents_df: DataFrame, index: SuffixIndex, max_group_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``index.min_length`` bytes that also occurs elsewhere.

    ``documents_df`` must be the full set of documents added to ``index``. Texts are compared as
    UTF-8 bytes, and substrings never span documents. All occurrences are removed, including the
    first, even if they overlap or are in the same text. Adds ``removed_spans`` (the maximal
    removed byte ranges), their total length ``n_removed``, and ``kept_bytes``, which is binary
    because a removal may split a multi-byte character. ``max_group_size`` is the approximate
    limit on seeds compared at once and does not affect the result.

    Nothing is removed from null or short texts. See ``playtide.llm`` for edge-case rows.
    """
    if max_group_size < 2:
        raise ValueError("max_group must be at least 2")
    min_length = index.min_length
    matches_df = index.matches()
    n_windows = min_length - index.depth + 1
    repeated_span_dfs = [matches_df.filter(isnull("core"))]
    seeds_df = _with_content(
        _assign_blocks(matches_df.dropna(subset="core"), max_group_size), documents_df
    )
    with workspace(documents_df.sparkSession) as stage:
        while True:
            blocks_df = seeds_df.repartition("block").sortWithinPartitions("block")
            compared_df = stage(
                blocks_df.mapInArrow(
                    lambda batches: _compare_blocks(batches, min_length), _SEED_SCHEMA
                )
            )
            repeated_span_dfs.append(compared_df.filter(isnull("content")))
            pending_df = compared_df.dropna(subset="content")
            if pending_df.isEmpty():
                break
            n_windows = math.ceil(n_windows / _NUM_PARTS)
            seeds_df = _assign_blocks(
                _extend_cores(pending_df, min_length, n_windows), max_group_size
            )
        spans_df = materialize(merge_spans(union_all(*repeated_span_dfs)))
    kept_bytes = strip_removed_spans(text_or_empty().cast("binary"), "binary")
    return with_removed_spans(documents_df, spans_df).withColumn(
        "kept_bytes", kept_bytes
    )


def build_index_in_batches(
    documents_df: DataFrame, n_batches: int = 4, **index_options
) -> SuffixIndex:
    """Build a temporary index of all documents, added in id ranges to simulate incremental loads."""
    spark = documents_df.sparkSession
    index_options.setdefault(
        "n_buckets", compute_num_partitions(spark, documents_df.count())
    )
    index = SuffixIndex(
        spark, create_scratch_folder(spark, "suffixes"), **index_options
    )
    split_points = documents_df.approxQuantile(
        "doc_id", [n / n_batches for n in range(1, n_batches)], 0.01
    )
    range_key = coalesce(col("doc_id").cast("double"), lit(math.inf))
    for lower_bound, upper_bound in pairwise(
        [-math.inf, *sorted(set(split_points)), math.inf]
    ):
        index.add(
            documents_df.filter((range_key > lower_bound) & (range_key <= upper_bound))
        )
    return index
