"""Word shingle sets for documents, ordered by ascending corpus frequency.

Each shingle is represented by its 64-bit hash. Counting shingles dominates the cost of a
similarity join, so it is done without exploding to one row per shingle. Documents are
hash-partitioned into blocks of bounded size; each block pre-aggregates its counts and shuffles
them, packed as binary, to buckets of the hash space; and each bucket returns the totals for
shingles that occur at least twice. A shingle present in every document therefore costs only
one count per block.

Counts are keyed by a truncated hash. A collision overestimates the frequency of both shingles,
which makes the ordering slightly less effective but does not affect correctness.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from playtide.llm import arrays
from playtide.llm.documents import DOC_TYPE, select_keyed_texts
from playtide.operators.ordering import compute_num_partitions

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2
_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_SETS_SCHEMA = (
    f"doc {DOC_TYPE}, size long, digest binary, commonness double, shared array<long>"
)


def _compute_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    words = arrays.split_words(*arrays.get_utf8_buffers(pc.ascii_lower(texts)))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than ``n_words`` words still yields one shingle.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], n_words), 0)
    hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
    for offset in range(n_words):
        hashes = hashes * arrays.HASH_BASE + padded[offset : offset + len(hashes)]
    counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    text_starts = words.bounds[:-1] + n_words * np.arange(len(texts))
    shingles = arrays.mix64(hashes[arrays.concat_ranges(text_starts, counts)])
    bounds = arrays.sizes_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = arrays.is_run_start(shingles)
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], arrays.sum_segments(is_first, bounds)


def _compute_block_shingles(
    block: pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    batch_results = [
        _compute_shingles(batch["text"], n_words)
        for batch in arrays.split_batches(block.to_batches())
    ]
    shingles, sizes = map(np.concatenate, zip(*batch_results))
    return shingles, sizes


def _build_count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return keys with the bucket id in the high 32 bits and the truncated hash in the low 32."""
    return ((shingles >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
        shingles & 0xFFFFFFFF
    )


def _pack_counts(
    block_ids, bucket_ids, keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    packed = pa.table(
        {
            "block": block_ids,
            "bucket": bucket_ids,
            "keys": arrays.to_binary(keys.astype(np.uint32), bounds),
            "counts": arrays.to_binary(counts.astype(np.float32), bounds),
        }
    )
    return packed.filter(np.diff(bounds) > 0)


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and counts of all rows, and the number of entries per row."""
    keys, counts = (b"".join(packed[name].to_pylist()) for name in ("keys", "counts"))
    sizes = pc.binary_length(packed["keys"]).to_numpy() // 4
    return np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.float32), sizes


def _count_block_shingles(block: pa.Table, n_words: int, n_buckets: int) -> pa.Table:
    shingles, _ = _compute_block_shingles(block, n_words)
    keys, counts = np.unique(_build_count_keys(shingles, n_buckets), return_counts=True)
    bucket_ids = (keys >> 32).astype(np.int32)
    bucket_starts = np.flatnonzero(arrays.is_run_start(bucket_ids))
    block_ids = pa.repeat(block["block"][0], len(bucket_starts))
    return _pack_counts(
        block_ids,
        bucket_ids[bucket_starts],
        keys,
        counts,
        np.append(bucket_starts, len(keys)),
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, counts, sizes = _unpack(bucket)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    bounds = arrays.sizes_to_bounds(is_shared)[arrays.sizes_to_bounds(sizes)]
    return _pack_counts(
        bucket["block"], bucket["bucket"], keys[is_shared], totals[is_shared], bounds
    )


def _lookup_frequencies(lookup_keys: np.ndarray, packed_totals: pa.Table) -> np.ndarray:
    packed_totals = packed_totals.sort_by("bucket")
    keys, totals, sizes = _unpack(packed_totals)
    bucket_ids = np.repeat(packed_totals["bucket"].to_numpy().astype(np.uint64), sizes)
    keys = np.append(bucket_ids << 32 | keys, ~np.uint64(0))
    totals = np.append(totals, 1)
    indices = np.searchsorted(keys, lookup_keys)
    return np.where(keys[indices] == lookup_keys, totals[indices], 1)


def _sort_block_shingles(
    block: pa.Table,
    packed_totals: pa.Table,
    n_words: int,
    n_buckets: int,
    min_shared_percent: int,
) -> pa.Table:
    shingles, sizes = _compute_block_shingles(block, n_words)
    bounds = arrays.sizes_to_bounds(sizes)
    row_indices = arrays.sizes_to_segment_ids(sizes)
    frequencies = _lookup_frequencies(
        _build_count_keys(shingles, n_buckets), packed_totals
    )
    n_shared = arrays.sum_segments(frequencies > 1, bounds)
    is_candidate = 100 * n_shared >= min_shared_percent * sizes
    shared_indices = np.flatnonzero((frequencies > 1) & is_candidate[row_indices])
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], row_indices[shared_indices]))
    ]
    shared_bounds = arrays.sizes_to_bounds(n_shared * is_candidate).astype(np.int32)
    log_frequency_sums = np.bincount(
        row_indices[shared_indices], np.log(frequencies[shared_indices]), len(sizes)
    )
    return pa.table(
        {
            "doc": block["doc"].cast(
                pa.struct({"id": pa.int64(), "fingerprint": pa.int64()})
            ),
            "size": sizes,
            "digest": arrays.digest_spans(shingles, bounds[:-1], bounds[1:]),
            "commonness": log_frequency_sums / np.maximum(sizes, 1),
            "shared": pa.ListArray.from_arrays(
                shared_bounds, shingles[shared_indices].view(np.int64)
            ),
        }
    )


def build_ordered_shingle_sets(
    documents_df: DataFrame, n_words: int, min_shared_percent: int
) -> DataFrame:
    """Return ``(doc, size, digest, commonness, shared)`` for each document's shingle set.

    ``shared`` lists the shingles that also occur in other documents, rarest first. The rest
    would sort before them and can never match, so they are counted but not stored. The list is
    empty if it would hold less than ``min_shared_percent`` percent of the set. ``commonness`` is
    the mean log frequency of the shingles.
    """
    spark = documents_df.sparkSession
    texts_df = select_keyed_texts(documents_df)
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_bytes / _BLOCK_BYTES / _BLOCKS_PER_BUCKET), n_cores)
    block_id = pmod(xxhash64("doc"), lit(n_buckets * _BLOCKS_PER_BUCKET)).cast("int")
    # Blocks and buckets are few and large, so partition round-robin by id; hashing would cause skew.
    n_partitions = min(n_buckets, compute_num_partitions(spark, None))
    blocks_df = (
        texts_df.withColumn("block", block_id)
        .repartitionById(n_partitions, "block")
        .distinct()
    )
    totals_df = (
        blocks_df.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_shingles(block, n_words, n_buckets),
            _COUNTS_SCHEMA,
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
        .repartitionById(n_partitions, "block")
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(
            lambda block, totals: _sort_block_shingles(
                block, totals, n_words, n_buckets, min_shared_percent
            ),
            _SETS_SCHEMA,
        )
    )
