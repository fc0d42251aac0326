"""An incremental suffix-array index over a corpus that is ingested in batches.

The index consists of immutable levels (Bentley and Saxe 1980, "Decomposable searching
problems"). Each new batch gets its own suffix array, which is merge-joined with every level
to find suffixes with a long common prefix. Levels with the same number of batches are then
merged, like carries in a binary counter. After n batches there are at most log2(n) + 1
levels, and each suffix has been rewritten at most that many times.

The arrays are sparse (Grabowski and Raniszewski 2015, "Sampling the suffix array with
minimizers"). Each window of ``min_length`` bytes samples the suffix at its minimizer. This
depends only on content, so identical windows sample the same prefix and no repeat is missed.
Adjacent windows usually share a minimizer: by default about one suffix in 170 is kept. The
span of windows that sampled a suffix is its *seed*, ``(doc, start, end, lead)``, where
``lead`` is the suffix's byte offset within the seed.

Each array is sorted by the first ``depth`` bytes of its suffixes, and all suffixes with the
same prefix share one entry. All arrays use the same bucketing, so scans and merges run as
bucketed joins without a shuffle.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playtide.llm import arrays
from playtide.llm.documents import DOC_TYPE, select_keyed_texts
from playtide.operators.joins import join_lookup, union_all
from playtide.sources import storage, versions

_SEED_FIELDS = f"doc {DOC_TYPE}, start long, end long, lead long"
_ARRAY_SCHEMA = f"prefix binary, n_suffixes long, seed struct<{_SEED_FIELDS}>"


def _select_minimizers(data: np.ndarray, min_length: int, depth: int) -> np.ndarray:
    """Return each window's minimum ``depth``-byte hash, packed as ``hash << 32 | position``.

    Ties go to the leftmost position.
    """
    minimizers = arrays.hash_windows(data, depth).astype(np.uint64) << 32
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_length - depth + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers


def _sample_suffixes(
    batches: Iterable[pa.RecordBatch], min_length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield seeds with their suffix's ``prefix``, and known duplicate spans with a null prefix.

    Text with a short period produces a seed in every period. Identical seeds are reported as
    duplicate spans immediately, and only the first of them is indexed.
    """
    for batch in arrays.split_batches(batches, arrays.SLICE_BYTES // 4):
        data, bounds = arrays.get_utf8_buffers(batch["text"])
        minimizers, content = (
            _select_minimizers(data, min_length, depth),
            data.tobytes(),
        )
        window_ends = np.maximum(bounds[1:] - min_length + 1, bounds[:-1])
        run_starts = np.flatnonzero(arrays.is_run_start(minimizers))
        split_points = np.union1d(run_starts, np.concatenate([bounds, window_ends]))
        rows = np.searchsorted(bounds, split_points[:-1], side="right") - 1
        seeds = np.flatnonzero(split_points[:-1] < window_ends[rows])
        rows = rows[seeds]
        starts = split_points[seeds]
        ends = split_points[seeds + 1] + min_length - 1
        suffix_starts = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)

        seen, original_idx = {}, np.arange(len(seeds))
        for i in np.flatnonzero(
            ~arrays.is_run_start(minimizers[starts] >> 32)
        ).tolist():
            original_idx[i] = seen.setdefault(
                (rows[i], content[starts[i] : ends[i]]), i
            )
        is_duplicate = original_idx != np.arange(len(seeds))
        unique_idx, repeat_idx = np.flatnonzero(~is_duplicate), np.union1d(
            is_duplicate.nonzero(), original_idx[is_duplicate]
        )
        is_span_start = arrays.is_run_start(rows[repeat_idx])
        is_span_start[1:] |= starts[repeat_idx[1:]] > ends[repeat_idx[:-1]]
        first_idx = np.append(unique_idx, repeat_idx[is_span_start])
        last_idx = np.append(unique_idx, repeat_idx[np.roll(is_span_start, -1)])

        prefixes = [
            content[offset : offset + depth]
            for offset in suffix_starts[unique_idx].tolist()
        ]
        yield pa.record_batch(
            {
                "prefix": pa.array(
                    prefixes + [None] * is_span_start.sum(), pa.binary()
                ),
                "doc": batch["doc"].take(rows[first_idx]),
                "start": (starts - bounds[rows])[first_idx],
                "end": (ends - bounds[rows])[last_idx],
                "lead": (suffix_starts - starts)[first_idx],
            }
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since only the catalog stores bucketing metadata."""
    name = f"playtide_suffixes_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class SuffixIndex:
    """A suffix index stored in ``folder``. Its settings are fixed when the first batch is added.

    ``n_buckets`` is the number of tasks in a scan or merge and defaults to the session's
    shuffle partitions; choose it for the index's eventual size. The index supports one writer
    at a time, and an interrupted ``add`` leaves it unchanged. A level superseded by a merge
    is deleted only if this instance wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 400,
        depth: int = 64,
        n_buckets: int | None = None,
    ):
        if not 0 < depth <= min_length:
            raise ValueError("need 0 < depth <= min_length")
        self._spark = spark
        self._folder = storage.qualified_path(spark, folder)
        self._written: set[str] = set()
        self.min_length, self.depth = min_length, depth
        if current_version := versions.find_current_version(spark, self._folder):
            self._state = versions.read_commit_metadata(spark, current_version)
            if self._state["lengths"] != [min_length, depth]:
                raise ValueError(
                    f"{folder} has min_length and depth {self._state['lengths']}"
                )
        else:
            self._state = {
                "lengths": [min_length, depth],
                "n_buckets": n_buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions")),
                "levels": [],
            }

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [n_batches for n_batches, _ in self._state["levels"]]

    def _write_array(self, entries: DataFrame, path: str) -> None:
        """Write a bucketed, sorted suffix array. Expects one bucket per input partition."""
        writer = entries.write.bucketBy(self._state["n_buckets"], "prefix")
        with _temp_table_name(self._spark) as name:
            writer.sortBy("prefix").saveAsTable(
                name, "parquet", path=path, compression="zstd"
            )
        self._written.add(path)

    def _read_array(self, path: str) -> DataFrame:
        with _temp_table_name(self._spark) as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_ARRAY_SCHEMA}) USING parquet CLUSTERED BY (prefix)"
                f" SORTED BY (prefix) INTO {self._state['n_buckets']} BUCKETS LOCATION :path",
                args={"path": path},
            )
            return self._spark.table(name).hint("merge")

    def _merge_scan(self, sampled: DataFrame, batch_array: DataFrame) -> DataFrame:
        """Return new and existing seeds whose prefix matches another seed in the new batch."""
        prefix_hash = when(col("prefix").isNotNull(), xxhash64("prefix")).alias("core")
        seeds = sampled.select(prefix_hash, "doc", "start", "end", "lead")
        duplicate_prefixes = batch_array.filter(col("n_suffixes") > 1).select(
            prefix_hash
        )
        match_dfs = [
            seeds.filter(isnull("core")),
            join_lookup(seeds, duplicate_prefixes, ["core"], "left_semi"),
        ]
        for _, level_path in self._state["levels"]:
            level_array = self._read_array(self._folder + level_path).toDF(
                "prefix", "n_old", "old"
            )
            matched_seeds = inline(array("seed", "old"))
            match_dfs.append(
                batch_array.join(level_array, "prefix").select(
                    prefix_hash, matched_seeds
                )
            )
        return union_all(*match_dfs)

    def _merge(self, older_path: str, newer_path: str) -> DataFrame:
        newer_array = self._read_array(newer_path).toDF("prefix", "n_new", "new")
        return (
            self._read_array(older_path)
            .join(newer_array, "prefix", "full")
            .select(
                "prefix",
                (zeroifnull("n_suffixes") + zeroifnull("n_new")).alias("n_suffixes"),
                coalesce("seed", "new").alias("seed"),
            )
        )

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents and record long matches within it and with earlier batches."""
        spark = self._spark
        levels = list(self._state["levels"])
        superseded_paths = []
        state = self._state | {"levels": levels}
        lengths = self.min_length, self.depth
        suffixes = select_keyed_texts(batch).mapInArrow(
            lambda batches: _sample_suffixes(batches, *lengths),
            f"prefix binary, {_SEED_FIELDS}",
        )
        with (
            versions.new_part(spark, self._folder, state) as version,
            storage.workspace(spark) as stage,
        ):
            sampled, n_batches, path = stage(suffixes), 1, f"{version}/level1"
            entries = (
                sampled.dropna(subset="prefix")
                .groupBy("prefix")
                .agg(
                    count("*").alias("n_suffixes"),
                    F.min(struct("doc", "start", "end", "lead")).alias("seed"),
                )
            )
            self._write_array(entries.repartition(state["n_buckets"], "prefix"), path)
            self._merge_scan(sampled, self._read_array(path)).write.parquet(
                f"{version}/matches"
            )
            while levels and levels[-1][0] == n_batches:
                input_paths, n_batches = [
                    self._folder + levels.pop()[1],
                    path,
                ], 2 * n_batches
                path = f"{version}/level{n_batches}"
                self._write_array(self._merge(*input_paths), path)
                superseded_paths += input_paths
            levels.append([n_batches, path.removeprefix(self._folder)])
        self._state = state
        for owned_path in self._written.intersection(superseded_paths):
            storage.delete_folder(spark, owned_path)

    def matches(self) -> DataFrame:
        """Return the seeds that share a prefix, with the prefix hash as ``core``.

        A seed may appear more than once. Rows with a null ``core`` are known duplicate spans.
        """
        committed_versions = versions.list_committed_versions(self._spark, self._folder)
        match_paths = [
            storage.escape_glob(f"{version}/matches") for version in committed_versions
        ]
        return self._spark.read.schema(f"core long, {_SEED_FIELDS}").parquet(
            *match_paths
        )
