"""Streaming upsert sink that maintains one row per key in plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playtide.operators.joins import union_all
from playtide.operators.ordering import deduplicate_by_precedence
from playtide.sources import storage, versions
from playtide.sources.tables import table_path

_BATCH_ID_COLUMN = "_batch"
_ROWS_FOLDER = "rows"


class UpsertTable:
    """A merge-on-read table with the schema of ``template_df``, unique on ``keys``.

    Each batch appends only its own rows. Reads deduplicate by key, keeping the row with the
    highest ``precedence`` (by default, the row from the latest batch), so replaying a batch
    is idempotent.

    When there are more than ``max_parts`` parts, the newest are compacted into one. Compaction
    stops at the first older part that is more than twice the total size of all newer parts, so
    a large part is rewritten only once the changes reach a comparable size. Filters on the key
    columns in ``partition_by`` benefit from partition pruning.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (_BATCH_ID_COLUMN,),
        partition_by: Sequence[str] = (),
        max_parts: int = 32,
    ):
        self._spark = template_df.sparkSession
        self._path = path
        self._schema = _with_batch_id(template_df, 0).schema.toNullable()
        self._keys = keys
        self._precedence = precedence
        self._partition_by = list(partition_by)
        self._max_parts = max_parts
        self._written: set[str] = set()

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Atomically upsert the rows of a batch."""
        if len(parts := self._parts()) > self._max_parts:
            self._fold(parts)
        self._write(self._merge(_with_batch_id(batch_df, batch_id)), self._parts())

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        parts = self._parts()
        df = self._scan(parts)
        return (self._merge(df) if len(parts) > 1 else df).drop(_BATCH_ID_COLUMN)

    def _parts(self) -> list[str]:
        """Return the paths of the table's current parts, newest first."""
        latest_part = versions.find_current_version(self._spark, self._path)
        if latest_part is None:
            return []
        base_part_names = versions.read_commit_metadata(self._spark, latest_part)[
            "builds_on"
        ]
        return [latest_part, *(f"{self._path}/{name}" for name in base_part_names)]

    def _fold(self, parts: list[str]) -> None:
        sizes = [storage.size_in_bytes(self._spark, folder) for folder in parts]
        n_to_compact = 2
        while n_to_compact < len(parts) and sizes[n_to_compact] <= 2 * sum(
            sizes[:n_to_compact]
        ):
            n_to_compact += 1
        self._write(self._merge(self._scan(parts[:n_to_compact])), parts[n_to_compact:])
        # Retain the parts just compacted for in-flight readers; delete those compacted earlier.
        for folder in self._written.difference(parts, self._parts()):
            storage.delete_folder(self._spark, folder)
            self._written.remove(folder)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema)
        paths = (
            storage.escape_glob(table_path(folder, _ROWS_FOLDER)) for folder in parts
        )
        part_dfs = map(self._spark.read.schema(self._schema).parquet, paths)
        return union_all(*part_dfs).select(*self._schema.names)

    def _merge(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_precedence(df, self._keys, self._precedence)

    def _write(self, df: DataFrame, base_parts: Sequence[str]) -> None:
        metadata = {"builds_on": [folder.rpartition("/")[2] for folder in base_parts]}
        with versions.new_part(self._spark, self._path, metadata) as folder:
            df.write.parquet(
                table_path(folder, _ROWS_FOLDER), partitionBy=self._partition_by
            )
        self._written.add(folder)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("long"))
