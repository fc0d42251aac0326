"""Shared support for streaming jobs: checkpointing, triggers and result tables.

No job sets a watermark. A scrape can revise any month of a game's history and can arrive
weeks late, so late data must never be dropped.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtide.sources.storage import small_python_batches
from playtide.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)

Reader = Callable[[], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that stores its checkpoint and tables in ``folder``.

    A job recreated with the same folder resumes from the checkpoint. ``result`` and
    ``side_tables`` can be read at any time and reflect the last committed micro-batch.
    The query starts inside the ``settings`` context and keeps the session config set then.
    """

    folder: str
    writer: DataStreamWriter
    result: Reader
    side_tables: Mapping[str, Reader] = field(default_factory=dict)
    report: Callable[[], dict] = dict
    settings: Callable[[], AbstractContextManager] = nullcontext

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new input every ``interval`` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop, log the ``report`` and return the result."""
        self._start(availableNow=True).awaitTermination()
        if metrics := self.report():
            log.info("%s: %s", self.folder, metrics)
        return self.result()

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with self.settings():
            return writer.trigger(**trigger_options).start()


def create_upsert_job(
    updates_df: DataFrame, folder: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts a stateful query's updated rows into ``<folder>/result``."""
    table = UpsertTable(f"{folder}/result", updates_df, keys)
    writer = updates_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    settings = partial(small_python_batches, updates_df.sparkSession)
    return StreamJob(folder, writer, table.read, settings=settings)


def for_each_cached_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that caches each batch so ``write_batch`` can reuse it."""

    def cache_and_write(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(cache_and_write)
