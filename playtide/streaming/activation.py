"""Stateful streaming job that tracks the month in which each game becomes active.

Only two properties of a reading are needed: its scrape time and whether it meets the
activity threshold. Both are encoded in one integer, ``stamp``: twice the epoch time in
microseconds, plus one if active. Deduplicating a month then means keeping its max stamp.
"""

import datetime
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    lit,
    timestamp_diff,
    unix_date,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playtide.operators.cleaning import JOB_RULE, ActivityRule
from playtide.operators.periods import filter_dated_rows
from playtide.streaming.job import StreamJob, create_upsert_job

# Readings are serialized as packed arrays of this dtype for the shuffle and the state store.
_RECORD_DTYPE = np.dtype([("appid", "<i8"), ("day", "<i4"), ("stamp", "<i8")])
# The stateful function's per-call overhead far exceeds the work for one game, so consecutive
# ids share a state key. Changing this value invalidates existing checkpoints.
_IDS_PER_STATE_KEY = 256
# Pre-aggregation needs several times its input size in temporary arrays.
_BYTES_PER_REDUCTION = 2 << 20


def activation_month(
    raw: DataFrame, folder: str, rule: ActivityRule = JOB_RULE
) -> StreamJob:
    """Create a job that maintains each id's ``active_from`` and the number of months before it.

    The state holds one stamp per game and month, so late or revised data can change or
    clear a game's activation month.
    """
    epoch = lit(datetime.date(1970, 1, 1)).cast("timestamp_ntz")
    is_active = coalesce(col("avg_players") >= rule.threshold, lit(False))
    stamp = timestamp_diff("MICROSECOND", epoch, "scraped_at") * 2 + is_active.cast(
        "long"
    )
    day = unix_date("date")
    readings = filter_dated_rows(raw).select(
        "appid", day.alias("day"), stamp.alias("stamp")
    )
    activations = (
        readings.mapInArrow(_pre_aggregate, "id_range long, readings binary")
        .groupBy("id_range")
        .applyInPandasWithState(
            partial(_update_games, rule.run_length),
            outputStructType="appid long, n_months long, start long, start_day int",
            stateStructType="readings binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(
            "appid",
            "n_months",
            when(col("start") >= 0, date_from_unix_date("start_day")).alias(
                "active_from"
            ),
            greatest("start", lit(0)).alias("months_before"),
        )
    )
    return create_upsert_job(activations, folder, ["appid"])


def _deduplicate_monthly_records(readings: np.ndarray) -> np.ndarray:
    """Return the latest reading per game and month, sorted by game and month."""
    sorted_readings = readings[
        np.lexsort([readings[name] for name in ("stamp", "day", "appid")])
    ]
    keys = sorted_readings[["appid", "day"]]
    return sorted_readings[np.append(keys[1:] != keys[:-1], True)]


def _split_by_key(
    keys: np.ndarray, readings: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    unique_keys, offsets = np.unique(keys, return_index=True)
    return zip(unique_keys.tolist(), np.split(readings, offsets[1:]))


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into chunks, flushing each chunk once it reaches ``_BYTES_PER_REDUCTION``."""
    chunk, n_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_REDUCTION:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition's readings and pack them by state key before the shuffle.

    Spark does not allow an aggregation before a stateful function. Without this map-side
    combine, all rows of a frequently scraped game would go to one task, causing skew.
    """
    for chunk in _chunk_batches(batches):
        latest = _deduplicate_monthly_records(
            np.rec.fromarrays(pa.concat_batches(chunk).columns, _RECORD_DTYPE)
        )
        groups = dict(_split_by_key(latest["appid"] // _IDS_PER_STATE_KEY, latest))
        packed = [group.tobytes() for group in groups.values()]
        yield pa.record_batch({"id_range": list(groups), "readings": packed})


def _update_games(
    run_length: int, id_range: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new readings into the state and emit one row for each game that received any.

    ``start`` is the month index at which a game's first run of ``run_length`` active months
    begins, or -1 if there is no such run.
    """
    (state_bytes,), updated_ids = state.getOption or (b"",), set()
    for batch in batches:
        new_bytes = b"".join(batch["readings"])
        updated_ids.update(np.frombuffer(new_bytes, _RECORD_DTYPE)["appid"].tolist())
        state_bytes = _deduplicate_monthly_records(
            np.frombuffer(state_bytes + new_bytes, _RECORD_DTYPE)
        ).tobytes()
    state.update((state_bytes,))

    readings = np.frombuffer(state_bytes, _RECORD_DTYPE)
    rows = []
    for appid, months in _split_by_key(readings["appid"], readings):
        if appid in updated_ids:
            active_flags = (months["stamp"] % 2).astype(np.uint8).tobytes()
            start = active_flags.find(bytes([1] * run_length))
            rows.append((appid, len(months), start, months["day"][start]))
    yield pd.DataFrame(
        np.array(rows), columns=["appid", "n_months", "start", "start_day"]
    )
