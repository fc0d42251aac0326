"""Join and union helpers shared across operators."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from playtide.sources.storage import materialize

# Game filter: a DataFrame with a game_name column, a collection of names, or None for all games.
Names = DataFrame | Collection[str] | None

# Broadcast the requested names up to this size; above it, use a shuffle hash join.
_MAX_BROADCAST_BYTES = 32 << 20
# Hash table overhead per entry, excluding the name itself.
_BYTES_PER_ENTRY = 64
# Maximum number of 64-bit slots, one per row, in a broadcast Bloom filter.
_SCREEN_SLOTS = 1 << 19


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table derived per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only when both sides read directly from a shuffle,
    which an aggregate already partitioned by the keys does not. Adding the keys' hash to
    the join keys forces that shuffle.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    left_df, right_df = (
        df.withColumn("_key_hash", key_hash) for df in (rows, lookup_df)
    )
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def build_bloom_filter(
    lookup_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free filter that drops most rows whose ``keys`` are not in ``lookup_df``.

    The Bloom filter has a bounded size: there are no false negatives, but the false positive
    rate grows with the number of keys. It must be followed by an exact join.
    """
    dtypes = dict(lookup_df.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    slot = pmod("_hash", lit(_SCREEN_SLOTS))
    bit_positions = (
        shiftright("_hash", shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    slots_df = materialize(
        lookup_df.select(key_hash.alias("_hash"))
        .groupBy(slot.alias("_slot"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (col("_slot") == slot) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )

    def apply_filter(rows: DataFrame) -> DataFrame:
        hashed_df = rows.withColumn("_hash", key_hash)
        return hashed_df.join(broadcast(slots_df), might_contain, "left_semi").drop(
            "_hash"
        )

    return apply_filter


def join_games(history: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``game_name`` by app ID. Unknown IDs are dropped; renamed IDs fan out to each name."""
    return history.join(games.select("appid", "game_name"), "appid")


def create_names_df(
    spark: SparkSession, names: DataFrame | Collection[str]
) -> DataFrame:
    """Return a DataFrame with one ``game_name`` row per entry in ``names``."""
    if isinstance(names, DataFrame):
        return names.select("game_name")
    return spark.createDataFrame([(name,) for name in names], "game_name string")


def _distinct_names_for_hash_join(names: DataFrame) -> DataFrame:
    """Return the distinct names, hinted as the build side of a hash join.

    A sort-merge join would sort all rows of a hot key in a single task.
    """
    distinct_df = materialize(names.select("game_name").distinct())
    entry_bytes = octet_length("game_name") + _BYTES_PER_ENTRY
    [total_bytes] = distinct_df.agg(zeroifnull(F.sum(entry_bytes))).first()
    return distinct_df.hint(
        "broadcast" if total_bytes <= _MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def filter_games(rows: DataFrame, names: Names) -> DataFrame:
    """Return the rows whose ``game_name`` exactly matches one of ``names``."""
    if names is None:
        return rows
    if isinstance(names, DataFrame):
        return join_lookup(
            rows, _distinct_names_for_hash_join(names), ["game_name"], "left_semi"
        )
    return rows.filter(col("game_name").isin(list(names)))


def materialize_filtered_games(rows: DataFrame, names: Names) -> DataFrame:
    """Materialize the result of ``filter_games`` for operators that read their input repeatedly."""
    return rows if names is None else materialize(filter_games(rows, names))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
