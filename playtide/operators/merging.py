"""Incrementally upsert newly scraped rows into the stored tables, without a full reload."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from playtide.functions.months import parse_year
from playtide.operators.joins import join_lookup, union_all
from playtide.operators.loading import HISTORY_COLUMNS
from playtide.operators.periods import (
    drop_invalid_periods,
    with_periods,
    replace_nan_with_null,
)

HISTORY_KEY = ("appid", "month")
MERGE_ACTIONS = ("inserted", "updated", "kept")

# The most recently scraped record takes precedence. Player counts break ties within a
# scrape, so the result is deterministic regardless of input order.
RECORD_PRECEDENCE = ("scraped_at", "avg_players", "peak_players")


def rows_without_year(raw: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return the raw rows excluded from the history because their label has no parsable year."""
    return raw.filter(parse_year(col("month"), as_of).isNull())


def build_history_updates(
    history: DataFrame, raw: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return the latest record per app ID and month label as a history row with an ``action``.

    The action is ``updated`` if the key already exists in ``history``, otherwise ``inserted``.
    """
    # Union the existing keys into the aggregation so that both tables share one shuffle.
    incoming_df = replace_nan_with_null(raw).select(
        *HISTORY_KEY, struct(*RECORD_PRECEDENCE).alias("reading")
    )
    action = when(bool_or(isnull("reading")), "updated").otherwise("inserted")
    latest_df = (
        union_all(incoming_df, history.select(*HISTORY_KEY))
        .groupBy(*HISTORY_KEY)
        .agg(F.max("reading").alias("newest"), action.alias("action"))
        .filter(col("newest").isNotNull())
        .select(*HISTORY_KEY, "newest.*", "action")
    )
    return drop_invalid_periods(with_periods(latest_df, as_of)).select(
        *HISTORY_COLUMNS, "action"
    )


def apply_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, replacing all existing rows with a matching key.

    All other rows, including duplicates, are retained with the action ``kept``.
    """
    updated_keys_df = updates.filter(col("action") == "updated").select(*HISTORY_KEY)
    unchanged_df = join_lookup(history, updated_keys_df, HISTORY_KEY, "left_anti")
    return union_all(
        updates, unchanged_df.select(*HISTORY_COLUMNS, lit("kept").alias("action"))
    )


def merge_games(games: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge existing and new ``(appid, game_name)`` pairs, flagging one per ID as ``is_current``.

    The current name is the most recently seen; ties go to the name that sorts last, and null
    is current only if the ID has no other name. If ``games`` comes from an earlier merge, its
    ``first_seen`` and ``last_seen`` carry over.
    """
    incoming_df = raw.select(
        "appid",
        "game_name",
        lit(False).alias("stored"),
        col("scraped_at").alias("first_seen"),
        col("scraped_at").alias("last_seen"),
    )
    merged_df = (
        union_all(incoming_df, games.withColumn("stored", lit(True)))
        .groupBy("appid", "game_name")
        .agg(
            bool_or("stored").alias("was_stored"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    current_names_df = current_names(merged_df).toDF("appid", "current_name")
    return join_lookup(merged_df, current_names_df, ["appid"]).select(
        *merged_df.columns,
        col("game_name").eqNullSafe(col("current_name")).alias("is_current")
    )


def merge_game_names(games: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the rows of ``merge_games`` with a non-null name."""
    return merge_games(games, raw).filter(col("game_name").isNotNull())


def current_names(games: DataFrame) -> DataFrame:
    """Return the latest name per app ID, so that renamed games do not fan out in joins.

    A table that was loaded but never merged has no ``last_seen`` column, so the name that
    sorts last is used.
    """
    order_columns = [
        name for name in ("last_seen", "game_name") if name in games.columns
    ]
    latest = F.max(when(col("game_name").isNotNull(), struct(*order_columns)))
    return games.groupBy("appid").agg(latest["game_name"].alias("game_name"))
