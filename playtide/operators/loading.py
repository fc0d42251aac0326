"""Split flat history records into the games dimension and the history fact table."""

import datetime

from pyspark.sql import DataFrame

from playtide.operators.periods import (
    drop_invalid_periods,
    with_periods,
    replace_nan_with_null,
)
from playtide.schemas import TABLE_SCHEMAS

HISTORY_COLUMNS = tuple(TABLE_SCHEMAS["player_history"].names)


def distinct_games(records: DataFrame) -> DataFrame:
    """Return distinct ``(appid, game_name)`` pairs; a renamed game has one row per name."""
    return records.select("appid", "game_name").distinct()


def project_history(records: DataFrame, as_of: datetime.date) -> DataFrame:
    """Build the fact table from raw or cleaned records, dropping names and keeping duplicates."""
    return drop_invalid_periods(
        with_periods(replace_nan_with_null(records), as_of)
    ).select(*HISTORY_COLUMNS)


def load_tables(
    records: DataFrame, as_of: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Build the ``games`` and ``player_history`` tables from raw or cleaned records."""
    return distinct_games(records), project_history(records, as_of)
