"""Declared schemas of the tables and files that the jobs exchange."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playtide.errors import SchemaMismatchError


def _schema(*base_fields, **columns: str) -> StructType:
    schema = StructType(list(base_fields))
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


RAW_RECORD_SCHEMA = _schema(
    appid="long",
    game_name="string",
    month="string",
    avg_players="double",
    peak_players="long",
)
CLEANED_RECORD_SCHEMA = _schema(*RAW_RECORD_SCHEMA, date="date")

_FETCH_SCHEMA = _schema(
    url="string", status="integer", html="string", fetched_at="timestamp_ntz"
)

TABLE_SCHEMAS = {
    "ranking_pages": _schema(*_schema(listing_id="long"), *_FETCH_SCHEMA),
    "game_pages": _schema(*_schema(fetch_id="long"), *_FETCH_SCHEMA),
    "raw_history": _schema(*RAW_RECORD_SCHEMA, scraped_at="timestamp_ntz"),
    "export_files": _schema(file_name="string", modified_at="timestamp_ntz"),
    "export_lines": _schema(line_id="long", file_name="string", line_text="string"),
    "games": _schema(appid="long", game_name="string"),
    "player_history": _schema(
        appid="long",
        month="string",
        avg_players="double",
        peak_players="long",
        year="integer",
        month_num="integer",
        date="date",
    ),
    "watchlist": _schema(request_id="long", game_name="string"),
}


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if any ``schema`` column is missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
