"""Extract listings and typed history rows from fetched pages, per page and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from playtide.functions.links import id_from_href
from playtide.functions.markup import extract_table_links, table_rows
from playtide.functions.numbers import clean_cell, parse_count
from playtide.sources.storage import materialize_in_small_batches

# HTML id of the site's ranking table and CSS class of its history tables.
RANKING_TABLE_ID = "top-games"
HISTORY_TABLE_CLASS = "common-table"

# History table columns: month, average, change, percent change, peak.
_MIN_ROW_CELLS = 5
_MONTH_CELL, _AVERAGE_CELL, _PEAK_CELL = 0, 1, 4

FETCH_OUTCOMES = ("ok", "no_body", "bad_status", "no_answer")


def fetch_outcome() -> Column:
    """Classify a fetch as one of ``FETCH_OUTCOMES``."""
    return when(is_fetched(), "ok").otherwise(failure_reason(col("status")))


def is_fetched() -> Column:
    """Return true for a successful fetch: HTTP 200 with a non-null body."""
    return (col("status") == 200) & col("html").isNotNull()


def failure_reason(status: Column) -> Column:
    """Map the HTTP ``status`` of a failed fetch to its failure reason."""
    response_failure = when(status == 200, "no_body").otherwise("bad_status")
    return when(status.isNull(), "no_answer").otherwise(response_failure)


def filter_fetched(pages_df: DataFrame) -> DataFrame:
    """Keep only successful fetches."""
    return pages_df.filter(is_fetched())


def repartition_pages(pages_df: DataFrame, id_col: str = "fetch_id") -> DataFrame:
    """Repartition to use every core when the pages come from a few highly compressed files."""
    parallelism = pages_df.sparkSession.sparkContext.defaultParallelism
    if pages_df.rdd.getNumPartitions() >= parallelism:
        return pages_df
    return pages_df.repartition(parallelism, id_col)


def extract_listings(
    ranking_pages: DataFrame, table_id: str = RANKING_TABLE_ID
) -> DataFrame:
    """Return one row per game link in the ranking tables, including duplicates.

    ``(listing_id, link_pos)`` defines the listing order; empty names become null.
    """
    links = posexplode(extract_table_links(col("html"), table_id)).alias(
        "link_pos", "link"
    )
    return (
        repartition_pages(ranking_pages, "listing_id")
        .select("listing_id", links)
        .select(
            "listing_id",
            "link_pos",
            id_from_href(col("link.href")).alias("appid"),
            nullif(col("link.text"), lit("")).alias("game_name"),
        )
        .filter(col("appid").isNotNull())
    )


def parse_pages(pages_df: DataFrame, css_class: str = HISTORY_TABLE_CLASS) -> DataFrame:
    """Replace ``html`` with ``table_rows``, a much smaller array of each row's cell texts."""
    return pages_df.withColumn("table_rows", table_rows(col("html"), css_class)).drop(
        "html"
    )


def explode_rows(parsed_pages_df: DataFrame) -> DataFrame:
    """Explode ``table_rows`` into one row each, with a 0-based ``row_pos`` and its ``cells``.

    A page without table rows is kept as one row with both columns null.
    """
    exploded_rows = posexplode_outer("table_rows").alias("row_pos", "cells")
    return parsed_pages_df.select("*", exploded_rows).drop("table_rows")


def extract_table_rows(
    pages_df: DataFrame, css_class: str = HISTORY_TABLE_CLASS
) -> DataFrame:
    """Return the history table rows of all successful fetches as cleaned cell texts."""
    parsed_df = parse_pages(repartition_pages(filter_fetched(pages_df)), css_class)
    materialized_df = materialize_in_small_batches(
        parsed_df.select("fetch_id", "url", "table_rows")
    )
    return (
        explode_rows(materialized_df)
        .filter(col("row_pos").isNotNull())
        .select(
            "fetch_id", "url", "row_pos", transform("cells", clean_cell).alias("cells")
        )
    )


def is_data_row() -> Column:
    """Return true for a table row that is not its page's header and has enough cells."""
    return (col("row_pos") > 0) & (size("cells") >= _MIN_ROW_CELLS)


def parse_history_rows(rows: DataFrame) -> DataFrame:
    """Parse ``month``, ``avg_players`` and ``peak_players`` from each row's ``cells``.

    ``row_status`` is ``accepted`` or ``rejected`` for data rows and null otherwise.
    Only rejected rows keep their ``cells``.
    """
    is_valid = col("avg_players").isNotNull() & col("peak_players").isNotNull()
    status = when(is_data_row(), when(is_valid, "accepted").otherwise("rejected"))
    return (
        rows.withColumn("month", _get_cell_text(_MONTH_CELL))
        .withColumn("avg_players", parse_count(_get_cell_text(_AVERAGE_CELL), "double"))
        .withColumn("peak_players", parse_count(_get_cell_text(_PEAK_CELL), "bigint"))
        .withColumn("row_status", status)
        .withColumn("cells", when(col("row_status") == "rejected", col("cells")))
    )


def _get_cell_text(index: int) -> Column:
    return clean_cell(get("cells", index))


def select_accepted_rows(parsed_df: DataFrame, *id_cols: str) -> DataFrame:
    """Select ``id_cols``, month and player counts of accepted rows; empty months become null."""
    return parsed_df.filter(col("row_status") == "accepted").select(
        *id_cols, nullif("month", lit("")).alias("month"), "avg_players", "peak_players"
    )


def rejected_rows(parsed_df: DataFrame, *id_cols: str) -> DataFrame:
    """Select ``id_cols``, cell texts and the first unparseable column of each rejected row."""
    reason = when(col("avg_players").isNull(), "avg_players").otherwise("peak_players")
    return parsed_df.filter(col("row_status") == "rejected").select(
        *id_cols,
        "month",
        _get_cell_text(_AVERAGE_CELL).alias("avg_text"),
        _get_cell_text(_PEAK_CELL).alias("peak_text"),
        reason.alias("reason"),
    )


def rejected_page_rows(
    pages_df: DataFrame, css_class: str = HISTORY_TABLE_CLASS
) -> DataFrame:
    """Return the unparseable history rows of all successful fetches."""
    table_rows_df = explode_rows(
        parse_pages(repartition_pages(filter_fetched(pages_df)), css_class)
    )
    rejected_df = rejected_rows(
        parse_history_rows(table_rows_df), "fetch_id", "url", "row_pos"
    )
    return materialize_in_small_batches(rejected_df)
