"""Join ranking listings with the fetched history pages."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from playtide.functions.links import DEFAULT_SITE, build_page_url
from playtide.operators import extraction
from playtide.operators.joins import join_lookup
from playtide.operators.ordering import add_row_number, top_k_rows
from playtide.sources.storage import (
    materialize,
    materialize_in_small_batches,
    small_python_batches,
)

LIST_ORDER = ("listing_id", "link_pos")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Broadcast up to this many 8-byte fetch ids. Above that, fall back to a shuffle hash join.
_MAX_BROADCAST_IDS = 1_000_000
# Initial number of listings in a preview, and the multiplier applied if they yield too few rows.
_PREVIEW_GROWTH_FACTOR = 8


def rank_listings(listings: DataFrame) -> DataFrame:
    """Add ``rank``, a 1-based row number over the listings of all pages."""
    with small_python_batches(listings.sparkSession):
        return add_row_number(listings, LIST_ORDER, "rank")


def limit_ranking(listings: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` listings with ``rank``; 0 or None returns the input unchanged.

    Duplicate games and games without a page still count toward the limit.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if not limit:
        return listings
    top_df = top_k_rows(listings, LIST_ORDER, limit, "rank")
    return top_df.withColumn("rank", col("rank").cast("long"))


def _with_url(listings: DataFrame, site: str) -> DataFrame:
    return listings.withColumn("url", build_page_url(col("appid"), site))


def parse_listed_pages(
    listings: DataFrame, game_pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return ``(url, table_rows)`` for the latest successful fetch of each listed game.

    Fetches are deduplicated using their ids, so page bodies are never sorted and each page is
    parsed once, regardless of how often it was fetched or its game is listed.
    """
    observation = Observation()
    latest_ids_df = materialize(
        extraction.filter_fetched(game_pages)
        .groupBy("url")
        .agg(max_by("fetch_id", struct(*FETCH_ORDER)).alias("fetch_id"))
        .join(_with_url(listings, site).select("url").distinct(), "url", "left_semi")
        .select("fetch_id")
        .observe(observation, count("*").alias("n"))
    )
    join_strategy = (
        "broadcast" if observation.get["n"] <= _MAX_BROADCAST_IDS else "shuffle_hash"
    )
    pages_df = game_pages.select("fetch_id", "url", "html")
    latest_pages_df = extraction.repartition_pages(pages_df).join(
        latest_ids_df.hint(join_strategy), "fetch_id"
    )
    return extraction.parse_pages(latest_pages_df.drop("fetch_id"))


def join_pages(
    listings: DataFrame, game_pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Left join each listing with the parsed table rows of its page.

    A listing without table rows is kept as one row; ``has_page`` indicates whether it had a page.
    """
    # Force a sort-merge join: pages compress so well that file size is no basis for a broadcast.
    pages_df = parse_listed_pages(listings, game_pages, site).hint("merge")
    joined_df = join_lookup(_with_url(listings, site), pages_df, ["url"], "left")
    joined_df = joined_df.withColumn("has_page", col("table_rows").isNotNull())
    return extraction.parse_history_rows(extraction.explode_rows(joined_df))


def ingest_history(
    listings: DataFrame, game_pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return the raw history: each listing joined with every valid row of its game's page."""
    parsed_df = join_pages(listings, game_pages, site)
    return extraction.select_accepted_rows(parsed_df, *listings.columns, "row_pos")


def preview_rows(
    ranking_df: DataFrame, game_pages: DataFrame, n: int = 10, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return the first ``n`` history rows in rank order, reading more listings as needed."""
    n_listings = _PREVIEW_GROWTH_FACTOR
    while True:
        history_df = ingest_history(
            ranking_df.filter(col("rank") <= n_listings), game_pages, site
        )
        preview_df = materialize_in_small_batches(
            top_k_rows(history_df, ["rank", "row_pos"], n, "pos")
        )
        if (
            preview_df.count() == n
            or ranking_df.filter(col("rank") > n_listings).isEmpty()
        ):
            return preview_df.select(
                "pos", "appid", "game_name", "month", "avg_players", "peak_players"
            )
        n_listings *= _PREVIEW_GROWTH_FACTOR


def build_ingest_report(
    ranking_df: DataFrame, game_pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Count the valid records for each ranked listing, including listings with none."""
    table_rows_df = extraction.explode_rows(
        parse_listed_pages(ranking_df, game_pages, site)
    )
    accepted_df = extraction.select_accepted_rows(
        extraction.parse_history_rows(table_rows_df), "url"
    )
    counts_df = materialize_in_small_batches(accepted_df.groupBy("url").count())
    return join_lookup(_with_url(ranking_df, site), counts_df, ["url"], "left").select(
        "rank", "appid", "game_name", coalesce("count", lit(0)).alias("n_records")
    )


def failed_fetches(
    listings: DataFrame, game_pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return the listed games with no successful fetch and the outcome of their last attempt."""
    attempts_df = game_pages.groupBy("url").agg(
        count("*").alias("n_fetches"),
        count_if(extraction.is_fetched()).alias("n_pages"),
        max_by("status", struct(*FETCH_ORDER)).alias("last_status"),
    )
    reason = when(col("n_fetches") == 0, "never_fetched").otherwise(
        extraction.failure_reason(col("last_status"))
    )
    return (
        _with_url(listings.select("appid").distinct(), site)
        .join(attempts_df, "url", "left")
        .fillna(0, ["n_fetches", "n_pages"])
        .filter(col("n_pages") == 0)
        .select("appid", "url", "n_fetches", "last_status", reason.alias("reason"))
    )
