"""Streaming jobs that consume fetched game pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, window

from playtide.functions.links import DEFAULT_SITE, parse_id_from_url
from playtide.operators import extraction
from playtide.sources.storage import small_python_batches
from playtide.streaming.job import StreamJob, create_upsert_job


def page_ingest(
    game_pages: DataFrame, folder: str, site: str = DEFAULT_SITE
) -> StreamJob:
    """Create a job that parses incoming pages and appends their typed history rows to a table.

    The side tables are ``rejected_rows`` and ``failed_fetches``; the latter also holds pages
    whose URL yields no game id (``other_url``). All three tables are partitions of one file
    sink, so each page is parsed once and its rows are committed atomically, exactly once.
    """
    outcome = extraction.fetch_outcome()
    failure_reason = when(outcome != "ok", outcome).when(
        col("appid").isNull(), "other_url"
    )
    fetches = (
        game_pages.withColumn("appid", parse_id_from_url(col("url"), site))
        .withColumn("reason", failure_reason)
        .withColumn("html", when(col("reason").isNull(), col("html")))
    )
    exploded_df = extraction.explode_rows(extraction.parse_pages(fetches))
    row_status = when(col("reason").isNotNull(), "failed").otherwise(col("row_status"))
    output_df = (
        extraction.parse_history_rows(exploded_df)
        .withColumn("row_status", row_status)
        .filter(col("row_status").isNotNull())
    )
    path = f"{folder}/rows"
    read_sink = partial(
        output_df.sparkSession.read.schema(output_df.schema).parquet, path
    )

    def read_failed_fetches() -> DataFrame:
        failed_df = read_sink().filter(col("row_status") == "failed")
        return failed_df.select("fetch_id", "url", "status", "fetched_at", "reason")

    return StreamJob(
        folder,
        output_df.writeStream.format("parquet")
        .partitionBy("row_status")
        .option("path", path),
        lambda: extraction.select_accepted_rows(
            read_sink(), "fetch_id", "row_pos", "appid"
        ),
        {
            "rejected_rows": lambda: extraction.rejected_rows(
                read_sink(), "fetch_id", "url", "row_pos"
            ),
            "failed_fetches": read_failed_fetches,
        },
        settings=partial(small_python_batches, output_df.sparkSession),
    )


def fetch_health(game_pages: DataFrame, folder: str) -> StreamJob:
    """Create a job that counts fetches per one-hour tumbling window, in total and by outcome."""
    outcome = extraction.fetch_outcome()
    counts = {"n_fetches": F.count("*")} | {
        f"n_{value}": count_if(outcome == value) for value in extraction.FETCH_OUTCOMES
    }
    hourly_counts = (
        game_pages.groupBy(window("fetched_at", "1 hour"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(col("window.start").alias("hour_start"), *counts)
    )
    return create_upsert_job(hourly_counts, folder, ["hour_start"])
