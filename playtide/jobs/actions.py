"""Shared batch job helpers for running concurrent actions and writing reports."""

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from playtide.sources import storage
from playtide.sources.tables import write_table

log = logging.getLogger(__package__)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small ones use cores a large one leaves idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_counted(rows: DataFrame, output_dir: str, name: str) -> tuple[DataFrame, int]:
    """Call ``write_table`` and also return the row count, without running a separate count job."""
    observation = Observation()
    return (
        write_table(rows.observe(observation, count("*").alias("n")), output_dir, name),
        observation.get["n"],
    )


def write_report(spark: SparkSession, output_dir: str, report: dict) -> None:
    """Log a run's metrics and write them to ``report.json`` in its output directory."""
    report_json = json.dumps(report, ensure_ascii=False)
    storage.write_text(spark, f"{output_dir}/report.json", report_json)
    log.info("%s: %s", output_dir, report_json)
