"""End-to-end pipeline from fetched pages to evaluated forecasts, resumable between stages."""

import datetime
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from playtide.errors import MissingInputError
from playtide.functions.links import DEFAULT_SITE
from playtide.jobs.clean import run_cleaning
from playtide.jobs.collect import run_collection
from playtide.jobs.forecast import run_forecast_study
from playtide.jobs.load import open_store, run_export_load
from playtide.operators.cleaning import JOB_RULE, ActivityRule
from playtide.sources import storage, versions
from playtide.sources.tables import scan_parquet, scan_tables, table_path

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their output names in the working directory.
STAGES = {
    "collect": "players_raw.csv",
    "clean": "players_cleaned.csv",
    "load": "store",
    "forecast": "forecast",
}
_PAGE_TABLES = ("ranking_pages", "game_pages")


@dataclass(frozen=True)
class Chain:
    """A four-stage pipeline that keeps its intermediate files and tables in ``work_dir``.

    ``pages_dir`` contains the ``ranking_pages`` and ``game_pages`` tables. Each completed stage
    writes a checkpoint of its input and settings, and is skipped while those are unchanged.
    Newly fetched pages therefore rerun the whole pipeline.
    """

    spark: SparkSession
    pages_dir: str
    work_dir: str
    as_of: datetime.date
    rule: ActivityRule = JOB_RULE
    site: str = DEFAULT_SITE

    def run(self) -> DataFrame:
        """Run all pending stages and return the forecast test scores."""
        for stage in STAGES:
            if self.is_done(stage):
                log.info("stage %s is already done", stage)
            else:
                self.run_stage(stage)
        open_store(self.spark, self.output("load"))
        forecast_dir = versions.get_current_version(self.spark, self.output("forecast"))
        return scan_parquet(self.spark, table_path(forecast_dir, "test_scores"))

    def run_stage(self, stage: str) -> None:
        """Run one stage unconditionally, which invalidates the downstream stages."""
        metadata = self._record(stage)
        spark, output = self.spark, self.output(stage)
        match stage:
            case "collect":
                pages = scan_tables(spark, self.pages_dir, *_PAGE_TABLES)
                run_collection(*pages, output, site=self.site)
            case "clean":
                run_cleaning(spark, self.output("collect"), output, self.rule)
            case "load":
                run_export_load(
                    spark, self.work_dir, output, self.as_of, file_name=STAGES["clean"]
                )
            case "forecast":
                run_forecast_study(*open_store(spark, self.output("load")), output)
        with versions.new_version(spark, self._progress(stage), metadata):
            log.info("stage %s finished", stage)

    def is_done(self, stage: str) -> bool:
        """Return whether a stage has completed with its current input and settings."""
        checkpoint = versions.find_current_version(self.spark, self._progress(stage))
        if (
            checkpoint is None
            or versions.find_current_version(self.spark, self.output(stage)) is None
        ):
            return False
        return versions.read_commit_metadata(self.spark, checkpoint) == self._record(
            stage
        )

    def output(self, stage: str) -> str:
        """Return the output path of a stage."""
        return f"{self.work_dir}/{STAGES[stage]}"

    def _progress(self, stage: str) -> str:
        return f"{self.work_dir}/_progress/{stage}"

    def _record(self, stage: str) -> dict:
        """Build the checkpoint metadata: the input and settings a stage's output depends on."""
        match stage:
            case "collect":
                return {"input": self._page_fingerprints(), "site": self.site}
            case "clean":
                return {
                    "input": self._version_of("collect", stage),
                    **asdict(self.rule),
                }
            case "load":
                return {
                    "input": self._version_of("clean", stage),
                    "month": f"{self.as_of:%Y-%m}",
                }
            case "forecast":
                return {"input": self._version_of("load", stage)}
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")

    def _page_fingerprints(self) -> dict[str, str]:
        paths = [table_path(self.pages_dir, name) for name in _PAGE_TABLES]
        for path in paths:
            storage.require_path(self.spark, path, "input of stage collect")
        return {path: storage.fingerprint(self.spark, path) for path in paths}

    def _version_of(self, upstream: str, downstream: str) -> str:
        version_dir = versions.find_current_version(self.spark, self.output(upstream))
        if version_dir is None:
            raise MissingInputError(
                f"stage {downstream} needs {self.output(upstream)}; run stage {upstream} first"
            )
        return version_dir.rpartition("/")[2]
