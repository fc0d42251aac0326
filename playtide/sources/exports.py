"""Access to CSV exports stored in a folder or captured in two tables."""

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    lower,
    parse_url,
    replace,
    split_part,
    url_decode,
)

from playtide.errors import MissingInputError
from playtide.schemas import TABLE_SCHEMAS
from playtide.sources import storage, versions
from playtide.sources.history_csv import validate_lines, records_path, scan_csv

DEFAULT_NAME_TOKEN = "players"


def is_eligible_export(file_name: Column, token: str) -> Column:
    """Match names that end in ``.csv`` (case-sensitive) and contain ``token`` (ignoring case)."""
    return file_name.endswith(".csv") & lower(file_name).contains(token.lower())


class Exports(ABC):
    """A collection of named CSV files with their modification times."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one ``(file_name, modified_at)`` row per file."""

    @abstractmethod
    def scan_all(self) -> DataFrame:
        """Return the validated lines of all files."""

    @abstractmethod
    def scan(self, file_name: str) -> DataFrame:
        """Return the validated lines of one file."""

    def newest(self, token: str = DEFAULT_NAME_TOKEN) -> DataFrame:
        """Return the name of the most recently modified eligible file, if any.

        Ties are broken by file name, descending.
        """
        return (
            self.files()
            .filter(is_eligible_export(col("file_name"), token))
            .orderBy(desc("modified_at"), desc("file_name"))
            .limit(1)
            .select("file_name")
        )

    def choose(
        self, token: str = DEFAULT_NAME_TOKEN, file_name: str | None = None
    ) -> str:
        """Resolve the file to load: ``file_name`` if given, otherwise the latest eligible file."""
        if file_name is None:
            match = self.newest(token).first()
            criteria = f"ends in '.csv' and contains {token!r}"
        else:
            match = self.files().filter(col("file_name") == file_name).first()
            criteria = f"is {file_name!r}"
        if match is None:
            raise MissingInputError(f"no export's name {criteria}")
        return match.file_name


class ExportTables(Exports):
    """Exports backed by the ``export_files`` and ``export_lines`` tables."""

    def __init__(self, export_files: DataFrame, export_lines: DataFrame):
        self._files = export_files
        self._lines = export_lines

    def files(self) -> DataFrame:
        return self._files

    def scan_all(self) -> DataFrame:
        return validate_lines(self._lines)

    def scan(self, file_name: str) -> DataFrame:
        return validate_lines(self._lines.filter(col("file_name") == file_name))


class ExportFolder(Exports):
    """Exports in a folder. Each is a file, a folder of part files or a job's committed CSV."""

    def __init__(self, spark: SparkSession, folder: str):
        storage.require_path(spark, folder, "export folder")
        self._spark = spark
        self._folder = folder
        self._entries = {
            name: entry
            for name in storage.list_folder(spark, folder)
            if not name.startswith((".", "_")) and (entry := self._entry(name))
        }

    def files(self) -> DataFrame:
        names = pa.array(list(self._entries), pa.string())
        mtimes = pa.array(
            [mtime for _, mtime in self._entries.values()], pa.timestamp("ms")
        )
        listing = pa.table({"file_name": names, "modified_at": mtimes})
        return self._spark.createDataFrame(listing, TABLE_SCHEMAS["export_files"])

    def scan_all(self) -> DataFrame:
        paths = [storage.escape_glob(path) for path, _ in self._entries.values()]
        lines = self._spark.read.text(paths)
        return validate_lines(
            lines.select(
                self._entry_name().alias("file_name"), col("value").alias("line_text")
            )
        )

    def scan(self, file_name: str) -> DataFrame:
        return scan_csv(self._spark, f"{self._folder}/{file_name}")

    def _entry(self, name: str) -> tuple[str, int] | None:
        """Return an entry's data path and modification time, or None if it has no committed CSV.

        Versioned job output uses its commit time, because a failed run also updates the
        folder's modification time.
        """
        path = f"{self._folder}/{name}"
        if not versions.is_versioned(self._spark, path):
            return path, storage.get_modified_time_ms(self._spark, path)
        version = versions.find_current_version(self._spark, path)
        if version and storage.exists(self._spark, records_path(version)):
            return records_path(version), versions.get_commit_time_ms(
                self._spark, version
            )
        return None

    def _entry_name(self) -> Column:
        """Extract the path segment directly under this folder from a line's source file URI."""
        depth = storage.absolute_path(self._spark, self._folder).rstrip("/").count("/")
        path = parse_url(col("_metadata.file_path"), lit("PATH"))
        segment = split_part(path, lit("/"), lit(depth + 2))
        return url_decode(replace(segment, lit("+"), lit("%2B")))
