"""Versioned job output with atomic commits, so readers never see a partial write.

Each run writes a new folder ``<output>/v<number>`` and then adds a commit marker. Readers
use the latest committed version, so an interrupted run leaves the previous output in
place. A process cleans up its own failed and superseded versions, and deletes nothing
else under a caller's path. Use ``list_superseded_versions`` to find versions left by
earlier processes.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from playtide.errors import MissingInputError
from playtide.sources import storage

# Session config: how many of its own versions a process retains per output, for slow readers.
RETAINED_VERSIONS_CONF = "spark.playtide.versions.keep"
DEFAULT_RETAINED_VERSIONS = 3

# Maps each output path to the (folder, commit time) of the versions written by this process.
_own_versions: dict[str, list[tuple[str, int]]] = defaultdict(list)

_COMMIT_MARKER = "_FINISHED"
_FULL_SNAPSHOT_MARKER = "_WHOLE"


def _list_version_numbers(spark: SparkSession, output: str) -> list[int]:
    names = storage.list_folder(spark, output)
    return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)]


def _folder(output: str, version: int) -> str:
    return f"{output}/v{version:06d}"


@contextmanager
def new_part(
    spark: SparkSession, output: str, metadata: dict | None = None
) -> Iterator[str]:
    """Yield the next version folder of ``output`` and commit it if the block succeeds.

    ``metadata`` is serialized at commit time, so it includes changes made inside the block.
    Concurrent writers to the same output are not supported.
    """
    folder = _folder(output, max(_list_version_numbers(spark, output), default=0) + 1)
    try:
        yield folder
    except Exception:
        storage.delete_folder(spark, folder)
        raise
    storage.write_text(spark, f"{folder}/{_COMMIT_MARKER}", json.dumps(metadata or {}))


@contextmanager
def new_version(
    spark: SparkSession, output: str, metadata: dict | None = None
) -> Iterator[str]:
    """Like ``new_part``, but commit a full snapshot that supersedes all earlier versions."""
    with new_part(spark, output, metadata) as folder:
        yield folder
        storage.write_text(spark, f"{folder}/{_FULL_SNAPSHOT_MARKER}", "")
    retained = _own_versions[output]
    retained.append((folder, get_commit_time_ms(spark, folder)))
    while len(retained) > max(
        int(spark.conf.get(RETAINED_VERSIONS_CONF, str(DEFAULT_RETAINED_VERSIONS))), 1
    ):
        expired_folder, commit_time_ms = retained.pop(0)
        if get_commit_time_ms(spark, expired_folder) == commit_time_ms:
            storage.delete_folder(spark, expired_folder)


def get_commit_time_ms(spark: SparkSession, folder: str) -> int | None:
    """Return a version's commit time in epoch milliseconds, or None if it is uncommitted."""
    marker = f"{folder}/{_COMMIT_MARKER}"
    return (
        storage.get_modified_time_ms(spark, marker)
        if storage.exists(spark, marker)
        else None
    )


def list_committed_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the committed version folders of ``output``, newest first."""
    for version in sorted(_list_version_numbers(spark, output), reverse=True):
        folder = _folder(output, version)
        if storage.exists(spark, f"{folder}/{_COMMIT_MARKER}"):
            yield folder


def list_superseded_versions(spark: SparkSession, output: str) -> list[str]:
    """List the version folders that no new reader will open, for the output's owner to delete.

    If the current version is a full snapshot, these are all earlier versions. Otherwise they
    are the earlier versions not listed in its ``builds_on`` metadata, or none if that is absent.
    """
    current = get_current_version(spark, output)
    is_full_snapshot = storage.exists(spark, f"{current}/{_FULL_SNAPSHOT_MARKER}")
    dependencies = (
        []
        if is_full_snapshot
        else read_commit_metadata(spark, current).get("builds_on")
    )
    if dependencies is None:
        return []
    folders = [
        _folder(output, version)
        for version in sorted(_list_version_numbers(spark, output))
    ]
    earlier = folders[: folders.index(current)]
    return [
        folder for folder in earlier if folder.rpartition("/")[2] not in dependencies
    ]


def find_current_version(spark: SparkSession, output: str) -> str | None:
    """Return the latest committed version folder of ``output``, or None if there is none."""
    return next(list_committed_versions(spark, output), None)


def get_current_version(spark: SparkSession, output: str) -> str:
    """Return the latest committed version folder of ``output``, or raise ``MissingInputError``."""
    folder = find_current_version(spark, output)
    if folder is None:
        raise MissingInputError(
            f"no finished output in {output}; run the job that writes it first"
        )
    return folder


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains any version folders, committed or not."""
    return bool(_list_version_numbers(spark, path))


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the current version folder if ``path`` is versioned, otherwise ``path`` itself."""
    return get_current_version(spark, path) if is_versioned(spark, path) else path


def read_commit_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata stored in a version's commit marker."""
    return json.loads(storage.read_text(spark, f"{folder}/{_COMMIT_MARKER}"))
