"""Hadoop file system helpers and scratch storage shared by all executors."""

import atexit
import functools
import hashlib
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from playtide.errors import MissingInputError, MissingConfigError

# A function that writes a DataFrame to storage and reads it back.
Transform = Callable[[DataFrame], DataFrame]

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SMALL_BATCH_BYTES = 2 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError``, mentioning ``description``, if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modified_time_ms(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    files, stats = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        stats.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(stats)).encode()).hexdigest()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the direct children of ``folder``; empty if it is not a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@functools.cache
def _get_process_temp_folder() -> str:
    """Return a temporary folder that is deleted when this process exits."""
    folder = tempfile.mkdtemp(prefix="playtide-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def _shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise MissingConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_shared_folder(spark)}/playtide-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit; write dependent outputs inside the block."""
    folder = create_scratch_folder(df.sparkSession, "staged")
    try:
        yield _write_and_read_back(df, folder)
    finally:
        delete_folder(df.sparkSession, folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Transform]:
    """Yield a function that stages a multi-step job's intermediate results until the block exits.

    Inside the block, each step's shuffle files are deleted as soon as its result is written
    rather than on garbage collection, and wide rows are sent to Python in small Arrow batches.
    """
    with ExitStack() as stack:
        for name, value in _WORKSPACE_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield lambda df: stack.enter_context(staged(df))


@contextmanager
def size_limit(spark: SparkSession, conf_key: str, max_bytes: int) -> Iterator[None]:
    """Cap the session's byte-size setting ``conf_key`` at ``max_bytes`` until the block exits."""
    original = spark.conf.get(conf_key)
    original_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(original)
    )
    spark.conf.set(conf_key, str(min(original_bytes, max_bytes)))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original)


def small_python_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for actions run and streams started inside the block.

    A Python worker needs several times the batch size in memory, and wide rows fill
    Spark's default 64 MB batches.
    """
    return size_limit(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _SMALL_BATCH_BYTES
    )


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with small Arrow batches, for Python UDFs on large values like pages."""
    with small_python_batches(df.sparkSession):
        return materialize(df)


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each result and deleting the previous one."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "pass")
    df = _write_and_read_back(df, folder)
    while not is_done(df):
        previous_folder = folder
        folder = create_scratch_folder(spark, "pass")
        df = _write_and_read_back(step(df), folder)
        delete_folder(spark, previous_folder)
    return df
