"""I/O for output tables, intermediate tables and small files on the cluster's shared file system."""

import atexit
import hashlib
import io
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# Tables created by `materialize` in the innermost `temporary_tables` scope.
_temporary: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("temporary tables")


@cache
def _process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shortlist-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


@cache
def _warn_local_path(folder: str) -> None:
    logger.warning(
        "spark.checkpoint.dir is %s, which must be the same mounted folder on every machine",
        folder,
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    context = spark.sparkContext
    is_local = context.master.partition("[")[0] == "local"
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and not is_local:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not is_local and folder.startswith("file:"):
        _warn_local_path(folder)
    return (folder or _process_temp_folder()).rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return the running application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/shortlist/{spark.sparkContext.applicationId}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _check_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Raise if `path` holds anything but a single Spark-written table, so a mistyped path cannot wipe other data."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    expected_prefixes = (
        "part-",
        "_temporary",
        *(f"{column}=" for column in partition_by),
    )
    unexpected = [
        name
        for name in list_names(spark, path, hidden=True)
        if not name.startswith(expected_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not replaced, since {unexpected[0]} is not part of an earlier result"
        )


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str], lookup_by: Sequence[str] = ()
) -> DataFrame:
    if partition_by:
        # Rebalance to avoid small files while still spreading large partitions across many tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if lookup_by:
        writer = df.sortWithinPartitions(*partition_by, *lookup_by).write.options(
            **_SMALL_PAGE_OPTIONS
        )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def write_table(
    df: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    lookup_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the Parquet table at `path` (a new folder by default) with `df`, and return the reloaded table.

    With `lookup_by`, each file is sorted by those columns, so a filter on the first one can skip most pages.
    """
    if path:
        _check_replaceable(df.sparkSession, path, partition_by)
    return _write_and_reload(
        df, path or new_folder_path(df.sparkSession, "result"), partition_by, lookup_by
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to the shared folder and reload it, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning for each reader and
    gives the planner accurate size statistics.
    """
    return _write_and_reload(df, _intermediate_folder(df.sparkSession), partition_by)


def _intermediate_folder(spark: SparkSession) -> str:
    path = new_folder_path(spark, "intermediate")
    _temporary.get([]).append((spark, path))
    return path


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm to the shared folder, keeping only the latest checkpoint."""

    def __init__(self):
        self._path = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may depend on the previous checkpoint, then delete that checkpoint."""
        previous_path, self._path = self._path, _intermediate_folder(df.sparkSession)
        stored = _write_and_reload(df, self._path, ())
        if previous_path:
            remove_owned_folder(df.sparkSession, previous_path)
        return stored


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends instead of on garbage collection.

    Use it for a series of steps that each write their output, where shuffle files would otherwise accumulate.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def read_or_build(
    spark: SparkSession, path: str | None, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, or write the result of `build` there if it is missing or incomplete.

    Without a `path`, materialize the result of `build` instead.
    """
    if not path:
        return materialize(build())
    is_complete = list_names(spark, path) and not exists(spark, f"{path}/_temporary")
    return spark.read.parquet(path) if is_complete else write_table(build(), path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized within a block or decorated function when it exits.

    Use it when the output is written with `write_table` and so no longer depends on those tables.
    """
    temp_tables = []
    token = _temporary.set(temp_tables)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in temp_tables:
            remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller wrote during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return the sorted names in `folder`, or an empty list if it is missing. Set `hidden` to include dotfiles."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if hidden or not name.startswith("."))


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(read_bytes(spark, path))) as archive:
        return dict(archive)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short metadata digest that changes when any of the files or folders is replaced or changes size."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        metadata = (
            status.getPath().toString(),
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        digest.update(repr(metadata).encode())
    return digest.hexdigest()[:16]
