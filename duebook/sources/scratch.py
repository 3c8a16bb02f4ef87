"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import remove_folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the tables written by `materialize` in the current `scratch_scope`, if any.
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/duebook-{app_id}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates lineage, keeps later reads consistent and gives Spark accurate size statistics.
    """
    return _write_scratch_table(_scoped_tables.get([]), rows, label)


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete tables materialized in this scope on exit. Run any dependent actions before then.

    Yields a variant of `materialize` for results that must outlive the scope. Tables materialized
    outside any scope are kept, since a lazily evaluated DataFrame may still depend on them.
    """
    materialize_in_parent = partial(_write_scratch_table, _scoped_tables.get([]))
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield materialize_in_parent
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            remove_folder(spark, path)


def _write_scratch_table(scope: list[str], rows: DataFrame, label: str) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path)
    scope.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()
