"""Persist intermediate results to shared storage so that they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelworks.session import default_settings
from reelworks.sources.filesystem import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder. A cluster does not, because
    its executors could not see one another's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelworks-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent_dir = _scope_folder.get() or posixpath.join(
        get_checkpoint_dir(spark), spark.sparkContext.applicationId
    )
    return posixpath.join(parent_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and read it back (in ``spark``, if given).

    The result is stored as Parquet, so downstream reads benefit from column pruning. Its actual size
    is also known, so Spark broadcasts it in a join exactly when it is under the broadcast threshold.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Materializes each iteration of a loop, deleting the previous checkpoint once the new one is written."""

    def __init__(self):
        self._last: Location | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "step")
        df.write.parquet(path)
        if self._last is not None:
            self._last.remove()
        self._last = Location(spark, path)
        return spark.read.schema(df.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, unless the session configures it explicitly."""
    return default_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a loop iteration to truncate its lineage; faster than :func:`materialize` for narrow rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized inside the block on exit. They must not be used afterwards."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, scope_dir).remove()
