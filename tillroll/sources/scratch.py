"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is stored there outlives any executor. Every use takes a new folder of its own.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder
from tillroll.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediates: ContextVar[list[Folder] | None] = ContextVar(
    "intermediates", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{_get_scratch_root(spark)}/tillroll/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read several times.

    The result is stored as Parquet, so later reads benefit from column pruning and Spark has
    accurate size statistics when deciding whether to broadcast it.
    """
    return write_table(rows, intermediate_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute_fn` and clean up the intermediate data it writes.

    Each step's shuffle files are deleted as soon as its table is written, and the intermediate
    tables at the end, so peak shuffle disk usage is that of the largest step, not the sum of all.
    """
    path = intermediate_path(spark)
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with discarding_intermediates():
            return write_table(compute_fn(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)


def intermediate_path(spark: SparkSession) -> str:
    """Return a new path, to be deleted by the enclosing `discarding_intermediates` block, if any."""
    path = scratch_path(spark, "rows")
    if (tracked_folders := _intermediates.get()) is not None:
        tracked_folders.append(Folder(spark, path))
    return path


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created inside the block.

    Intended for jobs that have written their results elsewhere by then. A lazy DataFrame that
    outlives the block must not depend on these folders.
    """
    tracked_folders: list[Folder] = []
    token = _intermediates.set(tracked_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in tracked_folders:
            folder.remove()
