"""Record Spark SQL row-count metrics across all jobs triggered by a block of code."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"


def _scala_seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def record_scan_row_counts(
    spark: SparkSession, path: str
) -> AbstractContextManager[list[int]]:
    """Record the output row count of each Parquet scan under `path`. The list is filled on exit."""
    return recorded_rows(spark, "Scan parquet", path)


@contextmanager
def recorded_rows(
    spark: SparkSession, step: str, naming: str = "", metric: str = "output rows"
) -> Iterator[list[int]]:
    """Record `metric` for each matching plan node. The yielded list is filled on exit.

    A node matches if its name starts with `step` and its description contains `naming`.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    counts: list[int] = []
    start_execution_id = run_marker_query()
    spark.conf.set(_MAX_METADATA_LENGTH_KEY, "10000")
    try:
        yield counts
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_KEY)
    for execution_id in range(start_execution_id + 1, run_marker_query()):
        metric_values, accumulator_ids = (
            status_store.executionMetrics(execution_id).mkString("\0"),
            set(),
        )
        for node in _scala_seq_to_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(step) and naming in node.desc():
                metrics = _scala_seq_to_list(node.metrics())
                accumulator_ids |= {
                    m.accumulatorId() for m in metrics if metric in m.name()
                }
        for accumulator_id, _, value in (
            entry.partition(" -> ") for entry in metric_values.split("\0")
        ):
            if accumulator_id and int(accumulator_id) in accumulator_ids:
                counts.append(int(value.replace(",", "")))
