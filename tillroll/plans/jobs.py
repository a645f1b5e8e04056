"""Shared utilities for batch jobs."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder

log = logging.getLogger("tillroll")


@dataclass(frozen=True)
class JobResult:
    """A job's output, read back from storage, and its reported metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job: str, df: DataFrame, **report: Any) -> JobResult:
    """Log the job's report as a single JSON line and return it with the output DataFrame."""
    log.info("%s: %s", job, json.dumps(report, default=str))
    return JobResult(df, report)


def count_by_value(df: DataFrame, column: str) -> dict[str, int]:
    """Return row counts per value of a low-cardinality column, for use in job reports."""
    return dict(df.groupBy(column).count().collect())


def validate_disjoint_paths(
    spark: SparkSession, output_paths: Sequence[str], input_paths: Sequence[str]
) -> None:
    """Raise `ValueError` if an output overlaps an input or another output and could corrupt it."""
    for index, output_path in enumerate(output_paths):
        for other_path in [*input_paths, *output_paths[:index]]:
            if Folder(spark, output_path).overlaps(Folder(spark, other_path)):
                raise ValueError(f"the output {output_path} overlaps {other_path}")
