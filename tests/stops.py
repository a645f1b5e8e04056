"""Fault injection that simulates a cluster failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_while_writing(path_ending: str) -> Iterator[None]:
    """Fail the Parquet write whose path ends with `path_ending`, and expect the block to raise.

    The data files are written, but the `_SUCCESS` marker is not.
    """
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer, path):
        if not path.endswith(path_ending):
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield
