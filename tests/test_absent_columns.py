"""Test that a column missing from any input file fails the job before it overwrites its output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import create_arrow_table, write_rows
from tests.scans import record_scan_row_counts
from tillroll.errors import SchemaMismatchError
from tillroll.operators.features import BalanceRule
from tillroll.plans.cleaning import clean_ledger, validate_raw_ledger
from tillroll.plans.preparing import prepare_ledger
from tillroll.sources.exports import scan_ledger
from tillroll.sources.schemas import CODED_LEDGER, RAW_LEDGER, UNKEYED_LEDGER
from tillroll.sources.tables import read_table
from tillroll.streaming.feeds import Feed
from tillroll.streaming.spells import PurchaseSpells

POSTING = ("2020-01-01", "Purchase", "Payment", "5", "0")
CODED = (CODED_LEDGER, (1, "7", *POSTING))
RAW = (RAW_LEDGER, (1, 7, *POSTING))

# Reader name -> (input schema, sample row, callable taking a session, input path and output path).
READERS = {
    "prepare": (*CODED, prepare_ledger),
    "min_movement": (
        *CODED,
        lambda *args: prepare_ledger(*args, rule=BalanceRule.MIN_MOVEMENT),
    ),
    "clean": (*RAW, clean_ledger),
    "validate": (
        *RAW,
        lambda spark, raw, out: validate_raw_ledger(spark, raw, out, f"{out}-bad"),
    ),
    "scan": (
        UNKEYED_LEDGER,
        (7, *POSTING),
        lambda spark, path, _: scan_ledger(spark, path),
    ),
    "stream": (
        *CODED,
        lambda spark, feed, out: PurchaseSpells(spark, out).catch_up(Feed(feed)),
    ),
}


def write_valid_and_invalid_files(
    input_dir, schema, row, corrupt_fn, bad_name="z z.parquet"
):
    write_rows(input_dir / "m.parquet", schema, [row])
    pq.write_table(corrupt_fn(create_arrow_table(schema, [row])), input_dir / bad_name)
    return str(input_dir)


@pytest.mark.parametrize(
    ("bad_name", "column"), [("a.parquet", "value"), ("z.parquet", "date")]
)
@pytest.mark.parametrize("name", READERS)
def test_missing_column_error_reports_file_and_column(
    spark, tmp_path, name, bad_name, column
):
    schema, row, reader = READERS[name]
    path = write_valid_and_invalid_files(
        tmp_path / "in", schema, row, lambda t: t.drop_columns(column), bad_name
    )
    existing_output = write_rows(tmp_path / "out/part-0.parquet", schema, [row])
    with pytest.raises(SchemaMismatchError, match=f"{bad_name}: '{column}' is missing"):
        reader(spark, path, f"{tmp_path}/out")
    assert pq.read_table(existing_output).num_rows == 1


def test_reports_type_mismatch_in_later_file(spark, tmp_path):
    path = write_valid_and_invalid_files(
        tmp_path, *CODED, lambda t: t.set_column(5, "value", pa.array([5.0]))
    )
    with pytest.raises(
        SchemaMismatchError, match=r"z.parquet: 'value' is double, not decimal"
    ):
        read_table(spark, path, CODED_LEDGER)


def test_accepts_nulls_and_sentinel_like_values(spark, tmp_path):
    write_rows(tmp_path / "a.parquet", UNKEYED_LEDGER, [(-(2**63) + 25, *POSTING)])
    write_rows(tmp_path / "b.parquet", UNKEYED_LEDGER, [(None,) * 6])
    assert read_table(spark, str(tmp_path), UNKEYED_LEDGER).count() == 2


def test_schema_check_reads_no_rows_from_valid_files(spark, tmp_path):
    path = write_valid_and_invalid_files(tmp_path, *CODED, lambda table: table)
    with record_scan_row_counts(spark, path) as row_counts:
        read_table(spark, path, CODED_LEDGER)
    assert row_counts == [0]


def test_running_stream_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = PurchaseSpells(spark, f"{tmp_path}/store")
    query = job.start(Feed(f"{tmp_path}/feed"), every="100 milliseconds")
    pq.write_table(
        create_arrow_table(CODED_LEDGER, [CODED[1]]).drop_columns("value"),
        tmp_path / "late",
    )
    (tmp_path / "late").rename(tmp_path / "feed/late.parquet")
    with pytest.raises(StreamingQueryException, match="no 'value' in .*late.parquet"):
        query.awaitTermination(60)
    assert job.read().isEmpty()
