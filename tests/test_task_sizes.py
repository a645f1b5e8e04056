"""Task count grows with table size while task size stays bounded. All postings are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.made_up import create_arrow_table, write_rows
from tillroll.operators.ordered import OrderedGroups
from tillroll.sources.schemas import CODED_LEDGER, NEW_ENTRIES
from tillroll.streaming.balances import VoucherBalances

TASK_ROWS = 200


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.tillroll.taskRows", str(TASK_ROWS))
    return session


@pytest.fixture
def members(spark):
    return 2 * TASK_ROWS * spark.sparkContext.defaultParallelism


def test_small_groups_are_partitioned_by_row_count(session, members):
    df = session.range(members).withColumn("seq", col("id"))
    groups = OrderedGroups.of(df, ["id"], ["seq"])
    partition_sizes = (
        groups.sorted_rows().groupBy(spark_partition_id()).count().collect()
    )
    assert max(row_count for _, row_count in partition_sizes) < 2 * TASK_ROWS


def test_balances_are_computed_in_bounded_tasks(session, members, tmp_path):
    voucher = ("2024-01-01", "Activation", "Loyalty Voucher", "5", "0")
    ledger_rows = [(n, str(n), *voucher) for n in range(members)]
    entries = [(n, "2024-01-02 10:00:00", str(n), *voucher) for n in range(members)]
    ledger_path = write_rows(tmp_path / "ledger.parquet", CODED_LEDGER, ledger_rows)
    job = VoucherBalances(session, f"{tmp_path}/store", ledger_path)
    job.fill()
    job.apply(session.createDataFrame(create_arrow_table(NEW_ENTRIES, entries)), 1)
    assert [row.balance for row in job.read().collect()] == [10] * members
    files = (tmp_path / "store/balances").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2 * TASK_ROWS
