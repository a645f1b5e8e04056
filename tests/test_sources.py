"""Tests for schema validation, row positions, scratch storage, and append and upsert tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from tests.made_up import parse_postings, write_rows
from tests.stops import stopped_while_writing
from tillroll.concurrency import run_concurrently
from tillroll.errors import SchemaMismatchError
from tillroll.sources.batches import AppendTable, UpsertTable
from tillroll.sources.exports import scan_ledger
from tillroll.sources.schemas import CODED_LEDGER, RAW_LEDGER, UNKEYED_LEDGER
from tillroll.sources.scratch import (
    discarding_intermediates,
    materialize,
    materialize_result,
    scratch_path,
)
from tillroll.sources.tables import read_table, write_table

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(pa.table(dict(zip(KEY_VALUE_SCHEMA, zip(*rows)))))


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    path = write_rows(
        tmp_path / "t.parquet", CODED_LEDGER, parse_postings("a 2020-01-01 Purchase 1")
    )
    with pytest.raises(
        SchemaMismatchError, match="'member' is string, not bigint; 'till' is missing"
    ):
        read_table(spark, path, {**RAW_LEDGER, "till": "int"})


def test_positions_are_ordered_by_file_name_and_row_index(either_spark, tmp_path):
    members_by_file = {
        "a b": [0, 1],
        "a!": [],
        "a#": [2, 3, 4],
        "a+": [5],
        "b10": [6],
        "b9": [7, 8],
    }
    for name, members in reversed(members_by_file.items()):
        rows = [
            (m, "2024-03-31 23:59:59", "Purchase", None, "1", None) for m in members
        ]
        write_rows(tmp_path / f"{name}.parquet", UNKEYED_LEDGER, rows)
    scanned_rows = scan_ledger(either_spark, str(tmp_path)).collect()
    assert sorted((row.position, row.member) for row in scanned_rows) == [
        (n, n) for n in range(9)
    ]
    assert {row.date for row in scanned_rows} == {date(2024, 3, 31)}


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_checkpoint_dir_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch_path(session, "rows").startswith("hdfs:///shared/")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_cluster_session({}), "rows")


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert content(table) == []
    table.append(0, create_key_value_df(spark, ("a", 1)))
    table.append(0, create_key_value_df(spark, ("a", 2)))
    table.append(1, create_key_value_df(spark, ("a", 1)))
    assert content(table) == [("a", 1), ("a", 1)]


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    write_rows(
        tmp_path / "batch-00000000" / "part-0.parquet",
        KEY_VALUE_SCHEMA,
        [("left over", 0)],
    )
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert content(table) == []
    table.append(0, create_key_value_df(spark, ("a", 1)))
    assert content(table) == [("a", 1)]


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, snapshot_every):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=snapshot_every
    )
    table.replace_all(
        0, create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    table.upsert(
        1,
        create_key_value_df(spark, ("a", 5), ("d", 6)),
        deleted=create_key_value_df(spark, ("b", 3)),
    )
    assert content(table) == [("a", 5), ("c", 4), ("d", 6)]
    table.upsert(
        2,
        create_key_value_df(spark, ("b", 7)),
        deleted=create_key_value_df(spark, ("d", 6)),
    )
    table.upsert(1, create_key_value_df(spark, ("a", 0)))
    table.upsert(3, create_key_value_df(spark, ("a", 8), ("a", 9)))
    assert content(table) == [("a", 8), ("a", 9), ("b", 7), ("c", 4)]
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(scanned_dirs) == min(snapshot_every, 4)


def test_uncommitted_snapshot_is_ignored(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=1
    )
    table.replace_all(0, create_key_value_df(spark, ("a", 1), ("b", 2)))
    with stopped_while_writing("snapshot-00000001"):
        table.upsert(1, create_key_value_df(spark, ("a", 3)))
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot-00000000", "batch-00000001"}
    assert table.last_batch() == 1 and content(table) == [("a", 3), ("b", 2)]


def test_batches_larger_than_snapshot_trigger_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], slack_bytes=0)
    table.replace_all(0, create_key_value_df(spark, ("a", 1)))
    table.upsert(1, create_key_value_df(spark, *((str(n), n) for n in range(100))))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot-00000001"
    }
    assert table.read().count() == 101


def test_only_intermediates_created_inside_context_are_deleted(spark, tmp_path):
    def get_table_dir(table_df):
        return Path(urlparse(table_df.inputFiles()[0]).path).parent

    df = create_key_value_df(spark, ("a", 1))
    preexisting_dir = get_table_dir(materialize(df))
    with discarding_intermediates():
        (intermediate_dir,) = run_concurrently(
            spark, lambda: get_table_dir(materialize(df))
        )
        output_dir = get_table_dir(write_table(df, f"{tmp_path}/output"))
    assert (
        preexisting_dir.exists()
        and output_dir.exists()
        and not intermediate_dir.exists()
    )


def test_materialize_result_keeps_result_and_deletes_intermediates(spark):
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    paths_before = set(scratch_dir.glob("*"))
    result_df = materialize_result(
        spark, lambda: materialize(spark.range(5)).where("id > 2")
    )
    assert len(set(scratch_dir.glob("*")) - paths_before) == 1
    assert sorted(row.id for row in result_df.collect()) == [3, 4]
