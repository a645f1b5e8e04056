"""Tests for batch job outputs, reports and recovery from interrupted writes."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, run_sql
from tests.made_up import make_edge_case_tables, parse_postings, write_rows
from tests.stops import stopped_while_writing
from tillroll.errors import DataQualityError, SchemaMismatchError
from tillroll.plans import amending, cleaning
from tillroll.plans.end_to_end import raw_to_prepared
from tillroll.plans.importing import import_ledger
from tillroll.plans.monthly import merge_entries_by_month
from tillroll.plans.preparing import prepare_ledger
from tillroll.plans.refreshing import PreparedStore, refresh_prepared_ledger
from tillroll.queries.catalog import QUERIES, get_query_sql
from tillroll.queries.sql_parts import prepared
from tillroll.queries.upkeep import CORRECTED_LEDGER
from tillroll.sources.member_maps import read_member_map
from tillroll.sources.schemas import (
    CODED_LEDGER,
    CORRECTIONS,
    NEW_ENTRIES,
    RAW_LEDGER,
    TABLES,
)
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import table_path

# Synthetic card numbers and postings.
RAW_ROWS = [
    (1, 50, "2024-01-02", "Return", "Payment", "-3", "0"),
    (2, 60, "2024-01-03", "Purchase", "Loyalty", "9", None),
    (3, 70, None, "Activation", "Financial Voucher", "5", "0"),
    (4, 60, "2024-01-09", "Purchase", "Payment", "8", "2"),
]


@pytest.fixture
def raw_path(tmp_path):
    return write_rows(tmp_path / "raw.parquet", RAW_LEDGER, RAW_ROWS)


@pytest.fixture
def awkward(awkward_dir):
    return {name: table_path(awkward_dir, name) for name in TABLES}


def get_data_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("part-*.parquet")
    }


def test_cleaning_reports_input_and_output_metrics(spark, raw_path, tmp_path):
    output_paths = [f"{tmp_path}/{name}" for name in ("clean", "map", "labels")]
    report = cleaning.clean_ledger(spark, raw_path, *output_paths).report
    assert (report["rows_in"], report["rows_out"], report["members"]) == (4, 3, 3)
    assert (report["first_date"], report["last_date"]) == (
        date(2024, 1, 2),
        date(2024, 1, 9),
    )
    assert {name for name, count in report["nulls"].items() if count} == {
        "date",
        "discount",
    }
    labels = [
        tuple(row.values()) for row in pq.read_table(report["labels_path"]).to_pylist()
    ]
    assert len(labels) == 10
    assert ("raw", "device", "Loyalty", 1) in labels
    assert sorted(label[1:] for label in labels if label[0] == "clean") == [
        ("device", "Loyalty Voucher", 1),
        ("device", "Payment", 2),
        ("trx_type", "Activation", 1),
        ("trx_type", "Purchase", 2),
    ]
    assert sorted(pq.read_table(tmp_path / "map")["member"].to_pylist()) == [60, 70]


@pytest.mark.parametrize(
    "name", ["clean_ledger", "write_clean_ledger", "anonymize_members"]
)
def test_cleaning_leaves_no_card_numbers_in_scratch_dir(spark, awkward_dir, name):
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    mtimes_before = get_data_file_mtimes(scratch_dir)
    QUERIES[name](spark, awkward_dir)
    new_files = get_data_file_mtimes(scratch_dir).keys() - mtimes_before.keys()
    assert new_files and not any(
        "member: int64" in str(pq.read_schema(file)) for file in new_files
    )


def test_failed_quality_check_preserves_existing_ledger_and_map(
    spark, raw_path, tmp_path, monkeypatch
):
    output_paths = f"{tmp_path}/clean", f"{tmp_path}/map"
    cleaning.clean_ledger(spark, raw_path, *output_paths)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert {file.parent.name for file in mtimes_before} == {"clean", "map", "_labels"}

    original_anonymize = cleaning.anonymize_members
    monkeypatch.setattr(
        cleaning,
        "anonymize_members",
        lambda *args: original_anonymize(*args).where("seq <> 4"),
    )
    with pytest.raises(DataQualityError, match="member_values_unchanged"):
        cleaning.clean_ledger(spark, raw_path, *output_paths)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_clean_ledger_is_verified_against_source(spark, raw_path, tmp_path):
    clean_path, map_path, violations_path = (
        f"{tmp_path}/{name}" for name in ("clean", "map", "faults")
    )
    cleaning.clean_ledger(spark, raw_path, clean_path, map_path)
    assert cleaning.verify_clean_ledger(
        spark, raw_path, clean_path, map_path, violations_path
    ).rows.isEmpty()
    truncated_path = write_rows(tmp_path / "shorter.parquet", RAW_LEDGER, RAW_ROWS[:-1])
    report = cleaning.verify_clean_ledger(
        spark, truncated_path, clean_path, map_path, violations_path
    ).report
    assert report == {"faults": {"extra_row": 1}}


def test_job_rejects_output_path_overlapping_input(spark, raw_path, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        cleaning.clean_ledger(spark, raw_path, str(tmp_path))
    assert Path(raw_path).exists()


def test_job_rejects_output_dir_with_unrelated_files(spark, raw_path, tmp_path):
    unrelated_path = write_rows(tmp_path / "archive/2023.parquet", RAW_LEDGER, RAW_ROWS)
    with pytest.raises(ValueError, match="will not be replaced"):
        cleaning.clean_ledger(spark, raw_path, f"{tmp_path}/archive")
    assert Path(unrelated_path).exists()


def test_validation_writes_valid_and_quarantined_rows(spark, raw_path, tmp_path):
    result = cleaning.validate_raw_ledger(
        spark, raw_path, f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    assert result.report == {"rows_in": 4, "passed": 2, "quarantined": 2}
    assert pq.read_table(tmp_path / "ok")["seq"].to_pylist() == [1, 4]
    assert (
        pq.read_table(tmp_path / "bad")["problems"].to_pylist()
        == [["missing_value"]] * 2
    )


def test_feature_job_overwrites_output_with_sorted_timelines(
    either_spark, awkward, tmp_path
):
    stale_path = write_rows(tmp_path / "part-stale.parquet", CODED_LEDGER, [])
    report = prepare_ledger(either_spark, awkward["coded_ledger"], str(tmp_path)).report
    assert not Path(stale_path).exists()

    timelines = {}
    for file in sorted(get_data_file_mtimes(tmp_path)):
        for row in pq.read_table(file).to_pylist():
            sort_key = (row["date"], row["trx_type"], row["seq"])
            timelines.setdefault(row["member"], []).append(sort_key)
    assert all(timeline == sorted(timeline) for timeline in timelines.values())

    input_rows = pq.read_table(awkward["coded_ledger"]).to_pylist()
    assert report == {
        "rows_in": len(input_rows),
        "members": len({row["member"] for row in input_rows}),
        "ignored_for_nulls": sum(
            None in (r["date"], r["trx_type"], r["value"]) for r in input_rows
        ),
        "rows_out": sum(map(len, timelines.values())),
    }


def test_pandas_export_can_be_imported_and_prepared(spark, tmp_path):
    export_pdf = pd.DataFrame(
        {
            "member": pd.Categorical(["01", "01"]),
            "date": pd.to_datetime(["2020-01-05 23:59:59", "1969-12-31 12:00:00"]),
            "trx_type": "Purchase",
            "device": "Payment",
            "value": [0.1 + 0.2, 19.99],
            "discount": [0, None],
        }
    )
    export_pdf.to_parquet(tmp_path / "export.parquet")
    import_ledger(spark, f"{tmp_path}/export.parquet", f"{tmp_path}/ledger")
    prepared_df = prepare_ledger(
        spark, f"{tmp_path}/ledger", f"{tmp_path}/prepared"
    ).rows
    assert sorted(map(tuple, prepared_df.select("seq", "date", "value").collect())) == [
        (0, date(2020, 1, 5), Decimal("0.30")),
        (1, date(1969, 12, 31), Decimal("19.99")),
    ]

    export_pdf.drop(columns="device").to_parquet(tmp_path / "short.parquet")
    with pytest.raises(SchemaMismatchError, match="'device' is missing"):
        import_ledger(spark, f"{tmp_path}/short.parquet", f"{tmp_path}/other")


def test_restart_reruns_only_incomplete_or_stale_stages(spark, raw_path, tmp_path):
    def run_pipeline(**kwargs):
        result = raw_to_prepared(spark, raw_path, f"{tmp_path}/run", **kwargs)
        reused = [stage["reused"] for stage in result.report.values()]
        return reused, {row.seq: row.p_discount for row in result.rows.collect()}

    with stopped_while_writing("run/clean"):
        run_pipeline()
    with stopped_while_writing("run/prepared"):
        run_pipeline()
    assert run_pipeline() == ([True, False], {2: False, 4: True})
    assert run_pipeline() == ([True, True], {2: False, 4: True})
    assert run_pipeline(threshold=0.5) == ([True, False], {2: False, 4: False})
    write_rows(raw_path, RAW_LEDGER, RAW_ROWS[:2])
    assert run_pipeline(threshold=0.5) == ([False, False], {2: False})


def test_restart_detects_input_file_rewritten_with_same_size(spark, tmp_path):
    def run_with_value(value):
        row = (*RAW_ROWS[1][:5], value, "0")
        input_path = write_rows(tmp_path / "raw/day.parquet", RAW_LEDGER, [row])
        prepared_df = raw_to_prepared(spark, f"{tmp_path}/raw", f"{tmp_path}/run").rows
        return Path(input_path).stat().st_size, prepared_df.first().value

    size, _ = run_with_value("8")
    assert run_with_value("9") == (size, 9)


def test_member_map_versions_are_committed_atomically(spark, raw_path, tmp_path):
    map_dir = f"{tmp_path}/map"
    assert cleaning.extend_member_codes(spark, raw_path, map_dir).report["added"] == 2
    assert cleaning.extend_member_codes(spark, raw_path, map_dir).report["added"] == 0

    new_raw_path = write_rows(
        tmp_path / "later.parquet", RAW_LEDGER, [(0, 80, *RAW_ROWS[1][2:])]
    )
    with stopped_while_writing("snapshot-00000002"):
        cleaning.extend_member_codes(spark, new_raw_path, map_dir)
    assert read_member_map(spark, map_dir).count() == 2
    rows = cleaning.extend_member_codes(spark, new_raw_path, map_dir).rows.collect()
    assert sorted(map(tuple, rows)) == [
        (60, 1, "1", False),
        (70, 2, "2", False),
        (80, 3, "3", True),
    ]


def test_invalid_corrections_are_reported_and_do_not_override_valid_ones(
    spark, tmp_path
):
    ledger_path = write_rows(
        tmp_path / "l.parquet", CODED_LEDGER, parse_postings("a 2020-01-01 Purchase 1")
    )
    corrections = [
        (0, "value", "2"),
        (0, "value", "3,5"),
        (0, "Value", "4"),
        (0, "date", None),
        (9, "value", "5"),
    ]
    corrections_path = write_rows(
        tmp_path / "c.parquet",
        CORRECTIONS,
        [(n, *fields, None) for n, fields in enumerate(corrections)],
    )
    result = amending.patch_ledger(
        spark, ledger_path, corrections_path, f"{tmp_path}/out"
    )
    assert [(row.value, row.patched_fields) for row in result.rows.collect()] == [
        (2, 1)
    ]
    error_codes = ("malformed_value", "unknown_field", "missing_value", "unknown_row")
    assert result.report["invalid"] == dict.fromkeys(error_codes, 1)


def test_refresh_recovers_from_interruptions_and_is_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    def run_refresh():
        input_paths = awkward["coded_ledger"], awkward["new_entries"]
        return refresh_prepared_ledger(spark, *input_paths, str(tmp_path))

    for failure_path in (
        "prepared/snapshot-00000000",
        "prepared/batch-00000001",
        "ledger/batch-00000002",
    ):
        with stopped_while_writing(failure_path):
            run_refresh()
    run_refresh()
    mtimes_before = get_data_file_mtimes(tmp_path)
    rerun_result = run_refresh()
    assert set(rerun_result.report["added"].values()) == {0}
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_same_table(
        rerun_result.rows,
        run_sql(awkward_dir, get_query_sql("refresh_prepared_ledger")),
    )


def test_refresh_writes_only_affected_members(spark, tmp_path):
    rows = parse_postings(
        "a 2020-01-01 Purchase 1\nb 2020-01-01 Purchase 1\nb 2020-01-05 Redemption -5"
    )
    late_entry = (
        1,
        "2020-02-01 10:00:00",
        "b",
        "2020-01-05",
        "Purchase",
        "Payment",
        "9",
        "0",
    )
    ledger_path = write_rows(tmp_path / "l.parquet", CODED_LEDGER, rows)
    entries_path = write_rows(tmp_path / "e.parquet", NEW_ENTRIES, [late_entry])
    refresh_prepared_ledger(spark, ledger_path, entries_path, f"{tmp_path}/store")
    written_rows = pq.read_table(tmp_path / "store/prepared/batch-00000001").to_pylist()
    credit_by_seq = {
        row["seq"]: (row["voucher_cumsum"], row["voucher_red"]) for row in written_rows
    }
    assert credit_by_seq == {1: (5, 0), 3: (5, -5)}


def test_existing_store_rejects_different_threshold(spark, tmp_path):
    PreparedStore(spark, str(tmp_path), threshold=0.1)
    with pytest.raises(ValueError, match="was built with"):
        PreparedStore(spark, str(tmp_path), threshold=0.2)


def test_restatement_converges_to_corrected_features(
    spark, awkward, awkward_dir, tmp_path
):
    store_dir = f"{tmp_path}/store"
    older_corrections = sorted(
        make_edge_case_tables()["corrections"], key=lambda row: row[0]
    )[:150]

    def run_restatement(corrections_path):
        return amending.restate_corrected_features(
            spark, awkward["coded_ledger"], corrections_path, store_dir
        ).rows

    older_corrections_path = write_rows(
        tmp_path / "older.parquet", CORRECTIONS, older_corrections
    )
    with stopped_while_writing("prepared/batch-00000001"):
        run_restatement(older_corrections_path)
    changes_df = run_restatement(awkward["corrections"])

    table = amending.get_restated_table(spark, store_dir)
    expected = run_sql(awkward_dir, f"SELECT * FROM {prepared(CORRECTED_LEDGER)}")
    assert_same_table(table.read(), expected)
    amending.merge_changes(table, table.last_batch() + 1, changes_df)
    assert_same_table(table.read(), expected)
    assert run_restatement(awkward["corrections"]).isEmpty()


def test_merge_preserves_existing_files_and_deduplicates_entries(spark, tmp_path):
    rows = parse_postings("a 2020-01-01 Purchase 1\na 2020-02-01 Purchase 2")
    ledger_path = write_rows(tmp_path / "l.parquet", CODED_LEDGER, rows)
    entries = [
        (entry_id, "2020-03-01 10:00:00", "b", day, "Purchase", "Payment", "4", "0")
        for entry_id, day in [(1, "2020-02-09"), (2, "2020-02-09"), (3, None)]
    ]

    def run_merge(batch):
        entries_path = write_rows(
            tmp_path / f"e{len(batch)}.parquet", NEW_ENTRIES, batch
        )
        totals_df = merge_entries_by_month(
            spark, ledger_path, entries_path, f"{tmp_path}/store"
        ).rows
        return sorted(map(tuple, totals_df.collect()))

    run_merge(entries[:1])
    mtimes_before = get_data_file_mtimes(tmp_path / "store")
    expected = [
        ("2020-01", 1, 0, 1, 1),
        ("2020-02", 3, 2, 2, 10),
        ("unknown", 1, 1, 1, 4),
    ]
    assert run_merge(entries) == expected
    assert run_merge(entries + entries) == expected
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path / "store").items()
    assert len(get_data_file_mtimes(tmp_path / "store/month=2020-01")) == 1
