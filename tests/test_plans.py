"""Tests for the physical plans that most affect performance at scale."""

import re

import pytest

from tests.scans import record_scan_row_counts
from tillroll.operators import ordered
from tillroll.operators.edits import filter_new_entries
from tillroll.operators.features import prepare_features
from tillroll.queries.catalog import QUERIES
from tillroll.sources.batches import UpsertTable
from tillroll.sources.tables import load


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_features_use_one_shuffle_one_sort_and_no_python_udfs(
    either_spark, awkward_dir, plan_of
):
    plan = plan_of(prepare_features(load(either_spark, awkward_dir, "coded_ledger")))
    assert get_plan_operators(plan).count("Exchange") == 1
    assert get_plan_operators(plan).count("Sort") == 1
    assert plan.count("coded_ledger.parquet") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["prepare_ledger", "voucher_balance", "missed_voucher_streaks"]
)
def test_split_timelines_scan_ledger_exactly_three_times(
    splitting_spark, awkward_dir, name
):
    with record_scan_row_counts(
        splitting_spark, "coded_ledger.parquet"
    ) as scan_row_counts:
        QUERIES[name](splitting_spark, awkward_dir).collect()
    assert len(scan_row_counts) == 3


def test_slice_windows_avoid_quadratic_frames(
    splitting_spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(ordered, "materialize", lambda df: df)
    plan = plan_of(prepare_features(load(splitting_spark, awkward_dir, "coded_ledger")))
    frame_starts = re.findall(r"Frame, ([^,]+), unboundedfollowing", plan)
    assert set(frame_starts) == {"unboundedpreceding$()"}


def test_large_entry_history_is_prefiltered_with_broadcast_semi_join(spark, plan_of):
    existing_df, incoming_df = (
        spark.range(num_rows).toDF("entry_id") for num_rows in (10**10, 10)
    )
    assert "BroadcastHashJoin LeftSemi" in plan_of(
        filter_new_entries(incoming_df, existing_df)
    )


def test_small_key_lookup_uses_broadcast_join_before_shuffle(spark, tmp_path, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    table = UpsertTable(session, str(tmp_path), {"id": "bigint"}, ["id"])
    table.replace_all(0, session.range(10_000))
    table.upsert(1, session.range(2, 5_000), deleted=session.range(1))
    matched_df = table.read_matching(session.range(4))
    operators = get_plan_operators(plan_of(matched_df))
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert sorted(row.id for row in matched_df.collect()) == [1, 2, 3]


def test_selection_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["select_transactions"](spark, sample_dir))
    assert "EqualNullSafe(trx_type,Purchase)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,member:string,date:date,trx_type:string>" in plan
    )


@pytest.mark.parametrize(
    "name", ["balance_history", "member_summary", "missed_voucher_streaks"]
)
def test_member_reports_reuse_timeline_shuffle(spark, sample_dir, plan_of, name):
    assert (
        get_plan_operators(plan_of(QUERIES[name](spark, sample_dir))).count("Exchange")
        == 1
    )


def test_usage_rollup_shuffles_by_member_once(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["voucher_usage_rollup"](spark, sample_dir))
    assert plan.count("hashpartitioning(member") == 1


def test_member_extraction_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        QUERIES["extract_test_members"](spark, sample_dir)
    )
