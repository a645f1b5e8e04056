"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.made_up import parse_postings, write_rows
from tillroll.cli import JOBS, STREAMS, main
from tillroll.plans.reporting import REPORTS
from tillroll.sources.schemas import CODED_LEDGER
from tillroll.streaming.spells import PurchaseSpells

COMMANDS = [*JOBS, *STREAMS, "query", "report", *(f"report {name}" for name in REPORTS)]

ROWS = parse_postings("""
    a 2020-01-01 Activation 10
    a 2020-01-02 Purchase 95 5
    a 2020-01-02 Redemption -10
    a 2020-01-09 Purchase 1
    """)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), "--help"])
    assert exc_info.value.code == 0
    assert f"tillroll {command}" in capsys.readouterr().out


def test_job_applies_options_and_logs_report(spark, tmp_path, caplog):
    ledger_path = write_rows(tmp_path / "ledger.parquet", CODED_LEDGER, ROWS)
    main(
        [
            "prepare",
            ledger_path,
            f"{tmp_path}/out",
            "--threshold",
            "0.05",
            "--rule",
            "min_movement",
        ]
    )
    purchase = pq.read_table(tmp_path / "out").to_pylist()[1]
    assert (purchase["voucher_cumsum"], purchase["p_discount"]) == (20, True)
    assert '"rows_in": 4' in caplog.text


def test_rejects_threshold_given_as_percentage(spark, tmp_path):
    ledger_path = write_rows(tmp_path / "ledger.parquet", CODED_LEDGER, ROWS)
    with pytest.raises(SystemExit, match="a fraction from 0 to 1, not 10"):
        main(["prepare", ledger_path, f"{tmp_path}/out", "--threshold", "10"])
    assert not (tmp_path / "out").exists()


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    write_rows(tmp_path / "feed/0.parquet", CODED_LEDGER, ROWS)
    main(
        [
            "stream-spells",
            f"{tmp_path}/store",
            "--gap-days",
            "3",
            "--feed",
            f"{tmp_path}/feed",
        ]
    )
    assert PurchaseSpells(spark, f"{tmp_path}/store").read().count() == 2


def test_reports_read_job_output_and_apply_options(spark, tmp_path):
    ledger_path = write_rows(tmp_path / "ledger.parquet", CODED_LEDGER, ROWS)
    output_path = f"{tmp_path}/out"
    main(["prepare", ledger_path, f"{tmp_path}/prepared"])
    main(["report", "member_summary", f"{tmp_path}/prepared", output_path])
    assert pq.read_table(output_path)["redeemed_purchases"].to_pylist() == [1]

    main(["report", "trailing_spend", ledger_path, output_path, "--spans", "6", "7"])
    last_row = pq.read_table(output_path).sort_by("seq").to_pylist()[-1]
    assert (last_row["spend_6"], last_row["spend_7"]) == (0, 95)

    with pytest.raises(SystemExit, match="'voucher_act' is missing"):
        main(["report", "member_summary", ledger_path, output_path])


def test_query_writes_result(spark, sample_dir, tmp_path):
    main(["query", "preview_rows", sample_dir, "--output", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out").num_rows == 5
