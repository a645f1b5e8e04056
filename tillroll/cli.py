"""Run a loyalty ledger job, stream, report or query. Arguments mirror the function it calls."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from enum import Enum
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tillroll.errors import DataQualityError
from tillroll.plans.amending import (
    patch_ledger,
    prepare_amended_ledger,
    restate_corrected_features,
)
from tillroll.plans.cleaning import (
    clean_ledger,
    extend_member_codes,
    merge_swapped_cards,
    net_of_returns,
    release_held_back,
    validate_raw_ledger,
    verify_clean_ledger,
)
from tillroll.plans.end_to_end import raw_to_prepared
from tillroll.plans.importing import import_ledger
from tillroll.plans.jobs import log
from tillroll.plans.monthly import merge_entries_by_month
from tillroll.plans.preparing import prepare_ledger
from tillroll.plans.privacy import erase_inactive_accounts, publish_shareable_ledger
from tillroll.plans.refreshing import refresh_prepared_ledger
from tillroll.plans.reporting import REPORTS, write_report
from tillroll.queries.catalog import QUERIES
from tillroll.session import get_session
from tillroll.sources.scratch import discarding_intermediates
from tillroll.streaming.alerts import OrphanAlerts
from tillroll.streaming.balances import VoucherBalances
from tillroll.streaming.cleaning import StreamCleaning
from tillroll.streaming.corrections import LedgerCorrections
from tillroll.streaming.feeds import Feed, StreamJob
from tillroll.streaming.ingest import EntryIngest
from tillroll.streaming.spells import PurchaseSpells
from tillroll.streaming.totals import DailyTotals

JOBS = {
    "import": import_ledger,
    "validate": validate_raw_ledger,
    "merge-cards": merge_swapped_cards,
    "net-returns": net_of_returns,
    "clean": clean_ledger,
    "verify": verify_clean_ledger,
    "prepare": prepare_ledger,
    "raw-to-prepared": raw_to_prepared,
    "extend-codes": extend_member_codes,
    "release": release_held_back,
    "patch": patch_ledger,
    "prepare-amended": prepare_amended_ledger,
    "refresh": refresh_prepared_ledger,
    "restate": restate_corrected_features,
    "merge-by-month": merge_entries_by_month,
    "publish": publish_shareable_ledger,
    "erase": erase_inactive_accounts,
}

STREAMS = {
    "stream-ingest": EntryIngest,
    "stream-clean": StreamCleaning,
    "stream-totals": DailyTotals,
    "stream-balances": VoucherBalances,
    "stream-alerts": OrphanAlerts,
    "stream-spells": PurchaseSpells,
    "stream-corrections": LedgerCorrections,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command on the Spark session."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    handler = args.pop("run")
    start_time = time.monotonic()
    try:
        handler(get_session(), **args)
    except (ValueError, DataQualityError) as exc:
        raise SystemExit(f"tillroll: {exc}") from exc
    log.info("finished in %.1f s", time.monotonic() - start_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    for name, job in JOBS.items():
        _add_command(subparsers, name, job, job)
    for name, job_class in STREAMS.items():
        command = _add_command(
            subparsers, name, job_class, partial(_run_stream, job_class)
        )
        command.add_argument(
            "--feed", required=True, help="the folder into which files arrive"
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--every", help="keep polling at an interval such as '1 minute'"
        )

    report_parser = subparsers.add_parser("report", help=write_report.__doc__)
    report_subparsers = report_parser.add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, report in REPORTS.items():
        command = _add_command(report_subparsers, name, report.build, write_report)
        command.add_argument("ledger_path", help=f"a {report.reads} ledger")
        command.add_argument("report_path")

    command = _add_command(subparsers, "query", _run_query, _run_query)
    command.epilog = f"queries: {', '.join(QUERIES)}"
    return parser


def _add_command(
    subparsers: argparse.Action, name: str, target: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand built from the docstring of `target` and all but its first parameter."""
    description = inspect.getdoc(target)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(run=handler)
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        _add_argument(command, parameter)
    return command


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        choices = list(QUERIES) if parameter.name == "query" else None
        command.add_argument(parameter.name, choices=choices, metavar=parameter.name)
        return
    is_list = isinstance(default, tuple)
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=str if default is None else type(default[0] if is_list else default),
        nargs="+" if is_list else None,
        choices=list(type(default)) if isinstance(default, Enum) else None,
        default=default,
        help=None if default is None else f"default: {default}",
    )


def _run_stream(
    job_class: type[StreamJob],
    spark: SparkSession,
    feed: str,
    files_per_batch: int | None,
    every: str | None,
    **settings: Any,
) -> None:
    job_class(spark, **settings).start(
        Feed(feed, files_per_batch), every
    ).awaitTermination()


@discarding_intermediates()
def _run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> None:
    """Run a query on a data directory and write the result to a new directory or preview it."""
    result_df = QUERIES[query](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()
