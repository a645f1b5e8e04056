"""Resumable pipeline that runs the cleaning job followed by the feature job."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tillroll.functions.discounts import DEFAULT_THRESHOLD
from tillroll.operators.features import BalanceRule
from tillroll.plans.cleaning import clean_ledger
from tillroll.plans.jobs import JobResult, finish_job
from tillroll.plans.preparing import prepare_ledger
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import PREPARED_LEDGER
from tillroll.sources.tables import read_table


def raw_to_prepared(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    rule: BalanceRule = BalanceRule.RUNNING_MIN,
    map_path: str | None = None,
) -> JobResult:
    """Write `clean` and then `prepared` under `output_dir`, skipping completed stages.

    Each stage writes a manifest once its output is written and validated. A stage is skipped only
    if its input, settings and output still match the manifest. To keep the member map, set
    `map_path` to a location outside any shared directory.
    """
    clean_path = f"{output_dir}/clean"
    prepared_path = f"{output_dir}/prepared"
    manifest_folder = Folder(spark, output_dir)
    clean_report = _run_stage(
        spark, manifest_folder, clean_ledger, raw_path, clean_path, map_path=map_path
    )
    prepare_report = _run_stage(
        spark,
        manifest_folder,
        prepare_ledger,
        clean_path,
        prepared_path,
        threshold=threshold,
        rule=rule,
    )
    prepared_df = read_table(spark, prepared_path, PREPARED_LEDGER)
    return finish_job(
        "raw_to_prepared", prepared_df, cleaning=clean_report, preparing=prepare_report
    )


def _run_stage(
    spark: SparkSession,
    manifest_folder: Folder,
    job: Callable[..., JobResult],
    input_path: str,
    output_path: str,
    **settings: Any,
) -> dict[str, Any]:
    manifest_name = f"_{job.__name__}.json"
    output_folder = Folder(spark, output_path)
    input_fingerprint = {
        "path": input_path,
        "files": Folder(spark, input_path).signature(),
        **settings,
    }

    manifest = manifest_folder.read_note(manifest_name)
    if (
        manifest
        and manifest["made_from"] == input_fingerprint
        and manifest["output"] == output_folder.signature()
    ):
        return {**manifest["counts"], "reused": True}

    report = job(spark, input_path, output_path, **settings).report
    counts = {"rows_in": report["rows_in"], "rows_out": report["rows_out"]}
    manifest = {
        "made_from": input_fingerprint,
        "output": output_folder.signature(),
        "counts": counts,
    }
    manifest_folder.write_note(manifest_name, manifest)
    return {**counts, "reused": False}
