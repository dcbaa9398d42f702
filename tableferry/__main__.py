"""Command line: ``python -m tableferry job.toml --audit ops.audit --set year=2024``."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
import tomllib
from collections.abc import Sequence
from contextlib import suppress
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tableferry.errors import TargetExistsError
from tableferry.functions.schemas import declare
from tableferry.plans.description import job_from_description
from tableferry.plans.job import AUDIT_COLUMNS, OK, JobFailed, run_job
from tableferry.session import build_session
from tableferry.sources import CatalogTable, FileTable, Target


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Parse ``name=value``. The value is parsed as TOML if valid, otherwise kept as a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _read_env_parameter(name: str) -> tuple[str, str]:
    if name not in os.environ:
        raise argparse.ArgumentTypeError(f"the environment has no variable {name}")
    return name, os.environ[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tableferry", description="Run a job of table-moving steps."
    )
    parser.add_argument("job", type=Path, help="the job, as a .toml or .json file")
    parser.add_argument(
        "--audit",
        required=True,
        help="catalog table, or folder, that gets a record for each step",
    )
    repeatable_kwargs = {"action": "append", "dest": "parameters", "default": []}
    parser.add_argument(
        "--set",
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="override a parameter",
        **repeatable_kwargs,
    )
    parser.add_argument(
        "--env",
        type=_read_env_parameter,
        metavar="NAME",
        help="take a parameter, such as a password, from the environment",
        **repeatable_kwargs,
    )
    return parser


def _open_audit_table(spark: SparkSession, name_or_path: str) -> Target:
    table = (
        FileTable(spark, name_or_path)
        if "/" in name_or_path
        else CatalogTable(spark, name_or_path)
    )
    with suppress(TargetExistsError):
        table.create(declare(AUDIT_COLUMNS))
    return table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job file, print each step's status, and return 0 if all steps succeeded."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    parse = json.loads if args.job.suffix == ".json" else tomllib.loads
    try:
        job_config = parse(args.job.read_text(encoding="utf-8"))
        spark = build_session(args.job.stem)
        job = job_from_description(spark, job_config)
    except (OSError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    try:
        run = run_job(job, _open_audit_table(spark, args.audit), dict(args.parameters))
    except JobFailed as failure:
        run = failure.run
    for record in run.records:
        row_count_suffix = (
            "" if record.num_rows is None else f", {record.num_rows} rows"
        )
        print(
            f"{record.step_name}: {record.status} in {record.elapsed_seconds:.1f} s{row_count_suffix}"
        )
    print(f"{job.name} (run {run.run_id}): {run.status}")
    return 0 if run.status == OK else 1


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    sys.exit(main())
