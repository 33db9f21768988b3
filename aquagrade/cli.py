"""Command-line interface: `python -m aquagrade JOB --source SOURCE --target FOLDER`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from aquagrade.jobs import (
    alternatives,
    diagnostics,
    grading,
    learning,
    reports,
    review,
    screening,
    stages,
    updates,
)
from aquagrade.rules import GradingRules
from aquagrade.session import build_session
from aquagrade.sources.databases import JdbcSource
from aquagrade.sources.readers import (
    CatalogSource,
    CsvSource,
    FileSource,
    RenamedSource,
    Source,
)
from aquagrade.sources.target import Target
from aquagrade.streaming import activities, grades
from aquagrade.streaming.runner import Pacing

_MODULES = (
    grading,
    stages,
    reports,
    diagnostics,
    alternatives,
    review,
    updates,
    screening,
    learning,
    grades,
    activities,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Jobs that write their own outputs but return a separate report, which the CLI must write.
_REPORT_JOBS = (
    grading.export_check_tables,
    grading.row_reconciliation,
    diagnostics.input_integrity_report,
    updates.regrade_after_changes,
    screening.screen_and_grade,
)


_LIST_SUPERSEDED = "superseded_versions"

_SOURCE_HELP = (
    "a folder of input tables, catalog:NAMESPACE, or the jdbc: address of a database"
)
_SETTINGS_HELP = (
    "JSON with the source's own table and column `names`; for a folder its `format` (parquet, orc "
    "or csv) and `null_text`; for a database its `properties`, and `rows_per_slice` or `slices`"
)


def _read_json(path: str) -> dict:
    try:
        return dict(json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _read_rules(path: str) -> GradingRules:
    config = _read_json(path)
    try:
        return GradingRules(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in config.items()}
        )
    except (TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def open_source(
    address: str, names: Mapping[str, str] | None = None, **settings: Any
) -> Source:
    """Build a source from the --source and --source-settings options."""
    if address.startswith("catalog:"):
        source = CatalogSource(address.removeprefix("catalog:"), **settings)
    elif address.startswith("jdbc:"):
        source = JdbcSource(address, **settings)
    elif settings.get("format") == "csv":
        source = CsvSource(
            address, **{k: v for k, v in settings.items() if k != "format"}
        )
    else:
        source = FileSource(address, **settings) if settings else address
    return RenamedSource(source, names) if names else source


# argparse settings for a job's keyword-only parameters, keyed by type annotation.
_OPTION_STYLES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    GradingRules: {
        "type": _read_rules,
        "metavar": "FILE",
        "help": "JSON with the rules to change",
    },
    Pacing: {
        "type": lambda interval: Pacing(interval=interval),
        "metavar": "INTERVAL",
        "help": "keep running, and look for new files this often, such as '5 minutes'",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aquagrade", description="Grade water-monitoring results."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        job_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
        job_parser.add_argument(
            "--source-settings",
            type=_read_json,
            default={},
            metavar="FILE",
            help=_SETTINGS_HELP,
        )
        job_parser.add_argument(
            "--target", required=True, help="the folder for the outputs"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = f"--{param.name.replace('_', '-')}"
                arg_kwargs = _OPTION_STYLES.get(param.annotation, {})
                job_parser.add_argument(flag, default=param.default, **arg_kwargs)
    list_parser = subparsers.add_parser(
        _LIST_SUPERSEDED, help="List the output folders that may expire."
    )
    list_parser.add_argument(
        "--target", required=True, help="the folder of the outputs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it does not persist its result, write it as CSV under the job's name."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    target = options.pop("target")
    if name == _LIST_SUPERSEDED:
        for path in Target(build_session(), target).superseded():
            print(path)
        return
    try:
        source = open_source(options.pop("source"), **options.pop("source_settings"))
    except (TypeError, ValueError) as exc:
        parser.error(f"--source-settings: {exc}")
    if "pacing" in options and not isinstance(source, str):
        parser.error(
            "a stream follows a folder of Parquet tables with the declared names"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aquagrade").setLevel(logging.INFO)

    job, spark = JOBS[name], build_session()
    if "target" in inspect.signature(job).parameters:
        options["target"] = target
    output_df = job(spark, source, **options)
    if "target" not in options or job in _REPORT_JOBS:
        Target(spark, target).publish_csv(name, output_df)
