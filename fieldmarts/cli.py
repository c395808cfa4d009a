"""Command-line interface: `python -m fieldmarts <job> --source <folder> [--target <folder>]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fieldmarts import jobs as field_jobs
from fieldmarts.ml.forest import ForestSize
from fieldmarts.session import build_session
from fieldmarts.sources.database import Database
from fieldmarts.sources.lake import Lake
from fieldmarts.sources.scratch import scratch_scope
from fieldmarts.sources.tables import Source
from fieldmarts.streaming.runner import Pace

# JDBC options come from the environment, which keeps passwords out of process lists.
JDBC_OPTION_PREFIX = "FIELDMARTS_JDBC_"


def parse_database(text: str, default_schema: str = "marts") -> Database:
    """Parse a JDBC URL with an optional `#schema` suffix."""
    url, _, schema = text.partition("#")
    options = {
        name.removeprefix(JDBC_OPTION_PREFIX).lower(): value
        for name, value in os.environ.items()
        if name.startswith(JDBC_OPTION_PREFIX)
    }
    return Database(url, schema or default_schema, options)


def parse_source(text: str) -> Source:
    if text.startswith("jdbc:"):
        return parse_database(text, "raw")
    return Lake(text.removeprefix("lake:")) if text.startswith("lake:") else text


def parse_forest_size(text: str) -> ForestSize:
    return ForestSize(*map(int, text.split(",")))


# argparse settings for each parameter type annotation.
_OPTIONS = {
    "Source": {
        "type": parse_source,
        "help": "a folder of <table>.parquet, lake:<folder> or a JDBC URL",
    },
    "Location": {"help": "a folder"},
    "Target": {
        "help": "an output root; a trial run in the checkpoint folder if omitted"
    },
    "Database": {
        "type": parse_database,
        "help": "a JDBC URL, optionally followed by #schema",
    },
    "ForestSize": {"type": parse_forest_size, "metavar": "TREES,DEPTH[,BINS]"},
    "Sequence[ForestSize]": {
        "type": parse_forest_size,
        "metavar": "TREES,DEPTH[,BINS]",
        "nargs": "+",
    },
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "float": {"type": float},
    "int": {"type": int},
    "str": {},
}


def build_parser(jobs: ModuleType = field_jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=jobs.__package__, description="Run one job and show or store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: ModuleType = field_jobs,
) -> None:
    """Run one of the jobs exported by the `jobs` module."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fieldmarts").setLevel(logging.INFO)
    spark = spark or build_session(f"fieldmarts {name}")
    with scratch_scope(spark):
        result = getattr(jobs, name)(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=False)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.annotation == "Pace":
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval",
                help="keep running, with a batch every so often, such as '1 minute'",
            )
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.annotation.removesuffix(" | None")],
            )
    parser.add_argument(
        "--output",
        help="store the result as Parquet in this new folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="rows to show (default: %(default)s)",
    )
