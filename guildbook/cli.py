"""Command-line interface: ``python -m guildbook JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from guildbook.jobs import all_jobs
from guildbook.plans.changes import apply_changes, diff_snapshots
from guildbook.session import build_session
from guildbook.sources.snapshot import Snapshot

# argparse settings for options whose type cannot be inferred because they default to None.
_OPTIONS = {
    "output": {"help": "publish the changed tables in this folder"},
    "user_ids": {"type": int, "nargs": "+"},
    "server_ids": {"type": int, "nargs": "+"},
    "names": {"nargs": "+"},
    "months": {"type": date.fromisoformat, "nargs": "+"},
    "origin": {"type": int},
}
# Jobs that take a second folder argument after the source.
_TWO_FOLDER_JOBS = {"diff_snapshots": diff_snapshots, "apply_changes": apply_changes}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, building a session with the recommended settings if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_folder = options.pop("result")
    spark = spark or build_session()
    source = Snapshot.open(spark, options.pop("source")).with_requests(
        options.pop("requests")
    )
    result_df = job(spark, source, **options)
    if result_folder:
        result_df.write.parquet(result_folder)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="guildbook")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (all_jobs() | _TWO_FOLDER_JOBS).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a database export, or the output of another job"
        )
        subparser.add_argument(
            "--requests", help="take the request logs from this folder instead"
        )
        subparser.add_argument(
            "--result", help="write the result to this new folder, not the screen"
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each remaining job parameter as a CLI argument of the same name."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "source", "requests"):
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(name)
        elif default is None:
            subparser.add_argument(flag, **_OPTIONS.get(name, {}))
        else:
            help_text = "default: %(default)s"
            subparser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
