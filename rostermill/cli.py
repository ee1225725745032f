"""Command line: ``python -m rostermill JOB DATA_DIR [--output DIR] [--as-of DATE]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rostermill.plans import (
    cleaning,
    end_to_end,
    generation,
    loading,
    modelling,
    parsing,
    profiling,
    quality,
    reading,
    rejects,
    reports,
)
from rostermill.session import build_session
from rostermill.sources.store import Store
from rostermill.streaming import jobs as streaming

JOB_MODULES = (
    end_to_end,
    loading,
    rejects,
    reading,
    parsing,
    cleaning,
    profiling,
    quality,
    reports,
    generation,
    modelling,
    streaming,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    summaries = {name: job.__doc__.splitlines()[0] for name, job in jobs().items()}
    jobs_help = "".join(
        f"  {name}\n      {summary}\n" for name, summary in summaries.items()
    )
    parser = argparse.ArgumentParser(
        prog="rostermill",
        description="Load, clean, profile and report on HR data.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs listed below")
    parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each input"
    )
    parser.add_argument(
        "--output", help="the folder to write to; without it, a preview is shown"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to measure service at (default: today)",
    )
    parser.add_argument("--rows", type=int, help="how many rows to generate or preview")
    parser.add_argument("--seed", type=int, help="the seed of generated data")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = jobs().get(args.job) or parser.error(
        f"unknown job {args.job!r}; --help lists them"
    )
    job_params = inspect.signature(job).parameters
    options = {name: getattr(args, name) for name in ("as_of", "rows", "seed")}
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(options.keys() - job_params.keys()):
        parser.error(f"{args.job} takes no --{unsupported[0].replace('_', '-')}")
    defaults = {"output_dir": args.output, "as_of": date.today()}
    options = {
        name: value for name, value in defaults.items() if name in job_params
    } | options

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rostermill").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.data_dir, **options)
    if not args.output:
        result_df.show(truncate=40)
        return
    store = Store(spark, args.output)
    if "output_dir" not in job_params:
        store.publish(args.job, result_df)
    print(f"{args.output} now holds: {', '.join(store.names())}")
