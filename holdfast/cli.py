"""Command-line interface to list and run jobs, import text files and generate sample data."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdfast.catalog import all_jobs
from holdfast.runtime import SESSION_SETTINGS
from holdfast.sources.imports import import_exports, import_log, import_metrics
from holdfast.sources.synthetic import generate_subscribers
from holdfast.sources.tables import table_path
from holdfast.sources.text_files import write_csv
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runner import SERVICE_INTERVAL

# Maps job parameter names to the CLI flags that set them.
_IMPORTERS = {
    "output_dir": "--output",
    "interval": "--every",
    "csv": "--from-csv",
    "test_share": "--test-share",
    "seed": "--seed",
}
_IMPORTS = {"exports": import_exports, "log": import_log, "metrics": import_metrics}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s | %(levelname)s | %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in all_jobs().items()
            )
        )
    elif args.command == "generate":
        _generate_data(args)
    elif args.command == "import":
        _IMPORTS[args.kind](
            Workspace.open(_get_spark_session(), args.data_dir),
            args.location,
            args.deployment,
        )
    else:
        _run_job(parser, args)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = all_jobs().get(args.job) or parser.error(
        f"there is no job {args.job}; see 'holdfast list'"
    )
    job_kwargs = {
        name: getattr(args, name)
        for name in _IMPORTERS
        if getattr(args, name) is not None
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {_IMPORTERS[name]}")
    result = job(_get_spark_session(), args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _generate_data(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    subscribers = generate_subscribers(spark, args.rows, args.seed)
    if args.csv:
        write_csv(subscribers, args.folder)
    else:
        subscribers.write.parquet(table_path(args.folder, "subscribers"))


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("holdfast")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_cmd = subparsers.add_parser("run", help="run a job and show its result")
    run_cmd.add_argument("job")
    run_cmd.add_argument("data_dir", help="the folder of the input tables")
    run_cmd.add_argument(
        "--output",
        dest="output_dir",
        help="the folder for the tables and models that the job stores",
    )
    run_cmd.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_cmd.add_argument(
        "--every",
        dest="interval",
        nargs="?",
        const=SERVICE_INTERVAL,
        help=f"keep a streaming job running at this interval ({SERVICE_INTERVAL} if none is given)",
    )
    run_cmd.add_argument(
        "--from-csv",
        dest="csv",
        action="store_true",
        default=None,
        help="full_churn_run: data_dir holds CSV exports",
    )
    run_cmd.add_argument(
        "--test-share", type=float, help="jobs that train: the share of rows to test on"
    )
    run_cmd.add_argument(
        "--seed", type=int, help="jobs that train or split: the seed of the split"
    )

    import_cmd = subparsers.add_parser(
        "import", help="add a deployment's text files to the input tables"
    )
    import_cmd.add_argument("kind", choices=_IMPORTS)
    import_cmd.add_argument(
        "location", help="the file; for exports also a folder or pattern"
    )
    import_cmd.add_argument("data_dir", help="the folder of the input tables")
    import_cmd.add_argument("--deployment", type=int, default=1)

    generate_cmd = subparsers.add_parser(
        "generate", help="write a synthetic subscribers table where there is none yet"
    )
    generate_cmd.add_argument("folder")
    generate_cmd.add_argument("--rows", type=int, default=3_000)
    generate_cmd.add_argument("--seed", type=int, default=42)
    generate_cmd.add_argument(
        "--csv",
        action="store_true",
        help="write CSV exports instead of a Parquet table",
    )
    return parser
