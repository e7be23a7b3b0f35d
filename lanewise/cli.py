"""The command line: list the jobs, run one on stored tables, or analyse raw files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.analyses import ANALYSES, ARCHIVE_FORMATS, DEFAULT_ANALYSIS, run_analysis
from lanewise.jobs import all_jobs
from lanewise.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    try:
        options.command(options)
    except FileExistsError as error:
        raise SystemExit(str(error)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on the stored tables")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name that 'jobs' lists"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of the stored Parquet tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the tables and reports that the job writes"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="also write the result to a new Parquet table"
    )
    run_parser.set_defaults(command=_run_job)

    analyse_parser = subparsers.add_parser(
        "analyse", help="run a core analysis on raw files"
    )
    analyse_parser.add_argument(
        "--matches", required=True, help="file or folder of the match archive"
    )
    analyse_parser.add_argument(
        "--heroes", required=True, help="JSON file of the hero catalogue"
    )
    analyse_parser.add_argument(
        "--items", required=True, help="JSON file of the item catalogue"
    )
    analyse_parser.add_argument(
        "--output", required=True, help="folder for the results"
    )
    analyse_parser.add_argument(
        "--analysis", choices=ANALYSES, default=DEFAULT_ANALYSIS
    )
    analyse_parser.add_argument(
        "--format", choices=ARCHIVE_FORMATS, default="json", help="of the archive"
    )
    analyse_parser.set_defaults(command=_run_analysis_command)

    for subparser in (run_parser, analyse_parser):
        subparser.add_argument(
            "--overwrite", action="store_true", help="replace earlier output"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    cli_kwargs = {"output_dir": options.output, "overwrite": options.overwrite}
    job_kwargs = {
        name: cli_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in cli_kwargs
    }
    if options.output and "output_dir" not in job_kwargs:
        raise SystemExit(
            f"{options.job} writes nothing of its own; use --save to keep its result"
        )
    spark = get_session(f"lanewise {options.job}")
    result = job(spark, options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.schema(result.schema).parquet(options.save)
    _show(result, options.show)


def _run_analysis_command(options: argparse.Namespace) -> None:
    result = run_analysis(
        get_session(f"lanewise {options.analysis}"),
        options.matches,
        options.heroes,
        options.items,
        options.output,
        options.analysis,
        options.format,
        options.overwrite,
    )
    _show(result, options.show)


def _show(result: DataFrame, n_rows: int) -> None:
    if n_rows > 0:
        result.show(n_rows, truncate=60)
