"""Command-line interface: ``analyse`` for a folder of workbooks, plus one subcommand per job."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.analysis import Analysis
from tillroll.plans.catalogue import JOBS
from tillroll.session import create_spark_session
from tillroll.settings import CLUSTERS, HORIZON_DAYS, TEST_FRACTION, AnalysisSettings
from tillroll.sources.tables import OutputFolder
from tillroll.sources.uploads import read_files_as_uploads

MAX_DISPLAY_ROWS = 20


def analyse(
    spark: SparkSession,
    workbooks: str,
    output_dir: str,
    clusters: int = CLUSTERS,
    test_fraction: float = TEST_FRACTION,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Run the full analysis on an .xlsx file or a folder of .xlsx files."""
    settings = AnalysisSettings(clusters, test_fraction, horizon)
    return Analysis(
        read_files_as_uploads(spark, workbooks),
        OutputFolder(spark, output_dir),
        settings,
    ).run()


COMMANDS = (analyse, *JOBS.values())


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable[..., DataFrame]] = COMMANDS,
) -> int:
    """Run a subcommand and preview its result. On invalid settings or input, print an error and return exit code 2."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    display_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_spark_session()
    try:
        result_df = job(spark, **options)
    except (ValueError, AnalysisException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 2
    if result_dir is not None:
        result_df = OutputFolder(spark, result_dir).write(
            f"{job.__name__}_result", result_df
        )
    result_df.show(display_rows, truncate=40)
    return 0


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Run a job on Spark and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                job.__name__, help=summary, description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default == ():
            subparser.add_argument(flag, type=arg_type, nargs="+", default=())
        else:
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--result-dir",
        help="also write the whole result, as Parquet, to a subfolder of this folder",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="rows to print (default: %(default)s)",
    )
    subparser.set_defaults(job=job)
