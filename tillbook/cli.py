"""Command-line interface: ``tillbook <job> <data_dir> [options]``.

Options are generated from each job's keyword parameters, so adding a job requires no changes here.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from tillbook import catalog
from tillbook.session import build_session


def build_parser(areas: Sequence[str] = catalog.AREAS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.jobs(areas).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[str] = catalog.AREAS
) -> None:
    """Run a job, and save its result as Parquet or print its first rows."""
    options = vars(build_parser(areas).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    job_name = options.pop("job")
    output_path = options.pop("save")
    result = catalog.jobs(areas)[job_name](
        build_session(f"tillbook {job_name}"), **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return

    def parse(text: str) -> object:
        try:
            return _parse_day(text) if value_type is date else value_type(text)
        except (ValueError, ArithmeticError):
            raise argparse.ArgumentTypeError(
                f"{text!r} is no {value_type.__name__}"
            ) from None

    is_output = parameter.name == "output_dir"
    parser.add_argument(
        flag,
        type=parse,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: "
        + ("a new folder in spark.checkpoint.dir" if is_output else "%(default)s"),
    )


def _parse_day(text: str) -> date:
    """Parse ``YYYY-MM-DD`` or ``today``, which is resolved once so all job steps share one date."""
    return date.today() if text == "today" else date.fromisoformat(text)
