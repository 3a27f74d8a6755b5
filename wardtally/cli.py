"""Command-line interface: run a query, job, model or stream on an input directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from wardtally.catalog import get_commands
from wardtally.session import build_session
from wardtally.sources.sinks import write_table
from wardtally.streaming.runner import Pace


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run a command from ``offered`` (default: the hospital catalog)."""
    args = _build_parser(offered or get_commands()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardtally").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))

    run_kwargs = {}
    if _has_parameter(args.run, "output_dir"):
        run_kwargs["output_dir"] = args.output
    if _has_parameter(args.run, "pace"):
        run_kwargs["pace"] = Pace(args.files_per_batch, args.every)
    result = args.run(spark, args.input, **run_kwargs)
    if args.output and "output_dir" not in run_kwargs:
        result = write_table(result, f"{args.output}/{args.command}")
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, run in offered.items():
        description = inspect.getdoc(run)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(run=run)
        command.add_argument("--input", required=True, help="the folder of records")
        command.add_argument(
            "--output",
            required=_has_parameter(run, "output_dir"),
            help="the folder to write into",
        )
        command.add_argument(
            "--show", type=int, metavar="ROWS", help="print so many result rows"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
        )
        if _has_parameter(run, "pace"):
            command.add_argument(
                "--files-per-batch", type=int, help="the most files in a batch"
            )
            command.add_argument(
                "--every", help="keep running, such as every '1 minute'"
            )
    return parser


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
