"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from topicloom.cli.arguments import OPTIONS, Arguments
from topicloom.cli.commands import COMMANDS
from topicloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicloom", description="Topic models and related articles."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    COMMANDS[args.command].run(
        Arguments(build_session(f"topicloom {args.command}"), args)
    )
