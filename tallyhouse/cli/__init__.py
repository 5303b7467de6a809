"""The command line. Each command is one job, so that any scheduler can run it and act on its exit status."""

import argparse
import logging
from collections.abc import Sequence

from tallyhouse.cli.commands import COMMANDS
from tallyhouse.errors import DataError

log = logging.getLogger("tallyhouse")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on a missing source or a data error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (DataError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0
