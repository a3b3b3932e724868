"""Run one corpus operator on a snapshot folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ratehouse.llm import queries
from ratehouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--snapshot", required=True, help="folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.snapshot).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
