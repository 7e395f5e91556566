"""Corpus CLI: `python -m tallyhouse.llm run <command>` or `query <name>`."""

import argparse
import sys
from collections.abc import Sequence

from tallyhouse import cli, llm


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus command or query and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=llm.__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for name, module, help_text in (
        ("run", "commands", "Apply an operator to Parquet tables."),
        (
            "query",
            "queries",
            "Report what an operator does to the tables of a data folder.",
        ),
    ):
        cli.add_subcommands(
            subparsers.add_parser(name, help=help_text),
            cli.get_public_functions("llm", module),
        )
    return cli.run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
