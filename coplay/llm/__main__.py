"""Command-line interface for the corpus queries: ``python -m coplay.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from coplay.cli import get_module_queries
from coplay.llm import queries
from coplay.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="coplay.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are printed",
    )
    args = parser.parse_args(argv)

    result = queries_by_name[args.name](build_session(f"coplay {args.name}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
