"""Run one corpus query over a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rowtide.cli.options import OUTPUT, hand_over
from rowtide.llm.queries import QUERIES
from rowtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="rowtide.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and embeddings",
    )
    for flag, kwargs in OUTPUT:
        parser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    hand_over(
        queries_by_name[args.query](build_session(master=args.master), args.data), args
    )


if __name__ == "__main__":
    main()
