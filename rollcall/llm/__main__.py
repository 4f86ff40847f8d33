"""``python -m rollcall.llm OPERATOR DATA_DIR OUTPUT`` writes the result of a ready-made run as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rollcall.llm import queries
from rollcall.session import build_session

RUNS = (
    queries.language_id,
    queries.exact_dedup,
    queries.line_dedup,
    queries.quality_scores,
    queries.byte_pair_round_trip,
    queries.license_scan,
    queries.language_model_scores,
    queries.source_mix,
    queries.embedding_near_dedup,
    queries.simhash_near_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rollcall.llm", description="Run one operator over a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for query in RUNS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds the tables, such as documents.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(run=query)
    args = parser.parse_args(argv)
    args.run(build_session("rollcall-corpus"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
