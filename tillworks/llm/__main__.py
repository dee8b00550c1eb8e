"""Run one corpus job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from tillworks.core.scratch import temporary_stages
from tillworks.core.session import build_session
from tillworks.llm import queries
from tillworks.sources.files import write_files

JOBS = (
    queries.page_articles,
    queries.quality_verdicts,
    queries.repeated_lines,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.token_counts,
    queries.byte_bpe_round_trip,
    queries.packed_sequences,
    queries.training_order_shards,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print the number of rows written as JSON."""
    parser = argparse.ArgumentParser(prog="tillworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder that holds <table>.parquet for each table",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", default=parameter.default
                )
        subparser.set_defaults(job=job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session(f"tillworks {job.__name__}")
    with temporary_stages(spark):
        print(
            json.dumps(
                {
                    job.__name__: write_files(
                        job(spark, **options), output, mode="errorifexists"
                    )
                }
            )
        )


if __name__ == "__main__":
    main()
