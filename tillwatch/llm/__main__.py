"""Run a corpus job and write its result: python -m tillwatch.llm JOB --data FOLDER --output NEW_FOLDER."""

import argparse

from tillwatch.llm import queries
from tillwatch.session import build_session
from tillwatch.sources.folders import write_parquet

JOBS = (
    queries.quality_rules,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.ngram_scores,
    queries.license_scan,
    queries.near_duplicates,
    queries.substring_dedup,
    queries.benchmark_overlap,
    queries.sequence_packing,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="tillwatch.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args()
    write_parquet(args.job(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
