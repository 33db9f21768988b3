"""Command-line entry point: `python -m aquagrade.llm JOB --source FOLDER --target FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from aquagrade.llm import jobs
from aquagrade.session import build_session
from aquagrade.sources.target import Target

JOBS = (
    jobs.quality_outliers,
    jobs.quality_scores,
    jobs.pseudo_likelihood,
    jobs.document_languages,
    jobs.exact_copies,
    jobs.near_duplicates,
    jobs.deduplicated_lines,
    jobs.source_mixture,
    jobs.token_round_trip,
    jobs.token_alignment,
    jobs.packed_pieces,
    jobs.balanced_shards,
    jobs.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its output as Parquet to a folder named after the job."""
    parser = argparse.ArgumentParser(
        "aquagrade.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.split("\n")[0], description=doc
        )
        subparser.add_argument(
            "--source", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--target", required=True, help="the folder for the output"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session()
    df = args.job(spark, args.source)
    Target(spark, args.target).folder(args.job.__name__).publish(df.write.parquet)


if __name__ == "__main__":
    main()
