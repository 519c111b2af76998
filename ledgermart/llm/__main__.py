"""Run a corpus job: `python -m ledgermart.llm <job> <folder> <result>`."""

import argparse

from ledgermart.llm import jobs
from ledgermart.session import build_session

JOBS = (
    jobs.exact_copies,
    jobs.near_copies,
    jobs.documents_without_repeated_lines,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.packed_pieces,
)


def main() -> None:
    """Run the job specified on the command line and write its output as Parquet."""
    parser = argparse.ArgumentParser(prog="ledgermart.llm")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "folder", help="the folder that holds documents.parquet"
        )
        job_parser.add_argument("result", help="the Parquet folder to create")
        job_parser.set_defaults(job=job)
    args = parser.parse_args()
    spark = build_session(f"ledgermart {args.job.__name__}")
    args.job(spark, args.folder).write.parquet(args.result)


if __name__ == "__main__":
    main()
