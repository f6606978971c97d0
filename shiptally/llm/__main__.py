"""Command-line interface for the corpus jobs: `python -m shiptally.llm JOB DATA OUTPUT`."""

import argparse
from collections.abc import Sequence

from shiptally.llm import jobs
from shiptally.session import build_session
from shiptally.sources.scratch import temporary_steps

JOBS = (
    jobs.quality_verdicts,
    jobs.personal_data_spans,
    jobs.token_round_trips,
    jobs.toxicity_scores,
    jobs.near_duplicate_texts,
    jobs.packed_pieces,
    jobs.near_duplicate_embeddings,
    jobs.pseudo_likelihoods,
    jobs.chat_transcripts,
    jobs.capture_verdicts,
    jobs.resampled_documents,
    jobs.archived_pages,
    jobs.spelling_variants,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shiptally.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("data", help="folder of the Parquet tables")
        command.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    with temporary_steps():
        options.job(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
