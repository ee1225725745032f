"""Command-line entry point: ``python -m rostermill.llm JOB DATA_DIR [--output DIR]``."""

import argparse
from collections.abc import Sequence

from rostermill.llm import jobs
from rostermill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_articles,
        jobs.document_languages,
        jobs.near_duplicate_documents,
        jobs.document_fingerprints,
        jobs.near_duplicate_embeddings,
        jobs.document_secrets,
        jobs.pseudonymous_documents,
        jobs.document_token_counts,
        jobs.source_mix,
        jobs.packed_documents,
        jobs.training_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line."""
    jobs_help = "".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}\n" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="rostermill.llm",
        description="Prepare a text corpus for language-model training.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each input"
    )
    parser.add_argument(
        "--output", help="a new folder to write to; without it, a preview is shown"
    )
    args = parser.parse_args(argv)

    result = JOBS[args.job](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
