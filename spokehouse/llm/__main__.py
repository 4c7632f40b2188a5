"""CLI entry point: ``python -m spokehouse.llm JOB --corpus DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from spokehouse.llm import jobs
from spokehouse.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.page_url_verdicts,
        jobs.page_main_texts,
        jobs.document_languages,
        jobs.near_duplicate_documents,
        jobs.document_secrets,
        jobs.bpe_round_trip,
        jobs.section_token_counts,
        jobs.packing_plan,
        jobs.nearest_embeddings,
        jobs.near_duplicate_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus directory and print the result or write it to Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m spokehouse.llm",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job)}" for name, job in _JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=_JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", help="new folder for the whole result; otherwise it is printed"
    )
    args = parser.parse_args(argv)

    result = _JOBS[args.job](build_session(), args.corpus)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=80)


if __name__ == "__main__":
    main()
