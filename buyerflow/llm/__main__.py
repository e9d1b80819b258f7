"""Command-line interface: `python -m buyerflow.llm JOB --data FOLDER --save FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from buyerflow.llm import jobs
from buyerflow.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.line_quality,
        jobs.near_duplicates,
        jobs.secret_spans,
        jobs.toxicity_scores,
        jobs.language_predictions,
        jobs.importance_sample,
        jobs.source_mix,
        jobs.bpe_round_trip,
        jobs.token_store,
        jobs.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"{name:21} {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="buyerflow.llm",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--save", required=True, help="the new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
