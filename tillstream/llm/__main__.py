"""Run one training-data job on a corpus directory: `python -m tillstream.llm JOB CORPUS OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.llm.decontamination import benchmark_leaks
from tillstream.llm.jaccard_join import shingle_jaccard_join
from tillstream.llm.main_text import page_main_text
from tillstream.llm.mixing import source_mix
from tillstream.llm.personal_data import personal_data_spans
from tillstream.llm.quality_classifier import site_quality_scores
from tillstream.llm.quality_rules import host_quality_rules
from tillstream.llm.sharding import feistel_shards
from tillstream.llm.token_counts import unigram_token_counts
from tillstream.llm.token_files import packed_token_ids
from tillstream.session import build_session, get_local_settings
from tillstream.storage import SharedPath

JOBS = {
    job.__name__: job
    for job in (
        page_main_text,
        host_quality_rules,
        site_quality_scores,
        personal_data_spans,
        shingle_jaccard_join,
        benchmark_leaks,
        source_mix,
        feistel_shards,
        unigram_token_counts,
        packed_token_ids,
    )
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m tillstream.llm",
        description="Run one training-data job on a corpus folder, and store its result as Parquet.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=list(JOBS), metavar="job", help="one of those below"
    )
    parser.add_argument(
        "corpus", help="a folder with the tables documents, pages, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings that suit it",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job, creating a session if none is given. Fail before running it if the output path exists."""
    args = _build_parser().parse_args(argv)
    if spark is None:
        settings = get_local_settings(args.local) if args.local else {}
        spark = build_session(
            args.job, settings | dict(pair.split("=", 1) for pair in args.conf)
        )
    output_path = SharedPath(spark, args.output)
    if output_path.exists():
        raise FileExistsError(str(output_path))
    JOBS[args.job](spark, args.corpus).write.parquet(str(output_path))


if __name__ == "__main__":
    main()
