"""Command-line entry point: ``python -m tillbook.llm <command> <input> <output>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.llm.derivatives import build_derivatives
from tillbook.session import build_session

# Jobs that read a corpus directory and return a DataFrame to be written as Parquet.
REPORTS = {
    "quality": queries.quality_scores,
    "perplexity": queries.language_model_scores,
    "languages": queries.document_languages,
    "exact-duplicates": queries.exact_duplicates,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "mix": queries.source_mix,
    "page-texts": queries.page_texts,
    "importance": queries.importance_sample,
    "quality-rules": queries.quality_verdicts,
    "hard-negatives": queries.hard_negatives,
}

# Jobs that write files in their own format and return a summary of the output.
EXPORTS = {"tokens": queries.token_output, "derivatives": build_derivatives}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="tillbook.llm", description="Prepare text for training, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (REPORTS | EXPORTS).items():
        subparser = subparsers.add_parser(name, help=job.__doc__.partition("\n")[0])
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="a new folder to write")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if args.command in REPORTS:
        REPORTS[args.command](spark, args.input).write.parquet(args.output)
    else:
        EXPORTS[args.command](spark, args.input, args.output).show()


if __name__ == "__main__":
    main()
