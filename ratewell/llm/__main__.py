"""Run a ready-made corpus query, or derive records from web archives, and write the result to a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ratewell.llm import queries, warc
from ratewell.session import build_session

_QUERIES = (
    queries.predicted_languages,
    queries.near_duplicate_documents,
    queries.repeated_document_passages,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.source_mix,
    queries.shard_assignment,
    queries.best_inner_products,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="python -m ratewell.llm", description=__doc__)
    parser.add_argument(
        "name",
        choices=[*queries_by_name, "warc_derivatives"],
        metavar="name",
        help="one of %(choices)s",
    )
    parser.add_argument(
        "input", help="a folder of <table>.parquet inputs, or of WARC files"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.name in queries_by_name:
        queries_by_name[args.name](spark, args.input).write.parquet(args.output)
    else:
        warc.write_derived_records(
            warc.derive_records(warc.read_archives(spark, args.input)), args.output
        )


if __name__ == "__main__":
    main()
