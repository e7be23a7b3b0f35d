"""Apply one corpus operator to its stored table, and write the report as a new Parquet table."""

import argparse

from lanewise.llm import queries
from lanewise.session import get_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.url_verdicts,
        queries.quality_scores,
        queries.similar_document_groups,
        queries.embedding_groups,
        queries.repeated_word_removal,
        queries.repeated_byte_removal,
        queries.benchmark_overlap,
        queries.token_round_trip,
        queries.document_shards,
    )
}


def main() -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(prog="lanewise.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--data", required=True, help="folder of the stored Parquet tables"
    )
    parser.add_argument(
        "--save", required=True, metavar="PATH", help="where to write the report"
    )
    options = parser.parse_args()
    spark = get_session(f"lanewise {options.report}")
    REPORTS[options.report](spark, options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
