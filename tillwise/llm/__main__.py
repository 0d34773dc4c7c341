"""Run a corpus report on a directory of tables: ``python -m tillwise.llm NAME DATA_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tillwise.llm import queries
from tillwise.session import build_session
from tillwise.sources import lake

REPORTS = (
    queries.main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.katz_scores,
    queries.simhash_groups,
    queries.source_mix,
    queries.piece_encodings,
    queries.token_counts,
    queries.exact_neighbours,
    queries.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the report as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        "tillwise.llm", description="Reports on a corpus of training data."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(title="reports", metavar="NAME", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.add_argument(
            "data_dir", help="the folder with each table as <name>.parquet"
        )
        subparser.add_argument("--output-path", help="where to write the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    result_df = args.report(build_session(args.master), args.data_dir)
    if args.output_path:
        lake.stage_parquet(result_df, args.output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
