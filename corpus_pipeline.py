"""Filter, deduplicate and pack raw documents into training sequences.

Each stage consumes the full output of the previous stage. The three filters preserve their input
columns, regardless of column names, and every stage supports empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.llm import jaccard_join, language, quality, queries
from tieout.llm.stages import run_stages
from tieout.llm.tables import read_table
from tieout.session import build_session, tune_shuffle_partitions
from tieout.sources.tables import Tables
from tieout.storage import size_in_bytes


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled texts in ``sf_dir``.

    Each row is scored independently on its full text, and null text is treated as empty. If there
    are no labels, no rows are dropped.
    """
    training_dfs = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return quality.filter_by_quality(
        docs, queries.fit_text_quality_model(*training_dfs), queries.MIN_QUALITY
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    classified like any other, and duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (five-word shingle Jaccard >= 0.8).

    Duplicate ids are reduced to one row. Texts with no words and rows with a null id are not
    clustered and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing layout; null or empty text yields only the end-of-text token."""
    return queries.build_packing_layout(docs)


def pack_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return padded token id sequences, using the same packing rules as ``pack``."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. If it is omitted,
    output is written to a new subdirectory of the shared directory.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the final stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and their labels"
    )
    parser.add_argument(
        "--output-dir", required=True, help="where the stages are kept and resumed"
    )
    parser.add_argument(
        "--ids", action="store_true", help="write sequences of ids, not the layout"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    tune_shuffle_partitions(
        spark, size_in_bytes(spark, Tables(spark, args.data_dir).path("documents"))
    )
    stages = [*STAGES[:-1], ("sequences", pack_ids)] if args.ids else STAGES
    result_df = run_stages(spark, stages, args.data_dir, args.output_dir)
    print(f"{stages[-1][0]}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
