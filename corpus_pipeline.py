"""Build token files from raw documents: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` contains the
``benchmark`` table, plus the ``documents`` and ``labels`` tables used to train the classifier. Every stage except the
last returns rows of ``docs`` unmodified, with all their columns. Null text is treated as empty, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import queries
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.minhash import drop_near_duplicates
from tallyworks.llm.staging import stage
from tallyworks.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    training_dfs = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return queries.fit_quality_classifier(*training_dfs).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Keeps one row per group, the one with the lowest id. Rows with empty text are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the source mix.

    Each row appears zero, one or two times, under the same id. Rows with empty text are dropped.
    """
    return queries.plan_mix(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``folder`` (default: shared folder) and return its offset, length and checksum."""
    return queries.store_and_verify(docs, folder)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared folder as Parquet."""
    *filter_stages, (_, write_tokens) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in filter_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return stage(write_tokens(spark, docs, sf_dir, token_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--raw",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    options = parser.parse_args(argv)
    token_index_df = run(
        SparkSession.getActiveSession() or build_session(), options.raw, options.output
    )
    token_index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
