"""Preprocess raw documents into packed token sequences for training.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back, so
losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from corpusml.llm.decontamination import drop_contaminated
from corpusml.llm.jobs import fit_toxicity, packed_tokens, read
from corpusml.llm.near_duplicates import drop_near_duplicates
from corpusml.llm.pii import mask_personal_data
from corpusml.session import build_session
from corpusml.sources.storage import new_run_folder, write_table
from corpusml.sources.tables import spread


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop documents scoring 0.5 or higher.

    Rows with null or empty text are retained. Duplicate rows are scored independently on their own text.
    """
    model = fit_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return model.drop_toxic(spread(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate using five-word shingles and a 0.8 similarity threshold, keeping the smallest id per cluster.

    Rows with no words or a null id are retained. At most one row is kept for each duplicated id.
    """
    return drop_near_duplicates(spread(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null or empty text are retained. Duplicate rows are checked independently on their own text.
    """
    return drop_contaminated(spread(docs), read(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are retained, and null text stays null."""
    return mask_personal_data(spread(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 2,048-token sequences. Null text is treated as empty.

    Each segment has its position and token ``ids``; ``packing.assemble_sequences`` combines the segments
    into one row per sequence.
    """
    return packed_tokens(spread(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing one table per stage to the new directory ``output``.

    All stages except the last preserve extra columns. Empty input produces an empty table.
    """
    output = output or new_run_folder(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data",
        help="folder that holds documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("output", help="new folder for the tables of the stages")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)
