"""Feature hashing: term counts without a vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    flatten,
    inline,
    lit,
    struct,
    transform,
    unwrap_udt,
    when,
)

from corpusml.operators.frames import create_report_grid

WIDE_NUM_FEATURES = 262_144
COMPACT_NUM_FEATURES = 20


def with_bucket_counts(
    docs: DataFrame,
    words_col: Column | str,
    output_col: str,
    n_features: int = WIDE_NUM_FEATURES,
) -> DataFrame:
    """Add an array of ``(bucket, n)`` structs counting each document's words per hash bucket.

    ``HashingTF`` uses the standard MurmurHash3. SQL's ``hash`` handles the trailing bytes of a
    string differently and would produce different buckets.
    """
    docs = docs.withColumn("_terms", coalesce(words_col, array()))
    hashed_df = HashingTF(
        numFeatures=n_features, inputCol="_terms", outputCol="_hashed"
    ).transform(docs)
    sparse_vector = unwrap_udt("_hashed")
    counts = arrays_zip(sparse_vector["indices"], sparse_vector["values"]).cast(
        "array<struct<bucket:int,n:int>>"
    )
    return hashed_df.withColumn(output_col, counts).drop("_terms", "_hashed")


def bucket_term_frequencies(
    docs: DataFrame, words_col: Column | str, n_features: int, *keep_cols: str
) -> DataFrame:
    """Return one ``(term, tf)`` row per document and bucket, using the bucket index as the term.

    Each document also gets a sentinel row with a null term, so aggregations can count documents.
    """
    document_sentinel = struct(lit(None).cast("int").alias("bucket"), lit(1).alias("n"))
    counts_df = with_bucket_counts(docs, words_col, "_counts", n_features)
    return counts_df.select(
        *keep_cols,
        inline(array_append("_counts", document_sentinel)).alias("term", "tf"),
    )


def hash_words(
    docs: DataFrame, words_col: str, n_features: int = WIDE_NUM_FEATURES
) -> DataFrame:
    """Replace each document's words with their hash bucket indices, as strings."""
    buckets = transform(
        words_col,
        lambda entry: array_repeat(entry["bucket"].cast("string"), entry["n"]),
    )
    return with_bucket_counts(docs, words_col, words_col, n_features).withColumn(
        words_col, flatten(buckets)
    )


def bucket_collision_stats(
    terms_df: DataFrame,
    feature_sizes: Sequence[int] = (COMPACT_NUM_FEATURES, WIDE_NUM_FEATURES),
) -> DataFrame:
    """Compute hash collision statistics for each feature size, given distinct ``term`` values."""
    bucket_structs = []
    for n_features in feature_sizes:
        terms_df = with_bucket_counts(
            terms_df, array("term"), f"_width_{n_features}", n_features
        )
        bucket = col(f"_width_{n_features}")[0]["bucket"]
        bucket_structs.append(
            struct(lit(n_features).alias("width"), bucket.alias("bucket"))
        )
    counts_df = (
        terms_df.select(inline(array(*bucket_structs)))
        .groupBy("width", "bucket")
        .count()
    )
    summary_df = counts_df.groupBy("width").agg(
        F.sum("count").alias("n_terms"),
        count("*").alias("n_buckets_used"),
        F.sum(when(col("count") > 1, col("count"))).alias("n_colliding_terms"),
        F.max("count").alias("max_terms"),
    )
    return (
        create_report_grid(terms_df.sparkSession, width=feature_sizes)
        .join(summary_df, "width", "left")
        .fillna(0)
    )
