"""Jobs that run the operators with production settings on full tables in a data folder.

Reports contain counts and checksums instead of texts and ids, so two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from corpusml.llm.decontamination import find_contamination
from corpusml.llm.embedding_duplicates import find_embedding_duplicates
from corpusml.llm.near_duplicates import find_near_duplicates
from corpusml.llm.packing import tokenize_and_split, pack, pack_with_ids
from corpusml.llm.pii import find_pii
from corpusml.llm.secret_ledger import SecretLedger
from corpusml.llm.signatures import MinHash
from corpusml.llm.site_templates import extract_main_text
from corpusml.llm.token_store import TokenStore
from corpusml.llm.tokens import Encoder
from corpusml.llm.toxicity import THRESHOLD, ToxicityModel
from corpusml.sources.storage import repartition_summary, new_run_folder
from corpusml.sources.tables import spread

STORE_END_ID = 2
PACKING_END_ID = 0
REPORT_SHINGLE_WORDS = 4
N_FOLDS = 5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic spans, holding out a fifth of the labels."""
    documents = spread(read(spark, folder, "documents"))
    model = fit_toxicity(documents, read(spark, folder, "labels"))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def stored_tokens(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write the documents' token ids as wavelet-matrix shards, then read back and summarize each document."""
    path = store or new_run_folder(spark, "tokens")
    token_store = TokenStore.write(
        read(spark, folder, "documents"), path, Encoder.from_file(), STORE_END_ID
    )
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each chunk."""
    return packing_plan(spread(read(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    documents = spread(read(spark, folder, "documents"))
    return repartition_summary(
        find_near_duplicates(documents, MinHash(REPORT_SHINGLE_WORDS))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in every document and count emails, IP addresses, card numbers and phone numbers."""
    detections = find_pii(spread(read(spark, folder, "documents")))
    return _build_span_report(detections, ["email", "ip", "card", "phone"])


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return repartition_summary(
        find_embedding_duplicates(read(spark, folder, "embeddings"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word matches with the benchmark."""
    results = find_contamination(
        spread(read(spark, folder, "documents")), read(spark, folder, "benchmark")
    )
    n_matched_words = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repartition_summary(results).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Detect secrets in every document. Texts recorded in an earlier run's ledger are not rescanned."""
    ledger = SecretLedger(spark, store or new_run_folder(spark, "secret-ledger"))
    detections = ledger.scan(read(spark, folder, "documents").select("doc_id", "text"))
    return _build_span_report(
        repartition_summary(detections), ["assign", "access", "hex"]
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    texts = extract_main_text(spread(read(spark, folder, "pages")))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


JOBS = (
    toxicity_scores,
    stored_tokens,
    packed_pieces,
    near_duplicates,
    personal_data,
    embedding_duplicates,
    benchmark_contamination,
    secrets,
    page_texts,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the data folder without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels held out for evaluation."""
    return ToxicityModel.from_labels(documents, labels.where(~_is_held_out()))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return the position of each chunk, replacing its token ids with a checksum to avoid shuffling them."""
    chunks = tokenize_and_split(documents, Encoder.from_file(), PACKING_END_ID)
    return repartition_summary(
        pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    )


def packed_tokens(documents: DataFrame) -> DataFrame:
    """Return the rows of :func:`packing_plan` with each chunk's ``ids``, for assembling sequences."""
    chunks = tokenize_and_split(documents, Encoder.from_file(), PACKING_END_ID)
    return pack_with_ids(chunks.withColumn("ids_crc32", crc32("ids")))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report counts and a checksum for spans of ``base_kinds``, plus a serialized list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
