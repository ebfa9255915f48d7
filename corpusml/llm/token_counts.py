"""Per-document token counts for flat token files, which have separators but no index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    when,
)

from corpusml.llm.files import read_file, repartition_reads
from corpusml.llm.tasks import Columns, map_rows
from corpusml.operators.ordering import with_running_totals
from corpusml.sources.storage import materialize

BLOCK_TOKENS = 2**22


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(doc_index, file, start, n_tokens, terminated)`` for each document in the files at ``path``.

    The files contain only token ids of NumPy type ``dtype``, with ``end_id`` after each document.
    They are scanned in independent blocks, so one large file parallelises as well as many small ones.
    A prefix sum over the blocks then assigns document indices and resolves documents that span blocks.

    ``doc_index`` is zero-based and runs across files in name order. ``start`` is the document's token
    offset in its file. ``n_tokens`` includes the separator, so it is 1 for an empty document. Tokens
    after a file's last separator form a document with ``terminated`` set to false. Duplicate
    documents each get a row, and empty files and directories produce no rows. A file truncated in
    the middle of a token id raises an error.
    """
    blocks = _blocks(spark, path, np.dtype(dtype).itemsize, block_tokens)
    return _resolve_document_starts(
        materialize(
            _find_document_ends(repartition_reads(blocks), np.dtype(dtype), end_id)
        )
    )


def _blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Compute each file's block ranges from the file listing, without reading the contents."""
    listing = spark.read.format("binaryFile").load(path).where(col("length") > 0)
    truncation_error = raise_error(
        concat("path", lit(f" does not hold whole ids of {id_bytes} bytes"))
    )
    n_ids = when(
        col("length") % id_bytes == 0, expr(f"length div {id_bytes}")
    ).otherwise(truncation_error)
    files = listing.select(
        col("_metadata.file_path").alias("file"), n_ids.alias("n_ids")
    )
    block_starts = explode(sequence(lit(0), col("n_ids") - 1, lit(block_tokens)))
    stop = least(col("first") + block_tokens, "n_ids")
    return files.withColumn("first", block_starts).withColumn("stop", stop)


def _find_document_ends(blocks: DataFrame, dtype: np.dtype, end_id: int) -> DataFrame:
    """Find each block's document ends as exclusive token offsets in the file, dropping blocks with none."""

    def scan_block(file: str, n_ids: int, first: int, stop: int) -> Columns:
        ids = np.frombuffer(
            read_file(file, first * dtype.itemsize, (stop - first) * dtype.itemsize),
            dtype,
        )
        ends = np.flatnonzero(ids == end_id) + first + 1
        is_unterminated = bool(stop == n_ids and ids[-1] != end_id)
        return (
            [file],
            [first],
            [np.append(ends, stop) if is_unterminated else ends],
            [is_unterminated],
        )

    scanned = map_rows(
        blocks,
        scan_block,
        "file string, first bigint, ends array<bigint>, cut_off boolean",
    )
    return scanned.where(size("ends") > 0)


def _resolve_document_starts(blocks: DataFrame) -> DataFrame:
    """Derive each document's start from the previous document's end, which may be several blocks earlier."""
    n_ends = size("ends").cast("bigint").alias("n_ends")
    summaries = blocks.select(
        "file", "first", n_ends, element_at("ends", -1).alias("last_end")
    )
    cumulative = with_running_totals(
        summaries, ["file", "first"], {"n_through": col("n_ends")}
    )
    prev_ends = cumulative.select(
        "file", col("n_through").alias("n_before"), col("last_end").alias("carried")
    )
    index_offsets = cumulative.select(
        "file", "first", (col("n_through") - col("n_ends")).alias("n_before")
    )
    joined = blocks.join(
        index_offsets.join(prev_ends, ["file", "n_before"], "left"), ["file", "first"]
    )

    def build_document_struct(end, index):
        start = coalesce(get("ends", index - 1), "carried", lit(0))
        return struct(
            (col("n_before") + index).alias("doc_index"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~col("cut_off") | (index < size("ends") - 1)).alias("terminated"),
        )

    documents = joined.select("file", inline(transform("ends", build_document_struct)))
    return documents.select("doc_index", "file", "start", "n_tokens", "terminated")
