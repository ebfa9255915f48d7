"""Helpers for running vectorised Python on bounded-size batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusml.llm.arrays import slice_by_weight, to_numpy
from corpusml.sources.shipping import ship_library

# Bytes of text per chunk, small enough for the derived arrays to fit in the CPU caches.
CHUNK_BYTES = 2**19

Columns = Sequence[np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield columns in ``schema`` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Call ``func(**row)`` for each row, where a row describes a large unit of work such as a file to read."""
    return map_partitions(
        df,
        lambda batches: (func(**row) for batch in batches for row in batch.to_pylist()),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, sized by the byte length of the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps each text to a struct, calling ``func`` per chunk to compute the fields."""
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        results = [
            _to_record_batch(func(chunk["text"]), arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(process_batch, spark_schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of at most ``chunk_bytes`` of text. An oversized text is not split."""
    for batch in batches:
        sizes = to_numpy(pc.binary_length(batch["text"]).fill_null(0))
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(sizes, chunk_bytes)
        )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, which most operators read. Dropping other columns avoids name collisions."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
