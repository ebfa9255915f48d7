"""Pack tokenized documents into fixed-capacity training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from corpusml.llm.arrays import to_binary_array, concat_ranges
from corpusml.llm.bin_patterns import plan_bins
from corpusml.llm.tasks import Columns, select_id_and_text, map_texts
from corpusml.llm.tokens import ENCODING_BYTES, Encoder
from corpusml.operators.frames import create_small_dataframe
from corpusml.operators.ordering import with_row_index
from corpusml.sources.storage import materialize

CAPACITY = 2048

_PIECE_NUMBER_COLUMN = "_piece_number"
_SLOT_SCHEMA = "length bigint, first bigint, stop bigint, repeats bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_split(
    documents: DataFrame, encoder: Encoder, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only the documents that exceed ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``start`` is the piece's token offset in the
    document and ``ids`` holds ``TOKEN_DTYPE`` values as bytes. A null text is treated as empty and
    produces one single-token piece. Duplicate rows and null document ids are processed like any
    others. Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = encoder.encode(batch["text"], eos_id)
        n_pieces = (np.diff(doc_offsets) + capacity - 1) // capacity
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        offsets = np.append(doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids))
        doc_ids = batch["doc_id"].take(doc_idx)
        return (
            doc_ids,
            piece_idx,
            piece_idx * capacity,
            np.diff(offsets),
            to_binary_array(token_ids, offsets),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        select_id_and_text(documents), tokenize_batch, schema, ENCODING_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that pieces are contiguous in each sequence.

    The whole table is solved as one bin packing problem, using dominance reduction and then best fit.
    Only the ``length`` histogram is collected to the driver, and the size of the broadcast plan is
    also bounded by the capacity. Each piece's slot is derived from its rank among pieces of equal length.

    Ties in length are broken by ``key``, and duplicate rows each get their own slot. All columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Both are null
    for pieces with a null or non-positive length. Raises ``ValueError`` if a piece exceeds ``capacity``.
    """
    sort_cols = [col("length").cast("bigint"), struct(*key).alias("key")]
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            *sort_cols, struct("*").alias("row")
        )
    )
    capped_length = least("length", lit(capacity + 1))
    histogram = dict(
        materialized.where(col("length") > 0).groupBy(capped_length).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )

    ranked = with_row_index(
        materialized, [col("length").desc_nulls_last(), "key"], "position"
    ).alias("ranked")
    slots = create_small_dataframe(
        pieces.sparkSession, _plan_slots(histogram, capacity), _SLOT_SCHEMA
    ).alias("slots")
    join_condition = expr(
        "ranked.length = slots.length AND position >= first AND position < stop"
    )
    return ranked.join(broadcast(slots), join_condition, "left").select(
        "row.*",
        expr("first_sequence + (position - first) div repeats").alias("sequence_id"),
        expr("first_offset + (position - first) % repeats * slots.length").alias(
            "offset"
        ),
    )


def pack_with_ids(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Like :func:`pack`, but rank without the large ``ids`` column so it is materialized and shuffled only once."""
    indexed = materialize(
        pieces.withColumn(_PIECE_NUMBER_COLUMN, monotonically_increasing_id())
    )
    return (
        pack(indexed.drop("ids"), capacity)
        .join(indexed.select(_PIECE_NUMBER_COLUMN, "ids"), _PIECE_NUMBER_COLUMN)
        .drop(_PIECE_NUMBER_COLUMN)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, doc_ids, lengths, ids)`` training rows."""
    piece = struct("offset", "doc_id", "length", "ids")
    assigned = packed.where(col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that map ranges of pieces, ranked longest first, to sequence slots."""
    lengths = sorted(histogram, reverse=True)
    next_position = dict(
        zip(
            lengths,
            accumulate((histogram[n] for n in lengths), initial=0),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, repeats in pattern:
            first_position = next_position[length]
            next_position[length] += n_bins * repeats
            yield length, first_position, next_position[
                length
            ], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += n_bins
