"""Grouped operations for skewed data, where one group may hold a large share of the table.

For pairwise comparison, a bucket is split into blocks of bounded size, and each pair of blocks
to compare becomes a tile. Tiles are distributed across tasks, so no task has to hold a whole bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from corpusml.llm.arrays import (
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
    to_numpy,
)
from corpusml.llm.tasks import Columns, map_partitions

BLOCK_ROWS = 512
TILE_KEYS = ("bucket", "low", "high")

_GROUP_BATCH_BYTES = 2**22
_PAIR_BATCH_SIZE = 2**15


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per join key.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle.
    Passing the aggregate through a generator hides its partitioning, which forces a new shuffle.
    """
    return df.join(aggregate_df.select(inline(array(struct("*")))), on, how)


def first_row_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the first row for each key. Each task drops its lower-ranked rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return (
        df.select(struct("*").alias("row"), row_number.alias("place"))
        .where("place = 1")
        .select("row.*")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. Small groups are batched into a single call."""
    return map_contiguous_groups(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by), keys, func, schema
    )


def map_contiguous_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups` without the shuffle, for groups that are already contiguous within a partition."""
    return map_partitions(
        df, lambda batches: map(func, _rebatch_by_group(batches, keys)), schema
    )


def replicate_to_tiles(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replicate each bucket member to the tiles that need it, adding ``block``, ``low`` and ``high``.

    Active members must be compared with all others, while passive-passive pairs can be skipped. ``members``
    has ``bucket``, ``id``, ``is_active``, and the bucket's ``n_active`` and ``n_passive``.
    """
    fits_one_block = col("n_active") + col("n_passive") <= block_rows
    n_active_blocks = ceil(col("n_active") / block_rows)
    n_passive_blocks = when(fits_one_block, 0).otherwise(
        ceil(col("n_passive") / block_rows)
    )
    in_active_block = col("is_active") | fits_one_block
    id_hash = xxhash64("id")
    block = when(in_active_block, pmod(id_hash, n_active_blocks))
    block = block.otherwise(n_active_blocks + pmod(id_hash, n_passive_blocks))
    n_replicas = n_active_blocks + when(in_active_block, n_passive_blocks).otherwise(0)
    assigned = members.withColumn("block", block)
    return with_tile(
        assigned.withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
    )


def with_tile(df: DataFrame) -> DataFrame:
    """Add the ``low`` and ``high`` keys of the tile that compares ``block`` with the block ``other``."""
    tile_columns = {"low": least("block", "other"), "high": greatest("block", "other")}
    return df.withColumns(tile_columns).drop("other", "n_active", "n_passive")


def map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, sorted as :func:`iter_tile_pairs` expects."""
    return map_groups(tiles, TILE_KEYS, func, schema, ["block", desc("is_active")])


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in these tiles, in batches of bounded size."""
    bucket, low, high, block, is_active = (
        to_numpy(tiles[name]) for name in (*TILE_KEYS, "block", "is_active")
    )
    tile_ends, block_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            find_run_offsets(bucket, low, high),
            find_run_offsets(bucket, low, high, block),
        )
    )
    row_indices = np.arange(len(tiles))
    right_starts = np.where(low == high, row_indices + 1, block_ends)
    n_pairs = (tile_ends - right_starts) * is_active
    for chunk in slice_by_weight(n_pairs, _PAIR_BATCH_SIZE):
        yield np.repeat(row_indices[chunk], n_pairs[chunk]), concat_ranges(
            right_starts[chunk], n_pairs[chunk]
        )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input at group boundaries, into batches of about ``_GROUP_BATCH_BYTES``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(*(to_numpy(rows[key]) for key in keys))
        *complete_slices, last_slice = slice_by_weight(
            np.diff(offsets), _GROUP_BATCH_BYTES * len(rows) // rows.nbytes
        )
        yield from (
            rows[offsets[group_slice.start] : offsets[group_slice.stop]]
            for group_slice in complete_slices
        )
        pending = [rows[offsets[last_slice.start] :]]
    yield from pending
