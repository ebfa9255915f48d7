"""Cluster near-duplicate embeddings: generate candidates with lattice LSH, then verify by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    lit,
    posexplode,
    when,
    xxhash64,
)

from corpusml.llm.arrays import from_matrix, to_matrix, to_numpy
from corpusml.llm.components import connected_components, union_sets
from corpusml.llm.groups import (
    BLOCK_ROWS,
    first_row_per_key,
    replicate_to_tiles,
    join_aggregate,
    map_tiles,
    iter_tile_pairs,
)
from corpusml.llm.lattice import LatticeHash
from corpusml.llm.tasks import Columns, map_partitions
from corpusml.sources.storage import (
    repartition_summary,
    materialize,
    materialize_summary,
)

COSINE_THRESHOLD = 0.95

_HASH_BATCH_SIZE = 64
_COMPONENTS_PER_BATCH = 2**20
# A matrix multiplication computes about this many similarities in the time it takes to gather one pair's vectors.
_MATMUL_SPEEDUP = 16


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    lattice: LatticeHash = LatticeHash(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row of ``(vec_id, n_links, component_id, kept)`` per vector in ``(vec_id, embedding)``.

    Two vectors are linked if one hashes to a cell that the other hashes to or probes, and their
    double-precision cosine similarity is at least ``threshold``. ``component_id`` is the smallest id in
    the connected component, and that vector is marked ``kept``. Identical vectors are deduplicated by a
    128-bit digest and hashed once. Links are counted within bounded tiles, without materializing an edge list.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor are
    vectors of different dimensions. Duplicate ids resolve to the valid vector with the smallest
    digest. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vector = col("embedding")
    digest = when(
        _is_finite_nonzero(vector), array(xxhash64(vector), xxhash64(lit(1), vector))
    )
    columns = (
        col("vec_id").cast("bigint").alias("id"),
        digest.alias("digest"),
        vector.alias("vector"),
    )
    df = embeddings.select(*columns).dropna(subset="id")
    digests = materialize_summary(
        first_row_per_key(df.drop("vector"), "id", asc_nulls_last("digest"))
    )
    digest_groups = digests.dropna().groupBy("digest")
    copy_counts = materialize_summary(
        digest_groups.agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    )
    distinct = (
        df.join(copy_counts, ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .drop("digest")
    )

    schema = f"id bigint, n_copies bigint, vector {df.schema['vector'].dataType.simpleString()}, cells array<bigint>"
    hashed = materialize(
        map_partitions(
            repartition_summary(distinct),
            partial(_hash_embeddings, lattice, threshold),
            schema,
        )
    )
    tiles = _build_tiles(hashed, lattice, block_rows).join(hashed.drop("cells"), "id")
    link_vectors = partial(_link_similar_vectors, lattice, threshold)
    linked = materialize_summary(
        map_tiles(tiles, link_vectors, "id bigint, parent bigint, n_links bigint")
    )

    degrees = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    by_digest = (
        copy_counts.join(degrees, "id", "left")
        .join(connected_components(linked), "id", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "id")
    return digests.join(by_digest, "digest", "left").select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = to_numpy(batch["vector"].value_lengths())
    return (batch.filter(lengths == length) for length in np.unique(lengths))


def _units(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, in double precision."""
    matrix = to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_embeddings(
    lattice: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for rows in _split_by_dimension(batch):
            chunks = (
                rows["vector"][i : i + _HASH_BATCH_SIZE]
                for i in range(0, len(rows), _HASH_BATCH_SIZE)
            )
            cells = np.concatenate(
                [lattice.cells(_units(chunk), threshold) for chunk in chunks]
            )
            yield rows["id"], rows["n_copies"], rows["vector"], from_matrix(
                cells.reshape(len(rows), -1)
            )


def _build_tiles(hashed: DataFrame, lattice: LatticeHash, block_rows: int) -> DataFrame:
    """Build tiles for cells with a candidate pair. Two vectors that only probe a cell are not compared there."""
    entries = hashed.select("id", posexplode("cells").alias("place", "bucket"))
    members = entries.select(
        "id", "bucket", (col("place") % (1 + lattice.n_probes) == 0).alias("is_active")
    )
    bucket_sizes = members.groupBy("bucket").agg(
        count_if("is_active").alias("n_active"),
        count_if(~col("is_active")).alias("n_passive"),
    )
    candidate_buckets = bucket_sizes.where("n_active > 0 AND n_active + n_passive > 1")
    return replicate_to_tiles(
        join_aggregate(members, candidate_buckets, "bucket"), block_rows
    )


def _link_similar_vectors(
    lattice: LatticeHash, threshold: float, tiles: pa.RecordBatch
) -> Columns:
    """Return the id, union-find parent and link count of each vector that has links in these tiles."""
    results = []
    for rows in _split_by_dimension(tiles):
        ids, n_copies, buckets = (
            to_numpy(rows[name]) for name in ("id", "n_copies", "bucket")
        )
        unit_vectors = _units(rows["vector"])
        deduplicator = _PairDeduplicator(lattice, threshold, unit_vectors)
        roots = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        for left, right in iter_tile_pairs(rows):
            matches = np.stack([left, right])[
                :, _compute_cosine_similarities(unit_vectors, left, right) >= threshold
            ]
            links = matches[:, deduplicator.first(*matches) == buckets[matches[0]]]
            np.add.at(n_links, links.ravel(), n_copies[links[::-1].ravel()])
            roots = union_sets(roots, *links)
        results.append(np.stack([ids, ids[roots], n_links])[:, n_links > 0])
    return list(np.hstack(results))


def _compute_cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity, using one matrix multiplication if the pairs form a dense block."""
    if len(left) and (np.ptp(left) + 1) * (np.ptp(right) + 1) <= _MATMUL_SPEEDUP * len(
        left
    ):
        similarities = (
            unit_vectors[left.min() : left.max() + 1]
            @ unit_vectors[right.min() : right.max() + 1].T
        )
        return similarities[left - left.min(), right - right.min()]
    pairs = np.stack([left, right])
    chunks = np.array_split(
        pairs, pairs.size * unit_vectors.shape[1] // _COMPONENTS_PER_BATCH + 1, axis=1
    )
    return np.concatenate([np.vecdot(*unit_vectors[chunk]) for chunk in chunks])


class _PairDeduplicator:
    """Assigns each pair a canonical cell, so that a pair that collides in several cells is counted once.

    A vector's cell keys can be larger than the vector itself, so tiles do not include them. They are
    recomputed lazily, one hash table at a time, and similar pairs rarely need more than the first few.
    """

    def __init__(
        self, lattice: LatticeHash, threshold: float, unit_vectors: np.ndarray
    ):
        self._lattice = lattice
        self._threshold = threshold
        self._units = unit_vectors
        self._cells = np.zeros(
            (lattice.n_tables, 1 + lattice.n_probes, len(unit_vectors)), np.int64
        )
        self._is_known = np.zeros((lattice.n_tables, len(unit_vectors)), bool)

    def first(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's smallest colliding cell key from the first hash table in which it collides."""
        canonical_cells = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        no_collision = np.iinfo(np.int64).max
        for table in range(self._lattice.n_tables):
            left_cells = self._cells_of(left[pending], table)
            right_cells = self._cells_of(right[pending], table)
            left_collisions = np.where(
                (right_cells == left_cells[0]).any(axis=0), left_cells[0], no_collision
            )
            right_collisions = np.where(
                (left_cells == right_cells[0]).any(axis=0), right_cells[0], no_collision
            )
            canonical_cells[pending] = np.minimum(left_collisions, right_collisions)
            pending = pending[canonical_cells[pending] == no_collision]
        return canonical_cells

    def _cells_of(self, row_indices: np.ndarray, table: int) -> np.ndarray:
        uncached = np.unique(row_indices[~self._is_known[table, row_indices]])
        if len(uncached):
            cells = self._lattice.cells(
                self._units[uncached], self._threshold, slice(table, table + 1)
            )
            self._cells[table][:, uncached] = cells[:, 0].T
            self._is_known[table, uncached] = True
        return self._cells[table].take(row_indices, axis=1)
