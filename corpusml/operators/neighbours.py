"""Exact k-nearest-neighbour search over word vectors, by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from corpusml.operators.skip_gram import vectors_to_matrix
from corpusml.sources.shipping import ship_library
from corpusml.sources.storage import materialize

BLOCK_WORDS = 8192

_QUERY_BATCH_SIZE = 512


def with_nearest_words(
    vectors: DataFrame, n_neighbours: int, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add ``neighbours`` and ``similarities``, nearest first, to a materialised table of ``word`` and ``vector``.

    The vocabulary is materialised once, in blocks. Each task multiplies a query block by a candidate block
    and emits only the top k per query. This bounds memory and avoids both creating a row for every pair
    and shuffling vectors to each block they are compared with. The cost is quadratic in the vocabulary
    size but independent of the corpus size. Vectors must be non-zero.
    """
    ship_library(vectors.sparkSession)
    n_blocks = vectors.count() // block_words + 1
    block_id = pmod(xxhash64("word"), lit(n_blocks)).cast("int")
    by_block = (
        vectors.withColumn("block", block_id)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
    )
    blocks = materialize(
        by_block.agg(collect_list(struct("word", "vector"))).drop("block")
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns):
                queries, candidates = (
                    pa.Table.from_struct_array(block.values) for block in tile
                )
                yield from _top_k_in_tile(
                    queries, candidates, n_neighbours
                ).to_batches()

    tiles = blocks.toDF("asking").crossJoin(
        blocks.toDF("offered").hint("shuffle_replicate_nl")
    )
    matches = tiles.mapInArrow(
        search_tiles, "word string, neighbour string, similarity double"
    )
    rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("similarity"), "neighbour")
    )
    top_k = (
        matches.withColumn("rank", rank)
        .where(col("rank") <= n_neighbours)
        .groupBy("word")
    )
    ranked = top_k.agg(
        sort_array(collect_list(struct("rank", "neighbour", "similarity"))).alias(
            "best"
        )
    )
    return vectors.join(ranked, "word", "left").select(
        *vectors.columns,
        coalesce("best.neighbour", array()).alias("neighbours"),
        coalesce("best.similarity", array()).alias("similarities"),
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, n_neighbours: int
) -> pa.Table:
    # Keep one extra candidate, because a word may match itself.
    k = min(n_neighbours + 1, len(candidates))
    top_indices = np.zeros((len(queries), k), np.int64)
    cosines = np.zeros((len(queries), k))
    if top_indices.size:
        query_matrix = _units(queries["vector"])
        candidate_matrix = _units(candidates["vector"])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            dot_products = query_matrix[batch] @ candidate_matrix.T
            top_indices[batch] = np.argpartition(dot_products, -k, axis=1)[:, -k:]
            cosines[batch] = np.take_along_axis(
                dot_products, top_indices[batch], axis=1
            )
    words = queries["word"].take(np.repeat(np.arange(len(queries)), k))
    pairs = {
        "word": words,
        "neighbour": candidates["word"].take(top_indices.ravel()),
        "similarity": cosines.ravel(),
    }
    return pa.table(pairs).filter(pc.not_equal(pairs["word"], pairs["neighbour"]))


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = vectors_to_matrix(vectors, len(vectors[0]))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
