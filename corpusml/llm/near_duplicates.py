"""Near-duplicate detection with MinHash LSH, b-bit signature filtering and exact Jaccard verification.

Large duplicate clusters are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated.
2. Each document that shares an LSH bucket is compared with one hub, the most central document in
   its buckets. This resolves a cluster of near duplicates with one comparison per member.
3. Members that remain unconnected are compared with the rest of their bucket, tile by tile.
   No edge is lost, and only pairs just below the threshold cost more than linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    struct,
    xxhash64,
)

from corpusml.llm.arrays import (
    to_binary_array,
    from_matrix,
    find_run_offsets,
    to_matrix,
    to_numpy,
)
from corpusml.llm.components import EDGE_SCHEMA, connected_components, union_sets
from corpusml.llm.groups import (
    BLOCK_ROWS,
    first_row_per_key,
    replicate_to_tiles,
    join_aggregate,
    map_tiles,
    iter_tile_pairs,
    with_tile,
)
from corpusml.llm.signatures import MinHash, ShingleSets
from corpusml.llm.tasks import Columns, select_id_and_text, map_texts
from corpusml.sources.storage import materialize, materialize_summary

# When sizing a block of texts, each document counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1024
# Each additional tile for a hub replicates only the hub's text, so these tiles can be small.
_FOLLOWERS_PER_TILE = 32

_SKETCH_SCHEMA = "id bigint, text_hash bigint, n_shingles bigint, digest binary, signature array<bigint>, bands array<bigint>"


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near duplicates and return one ``(doc_id, n_shingles, component_id, kept)`` row per document.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    Texts are never truncated. Null, empty and blank texts match nothing. Rows with the same id are
    deduplicated, keeping the text with the smallest hash. Rows with a null id are dropped, and other
    columns are ignored.
    """
    texts = (
        select_id_and_text(documents)
        .where(col("doc_id").isNotNull())
        .toDF("id", "text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    raw_sketches = map_texts(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    sketches = materialize(_deduplicate_by_id(raw_sketches, "id", documents))

    non_empty = sketches.where(col("n_shingles") > 0)
    representatives = materialize_summary(
        non_empty.groupBy("digest").agg(F.min("id").alias("id"))
    )
    collisions = _find_shared_buckets(
        sketches.select("id", "bands").join(representatives, "id", "left_semi")
    )
    enriched = collisions.join(
        sketches.select("id", "n_shingles", "signature"), "id"
    ).join(texts, "id")
    candidates = materialize(_deduplicate_by_id(enriched, "id", documents))

    hub_edges = _verify_tiles(
        _build_hub_tiles(candidates, min(block_rows, _FOLLOWERS_PER_TILE)),
        candidates,
        minhash,
    )
    cross_edges = _verify_tiles(
        _build_cross_star_tiles(candidates, hub_edges, minhash, block_rows),
        candidates,
        minhash,
    )
    components = representatives.join(
        connected_components(hub_edges.union(cross_edges)), "id", "left"
    )
    digest_components = components.select(
        "digest", coalesce("component_id", "id").alias("component_id")
    )
    component_id = coalesce("component_id", "id")
    return sketches.join(digest_components, "digest", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with all its columns. Rows with a null id are all kept."""
    kept_ids = find_near_duplicates(documents, minhash).where("kept").select("doc_id")
    deduped = _deduplicate_by_id(
        documents.join(kept_ids, "doc_id", "left_semi"),
        "doc_id",
        documents,
        xxhash64("text"),
    )
    return documents.where(col("doc_id").isNull()).unionByName(deduped)


def _deduplicate_by_id(
    df: DataFrame, key: str, documents: DataFrame, text_hash: Column | str = "text_hash"
) -> DataFrame:
    """Keep the row with the smallest text hash per id, in at most as many partitions as ``documents``."""
    return first_row_per_key(df, key, text_hash).coalesce(
        max(documents.rdd.getNumPartitions(), 1)
    )


def _compute_sketches(minhash: MinHash, chunk: pa.RecordBatch) -> Columns:
    shingles = ShingleSets.of(chunk["text"], minhash.shingle_words)
    minima = minhash.minima(shingles)
    digests = to_binary_array(shingles.digests().ravel(), 2 * np.arange(len(chunk) + 1))
    signatures = from_matrix(minhash.signatures(minima))
    bands = from_matrix(minhash.band_keys(minima))
    return chunk["id"], chunk["text_hash"], shingles.sizes, digests, signatures, bands


def _find_shared_buckets(doc_bands: DataFrame) -> DataFrame:
    """Return ``(id, buckets, hub)`` for each document that shares an LSH bucket with another."""
    entries = doc_bands.select("id", explode("bands").alias("bucket"))
    shared = join_aggregate(
        entries, entries.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    buckets = collect_list("bucket").alias("buckets")
    collisions = materialize_summary(
        shared.groupBy("id").agg(F.sum("count").alias("centrality"), buckets)
    )
    members = collisions.select("id", "centrality", explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        min_by("id", struct(-col("centrality"), "id")).alias("hub")
    )
    most_common_hub = mode("hub", deterministic=True).alias("hub")
    return (
        join_aggregate(members, hubs, "bucket")
        .groupBy("id")
        .agg(buckets, most_common_hub)
    )


def _with_cell(df: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Add a salted ``cell`` key that splits each group into cells of roughly one block of text."""
    weighted_rows = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_ROW))
    sized = join_aggregate(
        df,
        df.groupBy(keys).agg(ceil(weighted_rows / block_rows).alias("n_cells")),
        keys,
    )
    return sized.withColumn("cell", xxhash64(*keys, pmod(xxhash64("id"), "n_cells")))


def _build_hub_tiles(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that each pair a hub with one cell of the documents assigned to it."""
    members = candidates.where("id != hub").select("id", "hub", "n_shingles")
    assignments = _with_cell(members, ["hub"], block_rows).withColumn(
        "id", explode(array("id", "hub"))
    )
    block_cols = (lit(0).alias(name) for name in ("low", "high", "block"))
    is_hub = (col("id") == col("hub")).alias("is_active")
    tiles = assignments.select(
        "id", col("id").alias("label"), col("cell").alias("bucket"), is_hub, *block_cols
    )
    return tiles.distinct()


def _build_cross_star_tiles(
    candidates: DataFrame, hub_edges: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Build tiles for documents that may have a match outside their star.

    A star is a hub and its verified matches, identified by ``label``. Buckets are filtered on
    signatures alone. Remaining pairs are recorded by the other document's cell rather than its id,
    so a text is shuffled to each cell only once, however many bands and pairs need it there.
    """
    label = coalesce("parent", "id")
    with_parent = candidates.drop("text").join(hub_edges, "id", "left")
    labelled = materialize_summary(
        with_parent.withColumns({"label": label, "is_settled": label == col("hub")})
    )
    members = _with_cell(labelled, ["hub", "is_settled"], block_rows).select(
        "id",
        "label",
        "cell",
        "n_shingles",
        "signature",
        explode("buckets").alias("bucket"),
    )
    star_sizes = (
        labelled.select("label", explode("buckets").alias("bucket"))
        .groupBy("bucket", "label")
        .count()
    )
    bucket_stats = star_sizes.groupBy("bucket").agg(
        max_by("label", "count").alias("largest_star"),
        F.max("count").alias("n_passive"),
        (F.sum("count") - F.max("count")).alias("n_active"),
    )
    unresolved = join_aggregate(members, bucket_stats.where("n_active > 0"), "bucket")
    tiles = replicate_to_tiles(
        unresolved.withColumn("is_active", col("label") != col("largest_star")),
        block_rows,
    )
    assignments = map_tiles(
        tiles,
        partial(_filter_candidates, minhash),
        "id bigint, label bigint, block bigint, other bigint",
    )
    return with_tile(assignments.distinct()).withColumns(
        {"bucket": lit(0), "is_active": lit(True)}
    )


def _verify_tiles(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    with_texts = tiles.join(
        candidates.select("id", "n_shingles", "signature", "text"), "id"
    )
    return materialize_summary(
        map_tiles(with_texts, partial(_verify_pairs, minhash), EDGE_SCHEMA)
    )


def _iter_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs from different stars that pass the set size and signature filters."""
    labels = to_numpy(tiles["label"])
    sizes = to_numpy(tiles["n_shingles"])
    signatures = to_matrix(tiles["signature"])
    for left, right in iter_tile_pairs(tiles):
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        is_eligible = (labels[left] != labels[right]) & minhash.is_similar(
            smaller, larger
        )
        left = left[is_eligible]
        right = right[is_eligible]
        estimates = minhash.estimate(
            signatures.take(left, axis=0), signatures.take(right, axis=0)
        )
        is_candidate = estimates >= minhash.least_estimate
        yield left[is_candidate], right[is_candidate]


def _filter_candidates(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    """Return one row per document for each cell that contains a candidate match for it."""
    cells, cell_indices = np.unique(to_numpy(tiles["cell"]), return_inverse=True)
    row_cell_keys = [
        np.unique(
            np.concatenate([left, right]) * len(cells)
            + cell_indices[np.concatenate([right, left])]
        )
        for left, right in _iter_candidate_pairs(minhash, tiles)
    ]
    row_indices, target_indices = np.divmod(
        np.unique(np.concatenate(row_cell_keys)), len(cells)
    )
    return (
        *(tiles[name].take(row_indices) for name in ("id", "label", "cell")),
        cells[target_indices],
    )


def _verify_pairs(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    """Verify candidate pairs by exact Jaccard similarity and return the edges that merge components."""
    shingles = ShingleSets.of(tiles["text"], minhash.shingle_words)
    _, first_rows, label_indices = np.unique(
        to_numpy(tiles["label"]), return_index=True, return_inverse=True
    )
    roots, edges = first_rows[label_indices], []
    for left, right in _iter_candidate_pairs(minhash, tiles):
        for start, stop in pairwise(find_run_offsets(left)):
            source, targets = left[start], right[start:stop]
            targets = targets[roots[targets] != roots[source]]
            n_shared = shingles.intersections(source, targets)
            targets = targets[
                minhash.is_similar(
                    n_shared,
                    shingles.sizes[source] + shingles.sizes[targets] - n_shared,
                )
            ]
            if len(targets):
                targets = targets[np.unique(roots[targets], return_index=True)[1]]
                edges += [(target, source) for target in targets]
                roots = union_sets(roots, targets, np.full_like(targets, source))
    return list(to_numpy(tiles["id"])[np.array(edges, np.int64).reshape(-1, 2)].T)
