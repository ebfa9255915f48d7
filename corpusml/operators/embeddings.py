"""Skip-gram word vectors, and document embeddings computed as the mean of the word vectors.

The vectors are stored in a table keyed by word. Each task receives a few blocks of sentences and only the
vectors they need, so no machine holds the full vocabulary and no minimum word frequency is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lead,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusml.functions.sampling import SEED
from corpusml.operators.frames import create_small_dataframe
from corpusml.operators.skip_gram import (
    matrix_to_vectors,
    mean_vectors,
    deserialize_states,
    train_blocks,
    with_mean_states,
)
from corpusml.sources.shipping import ship_library
from corpusml.sources.storage import materialize, scratch_folder, write_table

DIMENSIONS = 500
BLOCK_TOKENS = 2**15
MAX_WAVES = 16

# A wave's blocks are spread over this many teams before any team is assigned a second block.
_USUAL_TEAMS = 4
_MAX_BLOCKS_PER_TEAM = 32
_STATE_SCHEMA = "word string, n bigint, teams array<int>, due int, state binary"

# Larger blocks amortise the cost of fetching each vector over more sentences.
_MIN_EMBEDDING_TOKENS = 2**14
_MAX_EMBEDDING_TOKENS = 2**21
_TARGET_EMBEDDING_BLOCKS = 24
_EMBEDDING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class WordEmbedding:
    """Word vectors for the training vocabulary, stored as a ``(word, n, vector)`` table."""

    vectors: DataFrame
    dimensions: int

    @classmethod
    def fit(
        cls,
        sentences: DataFrame,
        words_col: str,
        key: str,
        dimensions: int = DIMENSIONS,
        seed: int = SEED,
        block_tokens: int = BLOCK_TOKENS,
        max_waves: int = MAX_WAVES,
    ) -> WordEmbedding:
        """Train word vectors for one epoch.

        Sentences are hashed by ``key`` into blocks of about ``block_tokens`` tokens, and the blocks
        are assigned to at most ``max_waves`` sequential rounds (waves). Blocks in a wave train in
        parallel, then each word's results are averaged, weighted by occurrence count. The result is
        independent of file layout and cluster size.

        Vectors are much larger than the text, so they are shuffled as little as possible. A group of
        blocks (a team) shares one task, which fetches and returns each word once. Updated states are
        partitioned by the next wave that uses the word, so intermediate waves skip them.
        """
        spark = sentences.sparkSession
        ship_library(spark)
        input_df = materialize(
            sentences.select(
                xxhash64(key).alias("order"), col(words_col).alias("words")
            )
        )
        input_df = input_df.where(size("words") > 0)
        n_blocks = _count_tokens(input_df) // block_tokens + 1
        n_waves = min(n_blocks, max_waves)
        blocks_per_wave = math.ceil(n_blocks / max_waves)
        n_teams = max(
            min(blocks_per_wave, _USUAL_TEAMS),
            math.ceil(blocks_per_wave / _MAX_BLOCKS_PER_TEAM),
        )
        block_id = _bucket_id(n_blocks, "order")
        team_id = _bucket_id(n_teams, floor(block_id / max_waves))
        blocks_df = input_df.withColumns(
            {"block": block_id, "wave": block_id % max_waves, "team": team_id}
        )
        schedule_df = materialize(_build_word_schedule(blocks_df, n_waves))
        shard_id = _bucket_id(n_teams, xxhash64("word"))
        arrow_schema = to_arrow_schema(StructType.fromDDL(_STATE_SCHEMA))

        def group_by_partition(df: DataFrame, partition_col: str) -> GroupedData:
            return df.repartitionById(n_teams, partition_col).groupBy(partition_col)

        def train_team(team_blocks: pa.Table, word_states: pa.Table) -> pa.Table:
            return train_blocks(team_blocks, word_states, dimensions, seed)

        def merge_states(schedule: pa.Table, trained_states: pa.Table) -> pa.Table:
            return (
                with_mean_states(schedule, trained_states, dimensions)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        def extract_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = deserialize_states(batch["state"], dimensions)[:, :dimensions]
                yield batch.select(["word", "n"]).append_column(
                    "vector", matrix_to_vectors(vectors)
                )

        with scratch_folder(spark, "skip-gram") as folder:
            states_df = create_small_dataframe(spark, [], _STATE_SCHEMA)
            for wave in range(n_waves):
                wave_states_df = states_df.where(col("due") == wave).select(
                    explode("teams").alias("user"), "word", "state"
                )
                cogrouped = group_by_partition(
                    blocks_df.where(col("wave") == wave), "team"
                ).cogroup(group_by_partition(wave_states_df, "user"))
                trained_df = cogrouped.applyInArrow(
                    train_team, "team int, word string, n bigint, state binary"
                )
                grouped_schedule = group_by_partition(
                    schedule_df.where(col("wave") == wave).withColumn(
                        "shard", shard_id
                    ),
                    "shard",
                )
                merged_df = grouped_schedule.cogroup(
                    group_by_partition(
                        trained_df.withColumn("shard", shard_id), "shard"
                    )
                ).applyInArrow(merge_states, _STATE_SCHEMA)
                merged_df.write.parquet(folder, mode="append", partitionBy="due")
                states_df = spark.read.schema(_STATE_SCHEMA).parquet(folder)
            final_states_df = states_df.where(col("due") == n_waves).select(
                "word", "n", "state"
            )
            return cls(
                materialize(
                    final_states_df.mapInArrow(
                        extract_vectors, "word string, n bigint, vector array<float>"
                    )
                ),
                dimensions,
            )

    def save(self, path: str) -> None:
        write_table(
            self.vectors.withMetadata("vector", {"dimensions": self.dimensions}), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordEmbedding:
        vectors = spark.read.parquet(path)
        return cls(vectors, vectors.schema["vector"].metadata["dimensions"])

    def embed(self, docs: DataFrame, words_col: str, key: str) -> DataFrame:
        """Add ``features``: the sum of the ``n_known`` in-vocabulary word vectors divided by the total word count.

        Output partitions are balanced. Partitioning and row order are independent of the file layout.
        """
        ship_library(docs.sparkSession)
        dimensions = self.dimensions
        tokens = coalesce(words_col, array()).alias("words")
        input_df = materialize(
            docs.select(xxhash64(key).alias("order"), tokens, struct("*").alias("row"))
        )
        n_tokens = _count_tokens(input_df)
        min_blocks = min(
            _TARGET_EMBEDDING_BLOCKS, n_tokens // _MIN_EMBEDDING_TOKENS + 1
        )
        n_blocks = max(min_blocks, math.ceil(n_tokens / _MAX_EMBEDDING_TOKENS))
        blocks_df = input_df.withColumn("block", _bucket_id(n_blocks, "order"))
        block_words_df = blocks_df.select(
            "block", explode("words").alias("word")
        ).distinct()
        combined_df = blocks_df.unionByName(
            block_words_df.join(self.vectors.drop("n"), "word"),
            allowMissingColumns=True,
        )

        def embed_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if block := list(batches):
                yield from _embed_block(pa.Table.from_batches(block), dimensions)

        schema = StructType(
            [
                input_df.schema["row"],
                *StructType.fromDDL("mean array<double>, n_known int"),
            ]
        )
        embedded_df = combined_df.repartitionById(n_blocks, "block").mapInArrow(
            embed_partition, schema
        )
        return embedded_df.select(
            "row.*", array_to_vector("mean").alias("features"), "n_known"
        )


def _count_tokens(sentences: DataFrame) -> int:
    """Return the total token count, counting an empty sentence as one token."""
    return sentences.agg(F.sum(greatest(size("words"), lit(1)))).first()[0] or 0


def _bucket_id(n_buckets: int, value: Column | str) -> Column:
    return pmod(value, lit(n_buckets)).cast("int")


def _build_word_schedule(blocks_df: DataFrame, n_waves: int) -> DataFrame:
    """For each ``word`` and ``wave``, return the next wave (``due``) and its ``teams`` that use the word.

    ``due`` is ``n_waves`` after a word's last use. ``n`` is the word's count across all waves.
    """
    team_counts_df = (
        blocks_df.select("wave", "team", explode("words").alias("word"))
        .groupBy("word", "wave", "team")
        .count()
    )
    wave_counts_df = team_counts_df.groupBy("word", "wave").agg(
        F.sum("count").alias("n"), collect_list("team").alias("teams")
    )
    word_window = Window.partitionBy("word")
    return wave_counts_df.select(
        "word",
        "wave",
        F.sum("n").over(word_window).alias("n"),
        lead("teams").over(word_window.orderBy("wave")).alias("teams"),
        lead("wave", 1, n_waves).over(word_window.orderBy("wave")).alias("due"),
    )


def _embed_block(block: pa.Table, dimensions: int) -> Iterator[pa.RecordBatch]:
    """Embed the sentences in a block of sentence and word vector rows. Output is batched because its rows are wide."""
    vocabulary = block.select(["word", "vector"]).drop_null().combine_chunks()
    sentences = (
        block.select(["order", "words", "row"])
        .filter(block["order"].is_valid())
        .sort_by("order")
    )
    for batch in sentences.to_batches(_EMBEDDING_BATCH_SIZE):
        means, n_known = mean_vectors(
            pa.Table.from_batches([batch]), vocabulary, dimensions
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "mean": matrix_to_vectors(means),
                "n_known": n_known.astype("int32"),
            }
        )
