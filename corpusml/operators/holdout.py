"""Materialised train/validation splits of labelled data."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from corpusml.functions.sampling import TRAIN, VALID
from corpusml.sources.storage import materialize

MIN_ROWS_PER_TASK = 500
MAX_ROWS_PER_TASK = 200_000
# Scale out to this many tasks before growing any task beyond the minimum row count.
TARGET_TASKS = 8


def repartition_for_training(
    df: DataFrame, key: str, n_rows: int, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Repartition rows evenly, in a deterministic order that depends only on their keys.

    Iterative training waits for the slowest partition in every pass and draws random numbers by
    row position. One upfront shuffle balances the load and removes the dependence on file layout.
    Each task also transfers a full model per pass, so small inputs get few partitions. The partition
    count depends on the row count, not the cluster, so the model is reproducible across clusters.
    """
    min_partitions = min(TARGET_TASKS, n_rows // MIN_ROWS_PER_TASK + 1)
    n_partitions = max(min_partitions, math.ceil(n_rows / max_rows_per_task))
    return df.repartition(n_partitions, key).sortWithinPartitions(xxhash64(key))


@dataclass(frozen=True)
class Holdout:
    """Materialised rows with a binary ``label`` and a split name in ``part``, plus row counts per combination."""

    rows: DataFrame
    key: str
    sizes: Counter

    @classmethod
    def split(
        cls,
        labelled_df: DataFrame,
        key: str,
        split_expr: Column,
        label_col: str = "label",
    ) -> Holdout:
        """Assign rows to splits and materialise them, so cleaning is not recomputed on every training pass."""
        df = materialize(labelled_df.withColumn("part", split_expr))
        counts = df.groupBy("part", label_col).count().collect()
        return cls(df, key, Counter({(part, label): n for part, label, n in counts}))

    @classmethod
    def train_only(
        cls, labelled_df: DataFrame, key: str, label_col: str = "label"
    ) -> Holdout:
        return cls.split(labelled_df, key, lit(TRAIN), label_col)

    def train(self, max_rows_per_task: int = MAX_ROWS_PER_TASK) -> DataFrame:
        return repartition_for_training(
            self.part(TRAIN), self.key, self.size(TRAIN), max_rows_per_task
        )

    def valid(self) -> DataFrame:
        return self.part(VALID)

    def part(self, *split_names: str) -> DataFrame:
        """Return the rows in the given splits, in no particular order."""
        return self.rows.where(col("part").isin(*split_names))

    def size(self, split_name: str) -> int:
        return sum(self._sizes_in(split_name))

    def class_size(self, class_label: object) -> int:
        return sum(n for (_, label), n in self.sizes.items() if label == class_label)

    @property
    def can_train(self) -> bool:
        """Whether the training split contains both classes."""
        return len(self._sizes_in(TRAIN)) == 2

    @property
    def can_validate(self) -> bool:
        """Whether the training and validation splits each contain both classes."""
        return self.can_train and len(self._sizes_in(VALID)) == 2

    def size_columns(self) -> dict[str, Column]:
        sizes = {
            "n_rows": self.sizes.total(),
            "n_train": self.size(TRAIN),
            "n_valid": self.size(VALID),
        }
        return {name: lit(size).cast("bigint") for name, size in sizes.items()}

    def _sizes_in(self, split_name: str) -> list[int]:
        return [n for (part, _), n in self.sizes.items() if part == split_name]
