"""Joins between skewed data, such as tokens, and a lookup table with unique keys."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from corpusml.sources.storage import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 100_000


class LookupJoin:
    """A many-to-one join that handles skewed join keys.

    The lookup table is broadcast if its estimated size is small enough. Otherwise a salted shuffle
    join is used: each hot key's rows are spread over a number of salts proportional to their count,
    and the matching lookup row is replicated for each salt.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self._table = table.withColumnRenamed(key, "_key")
        self._max_broadcast_bytes = max_broadcast_bytes
        self._rows_per_salt = rows_per_salt

    def attach(self, df: DataFrame, on: str, how: str = "left") -> DataFrame:
        """Join the lookup table's non-key columns to ``df``, using column ``on`` as the join key."""
        keyed_df = df.withColumn("_key", col(on))
        if self._fits_broadcast:
            return keyed_df.join(broadcast(self._table), "_key", how).drop("_key")

        hot_keys_df = broadcast(self._hot_keys(keyed_df))
        n_salts = coalesce("_n_salts", lit(1))

        def add_salt(side_df: DataFrame, salt) -> DataFrame:
            joined_df = side_df.join(
                hot_keys_df, xxhash64("_key") == col("_key_hash"), "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_key_hash", "_n_salts")

        salted_df = add_salt(keyed_df, pmod(xxhash64(*df.columns), n_salts))
        replicated_df = add_salt(self._table, explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_df, ["_key", "_salt"], how).drop(
            "_key", "_salt"
        )

    @cached_property
    def _fits_broadcast(self) -> bool:
        size_bytes = self._table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        return (size_bytes or 0) <= self._max_broadcast_bytes

    def _hot_keys(self, keyed_df: DataFrame) -> DataFrame:
        """Return the hash and salt count of each key that needs salting.

        Each such key accounts for over ``1 / MAX_SALTED_KEYS`` of the rows, which bounds the result size.
        """
        counts_df = materialize(
            keyed_df.groupBy(xxhash64("_key").alias("_key_hash")).count()
        )
        n_rows = counts_df.agg(F.sum("count")).first()[0] or 0
        rows_per_salt = max(self._rows_per_salt, n_rows / MAX_SALTED_KEYS)
        return counts_df.where(col("count") > rows_per_salt).select(
            "_key_hash", ceil(col("count") / rows_per_salt).alias("_n_salts")
        )
