"""Incremental secret scanning of file histories, using only DataFrame operations.

Each file version is a blob addressed by the SHA-256 of its content. A ledger records the rule versions
applied to each blob and their findings. A run scans only the missing (blob, rule version) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from corpusml.llm.groups import join_aggregate
from corpusml.llm.secret_rules import DEFAULT_RULES, Rule
from corpusml.operators.frames import create_small_dataframe
from corpusml.sources.storage import (
    FileSystem,
    repartition_summary,
    materialize,
    materialize_summary,
)

# If most file versions are already scanned, broadcast 8-byte keys for up to this many pending blobs,
# so that only their text is shuffled.
MAX_BROADCAST_BLOBS = 2_000_000

_SCHEMA = (
    "blob string, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)


class SecretLedger:
    """An append-only Parquet table of scan results. It stores offsets, never the secrets themselves.

    Each row is self-contained and duplicate rows are harmless, so an interrupted run needs no
    cleanup: the next run scans whatever is missing.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("A ledger needs at least one rule")
        self._spark = spark
        self._path = path
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one ``(blob, rule_versions, findings)`` row per recorded blob scan."""
        if not FileSystem(self._spark, self._path).exists(self._path):
            return create_small_dataframe(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(self._path)

    def scan(
        self, file_versions: DataFrame, max_broadcast_blobs: int = MAX_BROADCAST_BLOBS
    ) -> DataFrame:
        """Update the ledger and return the input rows with ``text`` replaced by ``blob`` and ``spans``.

        Other columns, such as path and revision, pass through, but existing ``blob`` and ``spans``
        columns are overwritten. Duplicate rows are preserved. ``spans`` are ``(kind, start, end)`` in
        code points with an exclusive end, sorted by start and then by rule. Only findings from the
        current rules are returned. Texts are never truncated, and a null text is treated as empty.
        """
        text = coalesce(col("text").cast("string"), lit(""))
        hashed = file_versions.drop("spans").withColumns(
            {"text": text, "blob": sha2(text, 256)}
        )
        metadata = materialize(hashed.drop("text"))
        pending = materialize_summary(
            self._unscanned(metadata.select("blob").distinct())
        )
        if n_pending := pending.count():
            contents = hashed.select("blob", "text")
            if n_pending <= min(max_broadcast_blobs, metadata.count() // 2):
                pending_keys = broadcast(pending.select(xxhash64("blob").alias("key")))
                contents = contents.join(
                    pending_keys, xxhash64("blob") == col("key"), "left_semi"
                )
            blobs = contents.dropDuplicates(["blob"]).join(pending, "blob")
            repartition_summary(self._scanned(blobs)).write.parquet(
                self._path, mode="append"
            )
        with_spans = join_aggregate(metadata, self._spans(), "blob", "left")
        return with_spans.withColumn("spans", coalesce("spans", array()))

    def _unscanned(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with the rule versions missing for each."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        missing = array_except(self._versions, coalesce("seen", array())).alias(
            "rule_versions"
        )
        return (
            blobs.join(scanned, "blob", "left")
            .select("blob", missing)
            .where(size("rule_versions") > 0)
        )

    def _scanned(self, blobs: DataFrame) -> DataFrame:
        """Scan blobs and return their ledger rows. Offsets are running sums of the deltas between matches."""
        deltas = concat(*map(_match_lengths_and_deltas, self._rules))
        matches = blobs.select(
            "blob", "rule_versions", posexplode_outer(deltas).alias("place", "step")
        )
        running_window = Window.partitionBy("blob", "rule_version").orderBy("place")
        with_offsets = matches.select("*", "step.*").withColumn(
            "end", F.sum("advance").over(running_window)
        )
        finding = struct(
            "rule_version", (col("end") - col("length")).alias("start"), "end"
        )
        findings = collect_list(when(col("is_valid"), finding)).alias("findings")
        return with_offsets.groupBy("blob", "rule_versions").agg(findings)

    def _spans(self) -> DataFrame:
        """Return ``(blob, spans)`` for blobs that have findings under the current rules."""
        findings = self.entries().select("blob", inline("findings"))
        indexed = findings.withColumn(
            "rule", array_position(self._versions, col("rule_version")) - 1
        )
        kinds = lit([rule.kind for rule in self._rules])

        def to_span(finding: Column) -> Column:
            kind = get(kinds, finding["rule"].cast("int"))
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
        return (
            indexed.where("rule >= 0")
            .groupBy("blob")
            .agg(transform(sorted_findings, to_span).alias("spans"))
        )


def _match_lengths_and_deltas(rule: Rule) -> Column:
    """For a pending rule, return each match's length and its end offset relative to the previous match's end."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.value_group).alias("value"),
    )

    def to_delta(segment: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match"]).alias("length"),
            (length(segment["value"]) >= rule.min_length).alias("is_valid"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending & col("text").rlike(rule.pattern), transform(segments, to_delta)
    ).otherwise(array())
