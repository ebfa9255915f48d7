"""Storage for a tokenised corpus as compressed wavelet-matrix shards, which serve as both data and index.

A store is a directory of ``.wavelet`` files plus a ``manifest`` Parquet table that lists them in order.
The manifest is written last, so its presence marks the store as complete.

Shard files are little-endian. The header is an 8-byte magic number followed by the document, distinct
token id and token counts as 64-bit integers. The body is one checksummed Zstandard frame containing
the bit-planes, the document ids and token counts (64-bit), the alphabet (32-bit), and a null mask with
one byte per document, set to 1 if its id is null.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from corpusml.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    slice_by_weight,
    to_numpy,
)
from corpusml.llm.files import (
    create_directory,
    output_file,
    read_file,
    repartition_reads,
)
from corpusml.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_rows,
    iter_text_chunks,
)
from corpusml.llm.tokens import ENCODING_BYTES, TOKEN_DTYPE, Encoder
from corpusml.llm.wavelet import WaveletMatrix, plane_bytes
from corpusml.operators.ordering import with_running_totals
from corpusml.sources.storage import (
    FileSystem,
    repartition_summary,
    materialize_summary,
)

SHARD_TOKENS = 2**22

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8s3q")


@dataclass(frozen=True)
class Shard:
    """A contiguous range of documents, where document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = (
            self.tokens.packed,
            to_numpy(self.doc_ids.fill_null(0)).astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            self.tokens.alphabet.astype(TOKEN_DTYPE),
            to_numpy(self.doc_ids.is_null()),
        )
        body = b"".join(section.tobytes() for section in sections)
        header = _HEADER.pack(
            _MAGIC, len(self.doc_ids), len(self.tokens.alphabet), self.tokens.length
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if not content.startswith(_MAGIC):
            raise ValueError("Not a wavelet shard")
        _, n_documents, n_distinct, n_tokens = _HEADER.unpack_from(content)
        body = np.frombuffer(zstandard.decompress(content[_HEADER.size :]), np.uint8)
        offsets = lengths_to_offsets(
            [
                8 * n_documents,
                8 * n_documents,
                TOKEN_DTYPE.itemsize * n_distinct,
                n_documents,
            ]
        )
        planes, doc_ids, lengths, alphabet, is_null = np.split(
            body, len(body) - offsets[-1] + offsets[:-1]
        )
        tokens = WaveletMatrix(
            alphabet.view(TOKEN_DTYPE),
            planes.reshape(-1, plane_bytes(n_tokens)),
            n_tokens,
        )
        ids = pa.array(doc_ids.view("<i8"), mask=is_null.view(bool))
        return cls(ids, lengths_to_offsets(lengths.view("<i8")), tokens)

    def place(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Map each shard position to its document id and offset within that document."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return self.doc_ids.take(doc_indices), positions - self.bounds[doc_indices]


class TokenStore:
    """An on-disk token store. Positions are zero-based token offsets across the whole store."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = FileSystem(spark, path).uri(path)
        self.manifest = spark.read.parquet(f"{path}/manifest")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: Encoder,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Encode each ``text``, append ``end_id``, and write the tokens to a new path in ascending ``doc_id`` order.

        Null text is treated as empty. Every row is stored: null ids sort first, and ties on
        ``doc_id`` are broken by a hash of the text. Other columns are ignored. Each shard contains
        whole documents and at most ``shard_tokens`` tokens, unless a single document exceeds that
        limit. Empty input produces a store with no shards.
        """
        spark = documents.sparkSession
        directory = create_directory(spark, path)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            encoded = (
                pa.table(
                    {
                        "doc_id": chunk["doc_id"],
                        "ids": to_list_array(*encoder.encode(chunk["text"], end_id)),
                    }
                )
                for chunk in iter_text_chunks(batches, ENCODING_BYTES)
            )
            for shard_index, shard in enumerate(_iter_shards(encoded, shard_tokens)):
                file = (
                    f"{TaskContext.get().partitionId():08d}-{shard_index:06d}.wavelet"
                )
                with output_file(f"{directory}/{file}") as stream:
                    stream.write(shard.to_bytes())
                yield [file], [len(shard.doc_ids)], [shard.tokens.length]

        sort_keys = ["doc_id", "tie_break"]
        keyed = select_id_and_text(documents).withColumn("tie_break", xxhash64("text"))
        ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        shard_stats = map_partitions(
            ordered, write_shards, "file string, n_documents bigint, n_tokens bigint"
        )
        manifest = with_running_totals(
            materialize_summary(shard_stats), ["file"], {"start": col("n_tokens")}
        )
        repartition_summary(
            manifest.withColumn("start", col("start") - col("n_tokens"))
        ).write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return all documents as ``(doc_id, start, n_tokens, ids)``, with ``ids`` as ``TOKEN_DTYPE`` bytes."""

        def read_documents(shard: Shard, start: int) -> Columns:
            ids = to_binary_array(shard.tokens.decode(), shard.bounds)
            return shard.doc_ids, start + shard.bounds[:-1], np.diff(shard.bounds), ids

        return self._ask(
            self.manifest,
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, first: int, stop: int) -> DataFrame:
        """Return ``(position, token_id, doc_id, offset)`` for ``[first, stop)``, reading only overlapping shards."""

        def read_range(shard: Shard, start: int) -> Columns:
            positions = np.arange(
                max(first - start, 0), min(stop - start, shard.tokens.length)
            )
            return (
                start + positions,
                shard.tokens.access(positions),
                *shard.place(positions),
            )

        shards = self.manifest.where(
            (col("start") < stop) & (col("start") + col("n_tokens") > first)
        )
        return self._ask(
            shards,
            read_range,
            "position bigint, token_id bigint, doc_id bigint, offset bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return occurrence counts as ``(token_id, n)``, using two rank queries per id per shard."""
        distinct_ids = sorted(set(token_ids))

        def count(shard: Shard, start: int) -> Columns:
            return distinct_ids, [
                shard.tokens.rank(token_id, shard.bounds[-1:])[0]
                for token_id in distinct_ids
            ]

        by_shard = self._ask(self.manifest, count, "token_id bigint, n bigint")
        return by_shard.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` for every occurrence of ``token_id``."""

        def locate(shard: Shard, start: int) -> Columns:
            positions = shard.tokens.locate(token_id)
            return start + positions, *shard.place(positions)

        return self._ask(
            self.manifest, locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask(
        self, shards: DataFrame, query: Callable[[Shard, int], Columns], schema: str
    ) -> DataFrame:
        directory = self._folder

        def query_shard(file: str, start: int) -> Columns:
            return query(Shard.from_bytes(read_file(f"{directory}/{file}")), start)

        return map_rows(
            repartition_reads(shards.select("file", "start")), query_shard, schema
        )


def _iter_shards(encoded: Iterable[pa.Table], shard_tokens: int) -> Iterator[Shard]:
    """Regroup a stream of ``(doc_id, ids)`` tables into shards, filling each before starting the next."""

    def build_shard(documents: pa.Table) -> Shard:
        doc_ids, ids = (column.combine_chunks() for column in documents.columns)
        return Shard(
            doc_ids,
            lengths_to_offsets(ids.value_lengths()),
            WaveletMatrix.build(to_numpy(ids.flatten())),
        )

    pending: list[pa.Table] = []
    for table in encoded:
        documents = pa.concat_tables([*pending, table])
        *full_slices, remainder = slice_by_weight(
            to_numpy(pc.list_value_length(documents["ids"])), shard_tokens
        )
        yield from (build_shard(documents[row_slice]) for row_slice in full_slices)
        pending = [documents[remainder]]
    yield from map(build_shard, pending)
