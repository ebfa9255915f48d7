"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds the anchors for all detectors, and each parser inspects only the text
around its anchor. Text without anchors costs one scan, regardless of the number of detectors.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpusml.llm.pii_parsers import DETECTORS
from corpusml.llm.tasks import Columns, make_text_udf

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pii(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` for each input row, including duplicates and rows with a null id.

    Spans are sorted by start offset, with ties broken by ``DETECTORS`` order. Spans of the same kind
    never overlap, but spans of different kinds may. Texts are never truncated. Null and empty texts
    have no spans. Other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return [[find_spans(text or "") for text in texts.to_pylist()]]

    detected = make_text_udf(documents.sparkSession, scan_batch, f"spans {SPANS_TYPE}")(
        col("text").cast("string")
    )
    return documents.select("doc_id", detected["spans"].alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    def mask_batch(texts: pa.Array) -> Columns:
        return [[text and _mask_text(text) for text in texts.to_pylist()]]

    masked = make_text_udf(documents.sparkSession, mask_batch, "text string")(
        col("text").cast("string")
    )
    return documents.withColumn("text", masked["text"])


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, skipping anchors that their detector has already consumed."""
    cursors, matches = [0] * len(DETECTORS), []
    for last_idx, (detector_idx, length) in _build_automaton().iter(text):
        start = last_idx + 1 - length
        if start < cursors[detector_idx]:
            continue
        if result := DETECTORS[detector_idx].parse(
            text, start, last_idx + 1, cursors[detector_idx]
        ):
            cursors[detector_idx] = result.end
            if result.is_valid:
                matches.append((result.start, detector_idx, result.end))
    return [
        Span(DETECTORS[detector_idx].kind, start, end)
        for start, detector_idx, end in sorted(matches)
    ]


def _mask_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in find_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for detector_idx, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            automaton.add_word(anchor, (detector_idx, len(anchor)))
    automaton.make_automaton()
    return automaton
