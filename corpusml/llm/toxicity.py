"""Toxic span detection and document-level toxicity scoring with a conditional random field."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, pmod, xxhash64

from corpusml.llm.arrays import row_sums
from corpusml.llm.crf import TrainingSet, CrfTagger, split_words
from corpusml.llm.tasks import Columns, select_id_and_text, make_text_udf
from corpusml.llm.weak_labels import SPANS_TYPE, label_words, labels_to_spans
from corpusml.operators.classifiers import run_concurrently
from corpusml.sources.storage import materialize, n_summary_files

MAX_TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5

_CALIBRATION_FOLDS = 2
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level tagger with a logistic calibration that maps a document's evidence to its score.

    Evidence is ``log(1 + sum(marginal ** 2))`` over the words. Squaring prevents the many small
    marginals in a long, non-toxic text from adding up to a false positive. With the default
    parameters, a single word with a marginal of 0.7 scores about 0.5.
    """

    tagger: CrfTagger
    slope: float = 10.0
    intercept: float = -4.0

    @classmethod
    def from_spans(cls, examples: DataFrame) -> ToxicityModel:
        """Train on ``(text, spans)`` rows, where ``spans`` holds the annotated toxic words."""
        return cls(CrfTagger.fit(TrainingSet.of(examples)))

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> ToxicityModel:
        """Train on document-level ``(doc_id, toxic)`` labels, where ``toxic`` is 0 or 1.

        At most ``max_documents`` labelled documents are used, sampled by a hash of their ids. Label
        rows with nulls are ignored, and a document with conflicting labels is treated as toxic.
        Unless both classes are present, the model predicts everything as non-toxic.

        A tagger memorises the non-toxic uses of cue words in its training data, so the calibration
        is fitted on out-of-fold predictions.
        """
        grouped_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
        doc_labels = grouped_labels.agg(
            (F.max(col("toxic").cast("int")) == 1).alias("flagged")
        )
        sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
        texts = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
        deduplicated = texts.groupBy("text").agg(F.max("flagged").alias("flagged"))
        sample = materialize(
            deduplicated.coalesce(n_summary_files(documents.sparkSession))
        )
        examples = TrainingSet.of(label_words(sample))
        fold = pmod(xxhash64(lit("fold"), "text"), lit(_CALIBRATION_FOLDS))

        def evaluate_fold(fold_id: int) -> list[Row]:
            return cls(CrfTagger.fit(examples.where(fold != fold_id)))._evidence_levels(
                sample.where(fold == fold_id)
            )

        fold_jobs = {
            fold_id: partial(evaluate_fold, fold_id)
            for fold_id in range(_CALIBRATION_FOLDS)
        }
        results = run_concurrently(
            documents.sparkSession,
            {"all": partial(CrfTagger.fit, examples), **fold_jobs},
        )
        return cls(results["all"])._calibrated(
            [row for fold_id in fold_jobs for row in results[fold_id]]
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, spans)`` for each input row, including duplicates and null ids.

        ``score`` is between 0 and 1. ``spans`` are runs of words with a toxicity marginal above 0.5,
        given as end-exclusive code point offsets. Texts are never truncated. Null and empty texts
        get the minimum score and no spans. Other columns are ignored.
        """
        scored = documents.select(
            "doc_id", self._judgement(documents).alias("judgement")
        )
        return scored.select("doc_id", "judgement.score", "judgement.spans")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows whose ``text`` scores below ``threshold``, preserving all columns."""
        return documents.where(self._judgement(documents)["score"] < threshold)

    def _judgement(self, documents: DataFrame) -> Column:
        def predict(texts: pa.Array) -> Columns:
            words = split_words(texts)
            marginals = self.tagger.marginals(words)
            evidence = np.log1p(row_sums(marginals**2, words.bounds))
            scores = _sigmoid(self.slope * evidence + self.intercept)
            return evidence, scores, labels_to_spans(words, marginals > 0.5)

        schema = f"evidence double, score double, spans {SPANS_TYPE}"
        return make_text_udf(documents.sparkSession, predict, schema)(
            col("text").cast("string")
        )

    def _evidence_levels(self, sample: DataFrame) -> list[Row]:
        """Collect a histogram of the evidence as ``(level, document count, flagged count)`` rows."""
        level = F.round(self._judgement(sample)["evidence"], 1).alias("level")
        return (
            sample.select(level, "flagged")
            .groupBy("level")
            .agg(count("*"), count_if("flagged"))
            .collect()
        )

    def _calibrated(self, histogram: list[Row]) -> ToxicityModel:
        """Fit the slope and intercept to an evidence histogram, using the current values as the prior."""
        if len({row.level for row in histogram}) < 2:
            return self
        evidence, n_documents, n_toxic = np.array(sorted(histogram)).T
        design = np.column_stack([evidence, np.ones_like(evidence)])
        coefficients = prior = np.array([self.slope, self.intercept])
        for _ in range(_NEWTON_STEPS):
            scores = _sigmoid(design @ coefficients)
            gradient = (
                design.T @ (n_documents * scores - n_toxic) + coefficients - prior
            )
            hessian = (
                design.T * (n_documents * scores * (1 - scores))
            ) @ design + np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefficients = coefficients - step / max(1.0, 2 * np.abs(step).max())
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
