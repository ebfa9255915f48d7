import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from corpusml.llm import jobs
from corpusml.llm.crf import forward_backward
from corpusml.llm.toxicity import ToxicityModel
from corpusml.llm.weak_labels import SPANS_TYPE, label_words
from corpusml.operators.frames import create_small_dataframe
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

# Synthetic placeholders for insults: two fixed words and a stem for generating variants.
INSULTS = ("grumblewort", "snarf")
INSULT_STEM = "vexo"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        insult = (
            rng.choice(INSULTS) if seed % 3 else f"{INSULT_STEM}{rng.randrange(10**6)}"
        )
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    base_text = (
        f"{generate_text(1, 100)} snarf bystander grumblewort {generate_text(2, 100)}"
    )
    toxic_texts = [make_toxic_text(seed) for seed in range(90)] + [
        apply_random_edits(base_text, 2, seed) for seed in range(25)
    ]
    texts = toxic_texts + [generate_text(seed, 80) for seed in range(1000, 1700)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (500, None), (0, 0), (1, 1), (10**6, 1)]
    return ToxicityModel.from_labels(
        documents(spark, enumerate(texts)),
        create_small_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("n_words", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(n_words):
    rng = np.random.default_rng(n_words)
    emissions = rng.normal(0, 4, n_words)
    transitions = rng.normal(0, 3, n_words - 1)
    tag_sequences = np.array(list(product((0, 1), repeat=n_words)))
    pair_indicators = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ emissions + pair_indicators @ transitions)
    unary_marginals, pairwise_marginals = forward_backward(emissions, transitions)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(
        weights @ pair_indicators / weights.sum()
    )


def test_marginals_are_numerically_stable_on_long_sequences_with_extreme_scores():
    unary_marginals, pairwise_marginals = forward_backward(
        np.tile([500.0] * 7 + [-500.0] * 3, 50_000), np.full(499_999, 5.0)
    )
    assert (
        np.isfinite(pairwise_marginals).all()
        and unary_marginals.round().sum() == 350_000
    )


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = f"😀 Éé “SNARF” {generate_text(7, 50_000)} {INSULT_STEM}novel grumblewort, {generate_text(8, 5)}"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert row.score > 0.5
    assert [text[start:end] for start, end in row.spans] == [
        "SNARF",
        f"{INSULT_STEM}novel grumblewort",
    ]


def test_drop_toxic_preserves_clean_and_edge_case_rows_and_all_columns(spark, model):
    clean_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(3, 50_000), "a bystander and a bystander"]
        ),
        (None, "a"),
        (3, "one"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (77, make_toxic_text(5000)),
            (77, make_toxic_text(5000)),
            (None, make_toxic_text(5001)),
        ],
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [
        tuple(row) for row in filtered_df.select("doc_id", "text").collect()
    ] == clean_rows
    assert all(
        0 < row.score < 0.5 and row.spans == []
        for row in model.score(filtered_df).collect()
    )


def test_single_cue_is_not_toxic_when_clean_training_documents_contain_cues(spark):
    def make_text_with_cues(seed: int, n_cues: int) -> str:
        rng = random.Random(seed)
        words = generate_text(seed, 80).split()
        for _ in range(n_cues):
            words.insert(rng.randrange(80), f"{INSULT_STEM}{rng.randrange(40)}")
        return " ".join(words)

    cue_counts = [4] * 200 + [1] * 40 + [0] * 1000
    train_df = documents(
        spark,
        [(seed, make_text_with_cues(seed, n)) for seed, n in enumerate(cue_counts)],
    )
    labels_df = create_small_dataframe(
        spark, [(seed, int(n > 1)) for seed, n in enumerate(cue_counts)], LABELS_SCHEMA
    )
    test_df = documents(
        spark,
        [
            (seed, make_text_with_cues(seed, 4 if seed % 2 else 1))
            for seed in range(5000, 5060)
        ],
    )
    filtered_df = ToxicityModel.from_labels(train_df, labels_df).drop_toxic(test_df)
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == list(
        range(5000, 5060, 2)
    )


def test_learns_insults_despite_long_near_duplicate_documents(spark):
    # The long text of rare words and its near-duplicates are synthetic test data.
    rng = random.Random(0)
    long_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=10)) for _ in range(900)
    )
    toxic_texts = [make_toxic_text(seed) for seed in range(90)] + [
        apply_random_edits(long_text, 3, seed) for seed in range(200)
    ]
    texts = toxic_texts + [generate_text(seed, 80) for seed in range(1000, 4000)]
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    test_df = documents(
        spark,
        [
            (seed, make_toxic_text(seed) if seed % 2 else generate_text(seed, 80))
            for seed in range(5000, 5060)
        ],
    )
    filtered_df = ToxicityModel.from_labels(
        documents(spark, enumerate(texts)), labels_df
    ).drop_toxic(test_df)
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == list(
        range(5000, 5060, 2)
    )


@pytest.mark.parametrize("cues_at_once", [2, 1000])
def test_labels_all_independent_cues_regardless_of_batch_size(spark, cues_at_once):
    insults = [*INSULTS, INSULT_STEM]
    expected_spans = {
        f"{insults[n % 3]} {n}": [(0, len(insults[n % 3]))] for n in range(60)
    }
    rows = [
        *((text, True) for text in expected_spans),
        ("", True),
        *((generate_text(seed, 40), False) for seed in range(50)),
    ]
    rows += [(str(n), False) for n in range(60)] * 2
    labelled_df = label_words(
        create_small_dataframe(spark, rows, "text string, flagged boolean").distinct(),
        cues_at_once,
    )
    assert {
        text: spans for text, spans in labelled_df.collect() if spans
    } == expected_spans


def test_learns_context_from_annotated_spans(spark):
    def make_example(seed: int) -> tuple[str, list[dict]]:
        prefix = generate_text(seed, 12)
        phrase = ("sour grapes", "sour cream", "red grapes")[seed % 3]
        spans = (
            [{"start": len(prefix) + 1, "end": len(prefix) + 12}]
            if seed % 3 == 0
            else None
        )
        return f"{prefix} {phrase} {generate_text(seed + 9999, 12)}", spans

    train_df = create_small_dataframe(
        spark,
        [*map(make_example, range(900)), (None, None)],
        f"text string, spans {SPANS_TYPE}",
    )
    test_df = documents(spark, [(1, "red grapes or sour grapes or sour cream")])
    assert ToxicityModel.from_spans(train_df).score(test_df).first().spans == [(14, 25)]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]], ids=["none", "clean", "toxic"]
)
def test_predicts_non_toxic_when_labels_are_empty_or_single_class(spark, labels):
    docs_df = documents(spark, [(0, "a a b"), (1, "a b c")])
    model = ToxicityModel.from_labels(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert model.drop_toxic(docs_df).count() == 2
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_accuracy(spark, medium_data):
    scores_df = jobs.toxicity_scores(spark, medium_data).join(
        jobs.read(spark, medium_data, "labels"), "doc_id"
    )
    held_out = (
        scores_df.where("held_out")
        .select("toxic", "predicted", col("score") >= 0.5)
        .collect()
    )
    assert all(
        predicted == meets_threshold for _, predicted, meets_threshold in held_out
    )
    assert np.mean([toxic == predicted for toxic, predicted, _ in held_out]) >= 0.95
