from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpusml.functions.sampling import assign_fold, in_sample, assign_split
from corpusml.plans import corpora, signals
from corpusml.sources.tables import Inputs
from tests.brute_force import is_plausible_share
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, write_rows, write_tables


def test_samples_20_percent_of_each_corpus_regardless_of_row_order(
    spark, medium_data, tmp_path
):
    sample = corpora.corpus_sample(spark, medium_data).collect()
    all_rows = corpora.union_corpora(spark, medium_data).collect()
    assert not Counter(sample) - Counter(all_rows)
    for label in corpora.CORPORA:
        sizes = (sum(row.label == label for row in rows) for rows in (sample, all_rows))
        assert is_plausible_share(*sizes, 0.2)

    reversed_tables = {
        name: read_rows(medium_data, name)[::-1] for name in corpora.CORPORA.values()
    }
    assert_rows_equal(
        corpora.corpus_sample(spark, write_tables(tmp_path, **reversed_tables)), sample
    )


def test_rows_with_duplicate_ids_are_sampled_independently(spark, tmp_path):
    same_id_rows = [(7, 1, None, "same", likes, None) for likes in range(3000)]
    sample_df = corpora.corpus_sample(
        spark, write_tables(tmp_path, tweets_a=same_id_rows, tweets_b=[])
    )
    assert is_plausible_share(sample_df.count(), len(same_id_rows), 0.2)


def test_split_is_uniform_across_ids_regardless_of_row_order(
    spark, medium_data, tmp_path
):
    readings = read_rows(medium_data, "signals")
    assignments = sorted(signals.train_valid_split(spark, medium_data).collect())
    assert [row.reading_id for row in assignments] == sorted(row[0] for row in readings)
    decile_size = len(assignments) // 10
    for subset in [
        assignments,
        *(assignments[i * decile_size : (i + 1) * decile_size] for i in range(10)),
    ]:
        assert is_plausible_share(
            sum(row.part == "valid" for row in subset), len(subset), 0.3
        )

    assert_rows_equal(
        signals.train_valid_split(
            spark, write_tables(tmp_path, signals=readings[::-1])
        ),
        assignments,
    )


def test_split_and_fold_assignments_are_independent_of_sampling(spark):
    sample_df = spark.range(50_000).where(in_sample("id", 0.2))
    group_counts = (
        sample_df.groupBy(assign_split("id", 0.2), assign_fold("id", 3))
        .count()
        .collect()
    )
    total = sum(n for *_, n in group_counts)
    assert len(group_counts) == 6
    assert all(
        is_plausible_share(n, total, {"train": 0.8, "valid": 0.2}[split] / 3)
        for split, _, n in group_counts
    )


def test_sample_fractions_are_preserved_with_duplicate_rows(
    spark, small_data, word_lists, tmp_path
):
    tweets_a, tweets_b = (
        read_rows(small_data, name) for name in corpora.CORPORA.values()
    )
    duplicates = [(1, 1, None, "splendid harbour", 0, None)] * (
        len(tweets_a + tweets_b) // 2
    )
    data_dir = write_tables(
        tmp_path, tweets_a=tweets_a + duplicates, tweets_b=tweets_b, **word_lists
    )
    assert is_plausible_share(
        corpora.corpus_sample(spark, data_dir).where("tweet_id = 1").count(),
        len(duplicates),
        0.2,
    )
    *_, n_rows, n_train, n_valid = corpora.corpus_models(spark, data_dir).first()
    assert is_plausible_share(n_train + n_valid, n_rows, 0.2) and is_plausible_share(
        n_valid, n_train + n_valid, 0.2
    )


@pytest.mark.parametrize("job", [corpora.corpus_models, corpora.corpus_topics])
def test_models_fitted_on_sample_are_independent_of_file_layout(
    spark, small_data, tmp_path, job
):
    for name in corpora.CORPORA.values():
        for part in range(3):
            write_rows(
                tmp_path / name / f"{part}.parquet",
                name,
                read_rows(small_data, name)[::-1][part::3],
            )
    multi_file_inputs = Inputs(
        small_data, {name: str(tmp_path / name) for name in corpora.CORPORA.values()}
    )
    assert_rows_equal(
        job(spark, multi_file_inputs, sample_fraction=0.6),
        job(spark, small_data, sample_fraction=0.6).collect(),
    )
