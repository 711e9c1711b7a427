"""Test the quality classifier on held-out rows. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm.quality import (
    FeatureConfig,
    TrainingConfig,
    keep_quality,
    score_quality,
    train_quality_model,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

LABEL_SCHEMA = "doc_id long, quality int"
SHORT_TRAINING = TrainingConfig(steps=4000)


def example(doc_id: int) -> tuple[str, int]:
    words = random_text(doc_id, 30 + doc_id % 50).split()
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:8] for _ in range(7)),
    ]
    return (
        (low_quality_texts[doc_id % 3], 0) if doc_id % 4 == 0 else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, example(n)[0]) for n in range(400)])


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(spark, LABEL_SCHEMA, [(n, example(n)[1]) for n in range(200)])


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels, training=SHORT_TRAINING)


def test_features_include_words_bigrams_and_subword_ngrams():
    feature_groups = FeatureConfig().of(pa.array(["abcd é", "", "x"]))
    counts = [
        np.bincount(doc_indices, minlength=3).tolist()
        for doc_indices, *_ in feature_groups
    ]
    assert counts == [[2, 0, 1], [1, 0, 0], [1, 1, 1], [5, 0, 1], [3, 0, 0], [2, 0, 0]]


def test_filters_held_out_documents_by_quality(docs, model):
    filtered_df = keep_quality(docs.filter("doc_id >= 200"), model)
    assert filtered_df.dtypes == docs.dtypes
    assert row_multiset(filtered_df, "doc_id") == row_multiset(
        n for n in range(200, 400) if example(n)[1]
    )


def test_score_matches_softmax_of_mean_embedding_logits(docs, model):
    for doc_id, score in score_quality(docs.filter("doc_id % 25 = 0"), model).collect():
        feature_groups = model.features.of(pa.array([example(doc_id)[0]]))
        buckets = [
            bucket
            for _, group_buckets, weight in feature_groups
            for bucket in group_buckets.tolist() * weight
        ]
        logits = (
            model.vectors[buckets].mean(axis=0, dtype=np.float64) @ model.output
            + model.bias
        )
        assert score == pytest.approx(
            np.exp(logits[1]) / np.exp(logits).sum(), rel=1e-4
        )


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels, model
):
    invalid_labels = make_df(
        spark, LABEL_SCHEMA, [(None, 1), (300, None), (301, 7), (999, 0)]
    )
    dirty_inputs = docs.union(docs).repartition(5), labels.union(labels).union(
        invalid_labels
    )
    assert np.array_equal(
        train_quality_model(*dirty_inputs, training=SHORT_TRAINING).vectors,
        model.vectors,
    )


def test_training_sample_respects_size_limits(docs, labels, model):
    for config in (
        TrainingConfig(max_examples=5, steps=50),
        TrainingConfig(max_bytes=2000, steps=50),
    ):
        num_trained_vectors = (
            train_quality_model(docs, labels, training=config).vectors.any(axis=1).sum()
        )
        assert 0 < num_trained_vectors < model.vectors.any(axis=1).sum() / 5


def test_handles_edge_case_rows(spark, model):
    text_with_spam_suffix = random_text(1, 500) + " | spam" * 100_000
    scored_rows = score_quality(
        documents(spark, [*EDGE_CASE_ROWS, (7, text_with_spam_suffix)]), model
    ).collect()
    assert [row.doc_id for row in scored_rows] == [
        *(doc_id for doc_id, _ in EDGE_CASE_ROWS),
        7,
    ]
    scores = [row.score for row in scored_rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[4] == scores[5]
    assert scores[3] > 0.9 and scores[-1] < 0.1


def test_handles_empty_input(spark, docs, labels):
    untrained_model = train_quality_model(documents(spark), labels)
    assert set(row_multiset(score_quality(docs, untrained_model), "score")) == {0.5}
    assert score_quality(documents(spark), untrained_model).isEmpty()
