"""A softmax quality classifier over averaged word and character n-gram embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017),
with the subword features of Bojanowski et al. (TACL 2017). Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, octet_length, xxhash64

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    is_space,
    mix64,
    slice_batches,
    hash_words,
)
from keelwatch.llm.corpus import document_key, sanitize_text, texts, nest_document
from keelwatch.operators.joins import join_on

THRESHOLD = 0.3

_REPEATED_WORD, _END_OF_TEXT = mix64(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing words, word bigrams and character n-grams into ``2 ** bits`` buckets.

    ``word_weight`` prevents a word from being outweighed by its dozen or so character n-grams.
    """

    bits: int = 19
    shortest_gram: int = 3
    longest_gram: int = 5
    word_weight: int = 4

    def of(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield ``(row_indices, buckets, weight)`` for the occurrences of each feature group."""
        for groups, weight in (self._words(strings), self.word_weight), (
            self._grams(strings),
            1,
        ):
            for row_indices, hashes in groups:
                yield row_indices, (hashes >> 64 - self.bits).view(np.int64), weight

    def _words(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = hash_words(strings)
        row_indices = words.owners()
        left = words.values[:-1]
        right = words.values[1:]
        # All repeated-word bigrams share one embedding; otherwise averaging would hide repetition.
        bigrams = np.where(
            left == right, _REPEATED_WORD, mix64(left * GOLDEN_GAMMA + right)
        )
        same_row = row_indices[:-1] == row_indices[1:]
        yield row_indices, words.values
        yield row_indices[1:][same_row], bigrams[same_row]
        yield np.arange(len(strings)), np.full(len(strings), _END_OF_TEXT)

    def _grams(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hash character n-grams. Whitespace is allowed only at either end, as a word boundary."""
        padded = code_points(pc.binary_join_element_wise("", strings, "", " "))
        characters = padded.values
        row_indices = padded.owners()
        in_word = ~is_space(characters)
        hashes = (characters[:-1] * GOLDEN_GAMMA + characters[1:]) * GOLDEN_GAMMA
        is_valid = in_word[:-1] | in_word[1:]
        for size in range(2, self.longest_gram + 1):
            if size >= self.shortest_gram:
                yield row_indices[: len(is_valid)][is_valid], hashes[is_valid]
            hashes = (hashes[:-1] + characters[size:]) * GOLDEN_GAMMA
            is_valid = is_valid[:-1] & in_word[size - 1 : -1]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The hash-based sample is capped by ``max_examples`` and ``max_bytes``.

    Texts larger than a quarter of ``max_bytes`` are excluded. These limits do not apply to scoring.
    """

    max_examples: int = 6000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    steps: int = 30_000
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings and the output layer that maps their average to two logits."""

    features: FeatureConfig
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to ``labels (doc_id, quality)`` using stochastic gradient descent.

    Labels other than 0 and 1, or without a matching document, are ignored. Multiple labels for an
    id are averaged, and duplicate documents count once. With no examples, every score is 0.5.
    Training is deterministic regardless of how the input is partitioned.
    """
    model = _fit_sgd(_sample_training_data(docs, labels, training), features, training)
    pa.default_memory_pool().release_unused()
    return model


def _fit_sgd(
    sample: pa.Table, features: FeatureConfig, training: TrainingConfig
) -> QualityModel:
    batches = slice_batches(sample.to_batches(max_chunksize=32), "text")
    bags = [bag for batch in batches for bag in _extract_feature_bags(features, batch)]
    labels = sample["quality"].to_numpy()
    targets = np.stack([1 - labels, labels], axis=1).astype(np.float32)

    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << features.bits, training.dimensions), np.float32)
    output_weights = rng.normal(size=(training.dimensions, 2)).astype(np.float32)
    bias = np.log(targets.sum(axis=0) + 1)
    for step, example_idx in enumerate(
        rng.integers(len(bags), size=training.steps) if bags else ()
    ):
        learning_rate = training.learning_rate * (1 - step / training.steps)
        buckets, feature_weights = bags[example_idx]
        bag_embeddings = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ bag_embeddings
        scaled_error = learning_rate * (
            targets[example_idx] - _softmax(hidden @ output_weights + bias)
        )
        embeddings[buckets] = bag_embeddings + np.outer(
            feature_weights, output_weights @ scaled_error
        )
        output_weights += np.outer(hidden, scaled_error)
    return QualityModel(features, embeddings, output_weights, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Collect a training sample, selecting by key and size so only sampled texts are shuffled."""
    valid_labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    keyed = texts(docs).select("doc_id", document_key(), "text")
    doc_sizes = keyed.select(
        "doc_id", "key", octet_length("text").alias("bytes")
    ).distinct()
    labelled = join_on(
        doc_sizes.filter(f"bytes <= {training.max_bytes // 4}"), targets, ["doc_id"]
    )
    sample = (
        labelled.orderBy(xxhash64("key"), "key").limit(training.max_examples).toArrow()
    )
    sample = sample.filter(
        np.cumsum(sample["bytes"].to_numpy(), dtype=np.int64) <= training.max_bytes
    )
    sample = sample.select(["key", "quality"]).append_column(
        "draw", pa.array(np.arange(len(sample)))
    )
    sampled_docs = keyed.join(
        broadcast(docs.sparkSession.createDataFrame(sample)), "key"
    )
    return (
        sampled_docs.select("draw", "text", "quality")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def _extract_feature_bags(
    features: FeatureConfig, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their normalised weights."""
    groups = features.of(batch["text"])
    keys = [
        np.repeat(rows << features.bits | bucket_ids, weight)
        for rows, bucket_ids, weight in groups
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices, buckets = np.divmod(keys, 1 << features.bits)
    feature_weights = counts / np.bincount(row_indices, counts)[row_indices]
    split_indices = np.flatnonzero(np.diff(row_indices)) + 1
    columns = _copy_to_arrow_pool(buckets, np.int32), _copy_to_arrow_pool(
        feature_weights, np.float32
    )
    return zip(*(np.split(column, split_indices) for column in columns))


def _copy_to_arrow_pool(values: np.ndarray, dtype: type) -> np.ndarray:
    """Copy values into Arrow-managed memory, which unlike NumPy's can be released to the OS."""
    copy = np.frombuffer(
        pa.allocate_buffer(len(values) * np.dtype(dtype).itemsize), dtype
    )
    copy[:] = values
    return copy


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full text. Null is scored as an empty string."""
    # Averaging and the output layer are linear, and a two-class softmax depends only on the logit
    # difference, so executors need one scalar per bucket rather than the full embedding.
    logit_diffs = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    features = model.features
    prior_log_odds = float(model.bias[1] - model.bias[0])

    def score_batch(strings: pa.Array) -> np.ndarray:
        logit_sum = np.zeros(len(strings))
        weight_sum = np.zeros(len(strings))
        for row_indices, buckets, weight in features.of(strings):
            logit_sum += weight * np.bincount(
                row_indices, logit_diffs.take(buckets), len(strings)
            )
            weight_sum += weight * np.diff(
                np.searchsorted(row_indices, np.arange(len(strings) + 1))
            )
        return np.exp(-np.logaddexp(0, -(logit_sum / weight_sum + prior_log_odds)))

    @arrow_udf("double")
    def score(strings: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": strings})], "text")
        return pa.array(
            np.concatenate([[], *(score_batch(batch["text"]) for batch in batches)])
        )

    return score(sanitize_text(text))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Null and duplicate ids are preserved."""
    return texts(docs).select("doc_id", quality_score("text", model).alias("score"))


def keep_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all their columns."""
    return (
        nest_document(docs)
        .filter(quality_score("doc.text", model) >= threshold)
        .select("doc.*")
    )
