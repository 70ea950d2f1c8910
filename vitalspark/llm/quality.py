"""A fastText-style quality classifier using supervised subword embeddings.

Words, word bigrams and per-word character n-grams are hashed into feature buckets. Each bucket has a learned
embedding, a text is represented by the mean of its feature embeddings, and a softmax layer outputs class
probabilities, as in "Bag of Tricks for Efficient Text Classification" (Joulin et al., 2016). The model is trained
with stochastic gradient descent on a bounded sample, and scores any number of texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import to_columns
from vitalspark.llm.arrays import (
    lengths_to_offsets,
    chain,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from vitalspark.llm.words import Words, sanitize_text_sql, split_words, iter_text_spans

# Each character produces several features, so extract them in chunks of this many bytes to limit memory use.
_FEATURE_CHUNK_BYTES = 1 << 17

# Placeholder for a word that repeats the previous one. It is whitespace, so it cannot collide with a real word.
_REPEAT_TOKEN = "\t" * 4


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Training samples at most ``max_examples`` labelled documents by id hash, and keeps only as many as fit in
    ``max_example_bytes`` without truncation. Together with ``buckets``, these limits bound training memory.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.3
    max_examples: int = 3_000
    max_example_bytes: int = 16 << 20
    seed: int = 0


class HashedFeatures(NamedTuple):
    """Hashed features, where ``buckets[i]`` belongs to the word or text at index ``owners[i]``."""

    owners: np.ndarray
    buckets: np.ndarray


class FeatureBag(NamedTuple):
    """A text's distinct feature buckets and their relative frequencies (``shares``)."""

    buckets: np.ndarray
    shares: np.ndarray


def extract_model_words(texts: pa.Array) -> Words:
    """Split texts into words, replacing consecutive repeats with a shared token that generalises to unseen words."""
    vocabulary, codes, bounds = split_words(texts)
    is_run_start = np.append(run_start_mask(codes), True)
    is_run_start[bounds] = True
    extended_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([_REPEAT_TOKEN], vocabulary.type)]
    )
    return Words(
        extended_vocabulary, np.where(is_run_start[:-1], codes, len(vocabulary)), bounds
    )


def extract_word_features(words: Words, settings: QualitySettings) -> HashedFeatures:
    """Hash each vocabulary word and its character n-grams, with the word padded by a space on each side."""
    padded = " " + "  ".join(words.vocabulary.to_pylist()) + " "
    word_indices = lengths_to_row_indices(
        pc.utf8_length(words.vocabulary).to_numpy() + 2
    )
    code_points = np.frombuffer(
        padded.encode("utf-32-le"), "<u4", len(word_indices)
    ).astype(np.uint64)
    owners = [np.arange(len(words.vocabulary))]
    hashes = [words.hashes()]
    ngrams = np.ones_like(code_points)
    for offset in range(settings.longest_gram):
        shifted = code_points[offset:]
        ngrams = chain(ngrams[: len(shifted)], shifted)
        if offset + 1 >= settings.shortest_gram:
            same_word = word_indices[: len(ngrams)] == word_indices[offset:]
            owners.append(word_indices[offset:][same_word])
            hashes.append(ngrams[same_word])
    return HashedFeatures(
        np.concatenate(owners), _hash_to_buckets(np.concatenate(hashes), settings)
    )


def extract_bigram_features(words: Words, settings: QualitySettings) -> HashedFeatures:
    """Hash the word bigrams of each text."""
    hashes = words.hashes()[words.codes]
    text_indices = lengths_to_row_indices(words.lengths)
    bigrams = chain(hashes[:-1], hashes[1:])
    same_text = text_indices[:-1] == text_indices[1:]
    return HashedFeatures(
        text_indices[1:][same_text], _hash_to_buckets(bigrams[same_text], settings)
    )


def _hash_to_buckets(hashes: np.ndarray, settings: QualitySettings) -> np.ndarray:
    return (
        (splitmix64(hashes) >> np.uint64(32)) * np.uint64(settings.buckets)
        >> np.uint64(32)
    ).astype(np.int32)


def iter_feature_bags(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[FeatureBag]:
    """Yield a feature bag for each text."""
    for start, end in iter_text_spans(texts, _FEATURE_CHUNK_BYTES):
        words = extract_model_words(texts[start:end])
        word_features = extract_word_features(words, settings)
        bigram_features = extract_bigram_features(words, settings)
        buckets_by_word = word_features.buckets[
            np.argsort(word_features.owners, kind="stable")
        ]
        sizes = np.bincount(word_features.owners)
        word_offsets = lengths_to_offsets(sizes)
        bigram_offsets = lengths_to_offsets(np.maximum(words.lengths - 1, 0))
        for text_index in range(end - start):
            codes = words.codes[words.bounds[text_index] : words.bounds[text_index + 1]]
            bigrams = bigram_features.buckets[
                bigram_offsets[text_index] : bigram_offsets[text_index + 1]
            ]
            features = np.concatenate(
                (
                    buckets_by_word[concat_ranges(word_offsets[codes], sizes[codes])],
                    bigrams,
                )
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield FeatureBag(
                buckets, (counts / max(len(features), 1)).astype(np.float32)
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per bucket, plus the weights and bias of the softmax layer."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, bags: list[FeatureBag], labels: list[int], settings: QualitySettings
    ) -> "QualityModel":
        """Minimise cross-entropy with per-example SGD and a learning rate that decays linearly to zero.

        The bias is fixed at the log class priors, so a text with only unseen features is scored at the prior.
        """
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        output = rng.normal(
            0, settings.dimensions**-0.5, (2, settings.dimensions)
        ).astype(np.float32)
        if len(set(labels)) < 2:
            return cls(
                settings,
                embeddings,
                output,
                np.array([0, -np.inf] if 0 in labels else [-np.inf, 0]),
            )
        bias = np.log(np.bincount(labels) / len(labels)).astype(np.float32)
        epochs = max(settings.epochs, -(-settings.min_steps // len(bags)))
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for step, example_index in enumerate(order.tolist()):
            buckets, weights = bags[example_index]
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            error = softmax(output @ hidden + bias)
            error[labels[example_index]] -= 1
            error *= settings.learning_rate * (1 - step / len(order))
            if len(buckets):
                # Normalise the update so the change in the mean embedding is independent of text length.
                embeddings[buckets] = vectors - np.outer(
                    weights / (weights @ weights), error @ output
                )
            output -= np.outer(error, hidden) / (1 + hidden @ hidden)
        return cls(settings, embeddings, output, bias)

    def score(self, column: str = "text") -> Column:
        """Return the probability of class 1 for the full text. Null or empty text gets the class prior."""
        # The model is linear before the softmax, so tasks need only each bucket's contribution to the two logits.
        logits = self.output @ self.embeddings.T
        bias = self.bias
        settings = self.settings

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            means = [
                _mean_logits(extract_model_words(texts[start:end]), logits, settings)
                for start, end in iter_text_spans(texts)
            ]
            return pa.array(
                softmax(np.hstack([np.zeros((2, 0)), *means]) + bias[:, None])[1]
            )

        return quality(F.expr(sanitize_text_sql(column)))


def _mean_logits(
    words: Words, logits: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    def sum_logits(features: HashedFeatures, num_owners: int) -> np.ndarray:
        """Return the two logit sums and the feature count for each word or text."""
        return np.array(
            [
                np.bincount(features.owners, row, num_owners)
                for row in (*logits[:, features.buckets], None)
            ]
        )

    spans = iter_text_spans(words.vocabulary, _FEATURE_CHUNK_BYTES)
    chunks = (
        words._replace(vocabulary=words.vocabulary[start:end]) for start, end in spans
    )
    word_sums = np.hstack(
        [
            sum_logits(extract_word_features(chunk, settings), len(chunk.vocabulary))
            for chunk in chunks
        ]
    )
    text_indices = lengths_to_row_indices(words.lengths)
    num_texts = len(words.lengths)
    sums = [np.bincount(text_indices, row[words.codes], num_texts) for row in word_sums]
    sums = sum_logits(extract_bigram_features(words, settings), num_texts) + sums
    return sums[:2] / np.maximum(sums[2], 1)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model on the ``text`` of documents whose ``label`` in ``labels`` is 0 or 1, joined on ``doc_id``.

    Other label values, null ids and extra columns are ignored, and conflicting labels resolve to the maximum.
    With single-class training data, the model always predicts that class. With no training data it always
    predicts 1, since there is no evidence of low quality.
    """
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_columns("int(max(label)) AS label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .selectExpr("*", f"xxhash64(doc_id, {settings.seed}) AS draw")
        .orderBy("draw", "doc_id")
        .limit(settings.max_examples)
    )
    # This window runs over the sample only, and enforces the byte limit before rows are collected to the driver.
    cumulative_bytes = (
        "sum(octet_length(text)) OVER (PARTITION BY draw IS NULL ORDER BY draw, doc_id)"
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "doc_id", "label")
        .agg(*to_columns(f"max({sanitize_text_sql('text')}) AS text"))
        .filter(f"octet_length(text) <= {settings.max_example_bytes}")
        .selectExpr("*", f"{cumulative_bytes} AS so_far")
        .filter(f"so_far <= {settings.max_example_bytes}")
        .toArrow()
        .sort_by("doc_id")
    )
    bags = list(iter_feature_bags(sample["text"].combine_chunks(), settings))
    return QualityModel.fit(bags, sample["label"].to_pylist(), settings)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, with all columns. Rows are scored independently."""
    return documents.filter(model.score() >= min_score)
