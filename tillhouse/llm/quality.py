"""Score document quality with supervised subword embeddings, based on fastText (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. Each document's embeddings are mean-pooled
and scored with a two-class softmax. Case and punctuation are preserved because they help identify low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import SLICE_BYTES, RaggedArray, annotate, slice_by_size
from tillhouse.llm.sampling import collect_examples, sample_by_label
from tillhouse.llm.words import (
    PackedVocabulary,
    TokenizedTexts,
    hash_to_bucket,
    hash_pairs,
)

_CLASSES = (0, 1)
_HASH_BITS = 18
_NGRAM_SIZES = range(3, 5)
# A word identical to the previous one maps only to this bucket, so repetition is detected even for unseen words.
_REPEATED_WORD = 0


class _Features(NamedTuple):
    """Hashed features for a batch of texts: buckets per vocabulary entry and a bigram bucket per token position."""

    words: TokenizedTexts
    of_entry: RaggedArray
    of_pair: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> _Features:
        words = TokenizedTexts.of(texts, lambda char: None if char.isspace() else char)
        vocabulary = PackedVocabulary(words.vocabulary)
        hashes = vocabulary.hashes()
        current = hashes[words.entries]
        previous = np.concatenate([np.zeros(1, np.uint64), current])
        previous[words.offsets] = 0
        is_repeat = previous[:-1] == current
        bigrams = np.where(
            is_repeat,
            _REPEATED_WORD,
            hash_to_bucket(hash_pairs(previous[:-1], current), _HASH_BITS),
        )
        buckets, offsets = vocabulary.features(hashes, _NGRAM_SIZES, _HASH_BITS)
        padded_features = RaggedArray(buckets, np.append(offsets, len(buckets)))
        return cls(
            words._replace(entries=np.where(is_repeat, len(hashes), words.entries)),
            padded_features,
            bigrams,
        )

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Average (dimension, bucket) `weights` over each text's features. Texts without features get zeros."""
        entries = self.words.entries
        offsets = self.words.offsets
        totals = RaggedArray(entries, offsets).weigh(self.of_entry.weigh(weights).T)
        totals += RaggedArray(self.of_pair, offsets).weigh(weights)
        counts = RaggedArray(self.of_entry.lengths[entries] + 1, offsets).sums()
        return totals / np.maximum(counts, 1)[:, None]

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        for start, stop in pairwise(self.words.offsets):
            features = np.concatenate(
                [
                    self.of_entry.take(self.words.entries[start:stop]).values,
                    self.of_pair[start:stop],
                ]
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, plus the softmax layer's (dimension, class) weights and biases."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 3000,
    max_bytes: int = 1 << 23,
    embedding_dim: int = 8,
    updates: int = 8000,
    learning_rate: float = 1.0,
) -> QualityModel:
    """Train on at most `max_documents` untruncated texts, up to `max_bytes` in total, labelled 0 or 1 in `labels`.

    Other labels and null ids are ignored, and a document with both labels is an example of both classes. Labels are
    sampled before the join, so only the sampled texts are shuffled. With no training examples, every score is 0.5.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    sample_df, label_counts = sample_by_label(
        labels_df.filter(F.col("label").isin(*_CLASSES)).dropna(), max_documents
    )
    texts_df = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).join(F.broadcast(sample_df), "id")
    examples = collect_examples(
        texts_df, "text", "label", max_documents, max_bytes
    ).texts

    rng = np.random.default_rng(0)
    model = QualityModel(
        np.zeros((1 << _HASH_BITS, embedding_dim), np.float32),
        rng.normal(size=(embedding_dim, len(_CLASSES))).astype(np.float32),
        np.zeros(len(_CLASSES), np.float32),
    )
    if examples:
        bags = {
            int(label): list(_iter_feature_bags(texts))
            for label, texts in examples.items()
        }
        frequencies = np.array([label_counts[label] for label in examples], float)
        classes = rng.choice(
            list(bags), updates, p=frequencies / frequencies.sum()
        ).tolist()
        _run_sgd(
            model,
            [
                (label, *bags[label][rng.integers(len(bags[label]))])
                for label in classes
            ],
            learning_rate,
        )
    return model


def score_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, without a shuffle. A text without words is scored by the bias alone.

    The output layer is linear, so it is applied to the embeddings once, before mean pooling.
    """
    logits = (model.embeddings @ model.output).T.astype(np.float64, order="C")
    bias = model.bias

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        return [_softmax(_Features.of(texts).means(logits) + bias)[:, 1]]

    return annotate(documents, text_col, score_batch, "score double")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _iter_feature_bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch_slice in slice_by_size(
        np.array([len(text) for text in texts]), SLICE_BYTES
    ):
        yield from _Features.of(texts[batch_slice]).bags()


def _run_sgd(
    model: QualityModel,
    examples: list[tuple[int, np.ndarray, np.ndarray]],
    learning_rate: float,
) -> None:
    """Train the model in place with SGD on cross-entropy loss, one document per update, with a decaying learning rate.

    Mean pooling scales down each embedding's gradient, especially for long texts. The embedding step is therefore
    normalised so that the document's logits change by the same amount regardless of its length.
    """
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    for step, (label, buckets, frequencies) in enumerate(examples):
        lr = learning_rate * (1 - step / len(examples))
        vectors = embeddings.take(buckets, axis=0)
        pooled = frequencies @ vectors
        error = _softmax(pooled @ output + bias)
        error[label] -= 1
        if len(buckets):
            step_size = (
                lr / (frequencies @ frequencies) / np.square(output).mean(axis=1).sum()
            )
            embeddings[buckets] = vectors - np.outer(
                frequencies, step_size * (output @ error)
            )
        output -= lr * np.outer(pooled, error) / (1 + pooled @ pooled)
        bias -= lr * error
