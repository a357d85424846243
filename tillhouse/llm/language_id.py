"""Word- and document-level language identification with a linear-chain conditional random field.

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition weights use
neighbouring words to resolve ambiguous ones, while still allowing the language to switch at any word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import RaggedArray, annotate, lengths_to_offsets
from tillhouse.llm.crf import forward_backward, potentials
from tillhouse.llm.sampling import collect_examples
from tillhouse.llm.words import PackedVocabulary, TokenizedTexts, hash_pairs

UNDETERMINED = "und"

_FIELDS = "lang_pred string, score double, lang_spans array<struct<start int, end int, lang string>>"
_HASH_BITS = 17
_NGRAM_SIZES = range(1, 4)
_AFFIX_LETTERS = 4
_LEXICON_MIN_COUNT = 4
# Longer texts are split into evenly sized chains, which are labelled together in one batch.
_CHAIN_WORDS = 256

_TRAINING_CHAIN_WORDS = (1, 2, 4, 8, 32)
_WORDS_PER_STEP = 2048
_SWITCHES_PER_WORD = 0.02
_LEARNING_RATE = 0.15


class Lexicons(NamedTuple):
    """Sorted hashes of common words, each paired with a hash of the set of languages in which the word is common."""

    words: np.ndarray
    listings: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> Lexicons:
        """Build the lexicons from one tokenized text per language."""
        hashes = PackedVocabulary(words.vocabulary).hashes()
        memberships = np.zeros_like(hashes)
        for language, (start, stop) in enumerate(pairwise(words.offsets)):
            is_common = (
                np.bincount(words.entries[start:stop], minlength=len(hashes))
                >= _LEXICON_MIN_COUNT
            )
            memberships[is_common] = hash_pairs(memberships[is_common], language)
        indices = np.flatnonzero(memberships)
        indices = indices[np.argsort(hashes[indices])]
        # Append a maximum-value sentinel so that searchsorted always returns a valid index.
        return cls(
            np.append(hashes[indices], ~np.uint64(0)),
            np.append(memberships[indices], np.uint64(0)),
        )

    def features(self, vocabulary: pa.LargeBinaryArray) -> RaggedArray:
        """Extract the lexicon, n-gram and affix features of each word."""
        packed_vocabulary = PackedVocabulary(vocabulary)
        hashes = packed_vocabulary.hashes()
        indices = np.searchsorted(self.words, hashes)
        memberships = self.listings[indices] * (self.words[indices] == hashes)
        return packed_vocabulary.features(
            hash_pairs(memberships, 0), _NGRAM_SIZES, _HASH_BITS, _AFFIX_LETTERS
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language identification CRF with (language, feature) emission weights, start weights and transition weights."""

    languages: tuple[str, ...]
    lexicons: Lexicons
    weights: np.ndarray
    start: np.ndarray
    transitions: np.ndarray

    def label(self, texts: Sequence[str]) -> list[Sequence]:
        """Return each text's predicted language, that language's expected fraction of words, and monolingual spans."""
        words = TokenizedTexts.of(
            [text if any(map(str.isalpha, text)) else "" for text in texts], _letter
        )
        counts = np.diff(words.offsets)
        emissions = potentials(
            self.lexicons.features(words.vocabulary).weigh(self.weights)
        ).take(words.entries, axis=0)
        marginals = forward_backward(
            emissions, _chain_lengths(counts), self.start, self.transitions
        ).labels

        expected = RaggedArray(marginals.astype(np.float64), words.offsets).sums()
        predicted = np.array([*self.languages, UNDETERMINED], object)[
            np.where(counts > 0, expected.argmax(axis=1), -1)
        ]
        scores = np.minimum(expected.max(axis=1) / np.maximum(counts, 1), 1.0) * (
            predicted != UNDETERMINED
        )
        return [predicted, scores, self._spans(words, marginals.argmax(axis=1))]

    def _spans(self, words: TokenizedTexts, labels: np.ndarray) -> pa.ListArray:
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
        start_indices = bounds[:-1]
        end_indices = bounds[1:] - 1
        starts = words.starts[start_indices]
        ends = words.starts[end_indices] + words.lengths[end_indices]
        languages = pa.array(self.languages).take(labels[start_indices])
        spans = pa.StructArray.from_arrays(
            [starts, ends, languages], ["start", "end", "lang"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(bounds, words.offsets), spans)


def fit_language_model(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 4000,
    max_bytes: int = 1 << 22,
    steps: int = 400,
) -> LanguageModel:
    """Train on up to `max_documents` untruncated texts with a non-null language, totalling at most `max_bytes`.

    Each document has a single label, so code-switched examples are synthesised by splicing runs of their words.
    Training maximises their conditional likelihood with `steps` AdaGrad updates. With no training data, the model
    predicts `und` for every text.
    """
    examples = collect_examples(documents, text, lang, max_documents, max_bytes)
    corpora = {name: " ".join(texts) for name, texts in examples.texts.items()}
    corpora = {
        name: corpus
        for name, corpus in corpora.items()
        if any(map(str.isalpha, corpus))
    }
    words = TokenizedTexts.of(list(corpora.values()), _letter)
    languages = tuple(map(str, corpora)) or (UNDETERMINED,)
    shapes = (
        (len(languages), 1 << _HASH_BITS),
        len(languages),
        (len(languages), len(languages)),
    )
    model = LanguageModel(
        languages,
        Lexicons.of(words),
        *(np.zeros(shape, np.float32) for shape in shapes),
    )
    if len(languages) > 1:
        _train(
            model,
            words,
            np.array([examples.totals[name] for name in corpora], float),
            steps,
        )
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add lang_pred, score and lang_spans columns without a shuffle.

    lang_pred is the language with the highest expected word count, with ties broken alphabetically, and score is
    its expected fraction of the words. lang_spans are runs of words with the same most likely language, as code
    point ranges (end exclusive). A text with no letters gets `und`, a score of 0 and no spans.
    """
    return annotate(documents, text, model.label, _FIELDS)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep documents whose predicted language is in `languages` (default: any) with a score of at least `min_score`.

    Rows are returned unchanged. If the model had no training data and `languages` is not set, only texts with no
    letters are dropped.
    """
    labelled = identify_languages(
        documents.select(F.struct("*").alias("row")), model, f"row.{text}"
    )
    if languages is None and model.languages == (UNDETERMINED,):
        return labelled.filter(F.size("lang_spans") > 0).select("row.*")
    is_allowed = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(list(languages))
    )
    return labelled.filter(is_allowed & (F.col("score") >= min_score)).select("row.*")


def _letter(character: str) -> str | None:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else None


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    n_chains = -(-word_counts // _CHAIN_WORDS)
    chain_indices = np.arange(n_chains.sum()) - np.repeat(
        lengths_to_offsets(n_chains)[:-1], n_chains
    )
    return (np.repeat(word_counts, n_chains) + chain_indices) // np.repeat(
        n_chains, n_chains
    )


def _train(
    model: LanguageModel, words: TokenizedTexts, doc_counts: np.ndarray, steps: int
) -> None:
    """Fit the model in place. `words` holds one text per language, and `doc_counts` each language's document count."""
    features = model.lexicons.features(words.vocabulary)
    # Very short texts rely on the true class priors, so add only enough smoothing to sample rare languages.
    frequencies = 0.8 * doc_counts / doc_counts.sum() + 0.2 / len(doc_counts)
    parameters = model.weights, model.start, model.transitions
    squared_grad_sums = [np.full_like(param, 1.0) for param in parameters]
    one_hot = np.eye(len(doc_counts), dtype=np.float32)
    rng = np.random.default_rng(0)

    for step in range(steps):
        length = _TRAINING_CHAIN_WORDS[step % len(_TRAINING_CHAIN_WORDS)]
        token_ids, labels = _spliced_chains(words, frequencies, length, rng)
        batch = features.take(token_ids)
        lengths = np.full(len(labels) // length, length)
        marginals = forward_backward(
            potentials(batch.weigh(model.weights)),
            lengths,
            model.start,
            model.transitions,
        )

        targets = one_hot[labels]
        residuals = targets - marginals.labels
        transition_starts = np.flatnonzero(np.arange(1, len(labels) + 1) % length)
        gradients = (
            np.stack(
                [
                    np.bincount(batch.values, r.repeat(batch.lengths), 1 << _HASH_BITS)
                    for r in residuals.T
                ]
            ),
            residuals[::length].sum(axis=0),
            targets[transition_starts].T @ targets[transition_starts + 1]
            - marginals.transitions,
        )
        for param, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            gradient = gradient.astype(np.float32)
            squared_grad_sum += gradient * gradient
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)


def _spliced_chains(
    words: TokenizedTexts,
    frequencies: np.ndarray,
    length: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample chains of `length` words, each spliced from one or more runs of real text. Return token ids and labels."""
    positions = np.arange(_WORDS_PER_STEP)
    run_ids = (
        np.cumsum(
            (positions % length == 0)
            | (rng.random(_WORDS_PER_STEP) < _SWITCHES_PER_WORD)
        )
        - 1
    )
    labels = rng.choice(len(frequencies), run_ids[-1] + 1, p=frequencies)[run_ids]
    word_indices = (
        rng.integers(1 << 40, size=run_ids[-1] + 1)[run_ids] + positions
    ) % np.diff(words.offsets)[labels]
    return words.entries[words.offsets[labels] + word_indices], labels
