"""A multiple-instance sentence classifier trained on document-level labels (Viola, Platt and Zhang, NIPS 2005).

A document is a bag of sentences and is toxic if any sentence is: its score is the noisy-or `1 - prod(1 - p)` of the
sentence scores and a small leak term. A sentence's score is a logistic function of its word and character n-gram
weights. Weights are sparse and non-negative, and a sentence with no weighted features scores 0, so no amount of clean
text can dilute a toxic sentence or accumulate into a false positive.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadsieve.llm.batches import distinct_pairs, run_starts
from leadsieve.llm.words import Words, to_delimited_bytes, hash_strings

_NGRAM_SIZES = (4, 5, 6, 7)
_BASE_LOGIT = -6.0
_LEAK_PROBABILITY = 0.01

_INITIAL_WEIGHT = 0.01
_NEGLIGIBLE_WEIGHT = 1e-4
_MAX_STEP_SIZE = 0.5


@dataclass(frozen=True)
class Sentences:
    """Sentences in a batch of texts. Each has at least one word and ends at a newline or at `.`, `!` or `?` before a space."""

    words: Words
    of_word: np.ndarray
    text_of: np.ndarray
    # Byte offsets into `words.data`.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split full texts into sentences."""
        words = Words.of(texts)
        data = words.data
        punctuation_ends = (
            np.flatnonzero((data == ord(".")) | (data == ord("!")) | (data == ord("?")))
            + 1
        )
        boundaries = np.union1d(
            punctuation_ends[data[punctuation_ends] == ord(" ")],
            np.flatnonzero(data == ord("\n")),
        )
        next_boundary = np.searchsorted(boundaries, words.word_starts)
        first_words = run_starts(next_boundary)
        sentence_ids = np.repeat(
            np.arange(len(first_words), dtype=np.int32),
            np.diff(first_words, append=len(next_boundary)),
        )
        text_ids = np.searchsorted(words.offsets, first_words, "right") - 1
        return cls(
            words,
            sentence_ids,
            text_ids,
            words.word_starts[first_words],
            boundaries[next_boundary[first_words]],
        )

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, index into `features`) pairs for the features found in each sentence."""
        vocab_features, word_ids = extract_word_features(self.words.vocabulary)
        feature_ids = (
            pc.index_in(vocab_features, pa.array(features)).fill_null(-1).to_numpy()
        )
        word_features = pa.table(
            {
                "word": word_ids[feature_ids >= 0],
                "feature": feature_ids[feature_ids >= 0],
            }
        )
        has_feature = np.zeros(len(self.words.vocabulary), bool)
        has_feature[word_features["word"].to_numpy()] = True
        word_mask = has_feature[self.words.codes]
        word_occurrences = pa.table(
            {"word": self.words.codes[word_mask], "sentence": self.of_word[word_mask]}
        )
        pairs = word_occurrences.join(
            word_features, "word", join_type="inner", use_threads=False
        )
        return distinct_pairs(pairs["sentence"].to_numpy(), pairs["feature"].to_numpy())


def extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit feature keys (word hashes and space-padded byte n-grams) and the word index of each."""
    lowercased = pc.utf8_lower(vocabulary)
    data, offsets = to_delimited_bytes(lowercased, " ", " ")
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), np.diff(offsets))
    features = [hash_strings(lowercased)]
    feature_word_ids = [word_ids[offsets[:-1]]]
    ngrams = data.astype(np.uint64)
    for size in range(2, max(_NGRAM_SIZES) + 1):
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        if size in _NGRAM_SIZES:
            within_word = word_ids[: len(ngrams)] == word_ids[size - 1 :]
            features.append(ngrams[within_word])
            feature_word_ids.append(word_ids[size - 1 :][within_word])
    return np.concatenate(features), np.concatenate(feature_word_ids)


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard `-ln(1 - p)` from its summed feature weights. Hazards are additive under noisy-or."""
    return np.logaddexp(0, _BASE_LOGIT + weight_sums) - np.logaddexp(0, _BASE_LOGIT)


@dataclass(frozen=True)
class NoisyOrModel:
    """A sparse noisy-or model that stores the features with nonzero weight and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text and per-sentence scores."""
        sentence_ids, feature_ids = sentences.occurrences(self.features)
        hazards = _compute_hazards(
            np.bincount(sentence_ids, self.weights[feature_ids], len(sentences.starts))
        )
        text_hazards = _LEAK_PROBABILITY + np.bincount(
            sentences.text_of, hazards, len(sentences.words.counts)
        )
        return -np.expm1(-text_hazards), -np.expm1(-hazards)


def fit_weights(
    sentence_ids: np.ndarray,
    feature_ids: np.ndarray,
    bag_ids: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
    num_steps: int,
) -> np.ndarray:
    """Fit weights that maximize the log-likelihood of the bag labels minus `l1_penalty` times the sum of the weights.

    The first three arrays have one entry per feature occurrence; `is_toxic` and `sample_weights` have one per bag.
    Each step applies a multiplicative update based on the ratio of the gradient from toxic bags to the gradient from
    clean bags plus the penalty. A bag's gradient vanishes once one sentence explains its label, so the weight
    concentrates on that sentence's features.
    """
    weights = np.full(feature_ids.max(initial=-1) + 1, _INITIAL_WEIGHT)
    for step in range(num_steps):
        if step % 10 == 0:
            is_active = weights[feature_ids] > _NEGLIGIBLE_WEIGHT
            feature_ids = feature_ids[is_active]
            bag_ids = bag_ids[is_active]
            _, first_indices, sentence_ids = np.unique(
                sentence_ids[is_active], return_index=True, return_inverse=True
            )
            sentence_bag_ids = bag_ids[first_indices]
            feature_label_bins = feature_ids * 2 + is_toxic[bag_ids]
        weight_sums = np.bincount(sentence_ids, weights[feature_ids])
        bag_hazards = _LEAK_PROBABILITY + np.bincount(
            sentence_bag_ids, _compute_hazards(weight_sums), len(is_toxic)
        )
        bag_grads = sample_weights * np.where(
            is_toxic, np.exp(-bag_hazards) / -np.expm1(-bag_hazards), 1
        )
        sentence_grads = bag_grads[sentence_bag_ids] / (
            1 + np.exp(-_BASE_LOGIT - weight_sums)
        )
        clean_grads, toxic_grads = (
            np.bincount(
                feature_label_bins, sentence_grads[sentence_ids], 2 * len(weights)
            )
            .reshape(-1, 2)
            .T
        )
        max_update = _MAX_STEP_SIZE * (1 - step / num_steps)
        weights += np.clip(
            weights * (np.sqrt(toxic_grads / (clean_grads + l1_penalty)) - 1),
            -np.minimum(max_update, weights / 2),
            max_update,
        )
    return np.where(weights > _INITIAL_WEIGHT, weights, 0.0)
