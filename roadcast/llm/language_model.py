"""A conditional random field (CRF) for word-level language identification, and its training.

Word features are hashed prefixes, suffixes and n-grams, plus lexicon membership. Labels exist only
for whole texts, so training concatenates runs of words from different texts. The transition weights
learn the cost of a language switch from these synthetic boundaries.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadcast.llm.batches import (
    distinct,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from roadcast.llm.crf import forward_backward

HASH_BITS = 18
MAX_NGRAM_LENGTH = 4
LEXICON_MIN_COUNT, LEXICON_MIN_SHARE = 3, 0.2
MEAN_RUN_WORDS = 24
CHAIN_WORDS = 128
BATCH_WORDS = 16_384
EPOCHS, MIN_STEPS, LEARNING_RATE = 2, 40, 0.15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: distinct `forms`, each word's `form` index, and text `offsets`."""

    forms: pa.Array
    form: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and reduce words to lowercase letters and marks (empty if no letters)."""
    tokens, offsets = flatten_lists(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    )
    unique_tokens, token_ids = distinct(tokens)
    letters = pc.replace_substring_regex(unique_tokens, r"[^\pL\pM]+", "")
    has_letter = pc.match_substring_regex(letters, r"\pL")
    forms, form_ids = distinct(pc.if_else(has_letter, pc.utf8_lower(letters), ""))
    return TokenizedTexts(forms, form_ids[token_ids], offsets)


def _hash_to_bucket(ngrams: np.ndarray, feature_family: int) -> np.ndarray:
    mixed = (ngrams ^ np.uint32(feature_family * 0x85EBCA6B & 0xFFFFFFFF)) * np.uint32(
        0x9E3779B1
    )
    return ((mixed ^ mixed >> 15) * np.uint32(0xC2B2AE35) >> 32 - HASH_BITS).astype(
        np.intp
    )


@dataclass
class LanguageModel:
    """Per-language feature weights, language transition weights and lexicon membership."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, forms: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a pair of (form indices, feature indices) arrays for each feature family."""
        data, offsets = flatten_bytes(forms)
        lengths = np.diff(offsets)
        form_ids = lengths_to_parent_indices(lengths)
        remaining_bytes = offsets[1:][form_ids] - np.arange(len(data))
        padded = np.pad(data, (0, MAX_NGRAM_LENGTH))
        ngrams = np.zeros(len(data), np.uint32)
        features = []
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            ngrams = ngrams << 8 | padded[size - 1 : size - 1 + len(data)]
            in_bounds = remaining_bytes >= size
            eligible_forms = np.flatnonzero(lengths >= size)
            features += [
                (form_ids[in_bounds], _hash_to_bucket(ngrams[in_bounds], 0)),
                (eligible_forms, _hash_to_bucket(ngrams[offsets[eligible_forms]], 1)),
                (
                    eligible_forms,
                    _hash_to_bucket(ngrams[offsets[eligible_forms + 1] - size], 2),
                ),
            ]
        lexicon_idx = (
            pc.index_in(forms, self.lexicon.cast(forms.type)).fill_null(-1).to_numpy()
        )
        known_forms = np.flatnonzero(lexicon_idx >= 0)
        known_idx, lang_idx = np.nonzero(self.listed[lexicon_idx[known_forms]])
        return [*features, (known_forms[known_idx], (1 << HASH_BITS) + lang_idx)]

    def scores(
        self, features: list[tuple[np.ndarray, np.ndarray]], n_forms: int
    ) -> np.ndarray:
        """Sum the weights of each form's features, by language."""
        totals = np.zeros((len(self.languages), n_forms), np.float32)
        for total, weights in zip(totals, self.weights):
            for form_ids, feature_ids in features:
                total += np.bincount(form_ids, weights[feature_ids], n_forms)
        return totals

    def word_probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its full text."""
        is_start = np.zeros(len(words.form) + 1, bool)
        is_start[words.offsets] = True
        scores = self.scores(self.features(words.forms), len(words.forms)).take(
            words.form, axis=1
        )
        return forward_backward(scores, is_start[:-1], self.transitions)[0]

    def gradients(
        self, forms: pa.Array, form_ids: np.ndarray, word_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and transitions."""
        unique_ids, form_ids = np.unique(form_ids, return_inverse=True)
        features = self.features(forms.take(unique_ids))
        is_start = np.arange(len(form_ids)) % CHAIN_WORDS == 0
        scores = self.scores(features, len(unique_ids)).take(form_ids, axis=1)
        probabilities, expected_counts = forward_backward(
            scores, is_start, self.transitions
        )

        feature_form_ids, feature_ids = map(np.concatenate, zip(*features))
        weight_gradients = np.zeros_like(self.weights)
        for lang_idx, row in enumerate(weight_gradients):
            residuals = np.bincount(
                form_ids, (word_labels == lang_idx) - probabilities[lang_idx]
            )
            row += np.bincount(feature_ids, residuals[feature_form_ids], len(row))
        observed_counts = np.zeros_like(self.transitions)
        np.add.at(observed_counts, (word_labels[:-1], word_labels[1:]), ~is_start[1:])
        return weight_gradients, observed_counts - expected_counts


def _init_model(
    words: TokenizedTexts, word_labels: np.ndarray, languages: list[str]
) -> LanguageModel:
    counts = np.zeros((len(words.forms), len(languages)))
    np.add.at(counts, (words.form, word_labels), 1)
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    in_lexicon = (counts >= LEXICON_MIN_COUNT) & (
        frequencies >= LEXICON_MIN_SHARE * frequencies.sum(1)[:, None]
    )
    lexicon_form_ids = np.flatnonzero(
        in_lexicon.any(axis=1) & (pc.binary_length(words.forms).to_numpy() > 0)
    )
    return LanguageModel(
        languages,
        words.forms.take(lexicon_form_ids),
        in_lexicon[lexicon_form_ids],
        weights=np.zeros(
            (len(languages), (1 << HASH_BITS) + len(languages)), np.float32
        ),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )


def _shuffle_word_runs(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Split the word indices into random-length runs and concatenate the runs in random order."""
    boundaries = np.unique(
        lengths_to_offsets(rng.geometric(1 / MEAN_RUN_WORDS, n_words)).clip(max=n_words)
    )
    order = rng.permutation(len(boundaries) - 1)
    return concat_ranges(boundaries[:-1][order], np.diff(boundaries)[order])


def train_language_model(
    texts: list[str], labels: list[str], seed: int = 0
) -> LanguageModel:
    """Train the CRF with AdaGrad, maximising the conditional likelihood of shuffled word runs."""
    languages = sorted(set(labels))
    words = split_words(pa.array(texts, pa.string()))
    word_labels = np.repeat(
        [languages.index(lang) for lang in labels], np.diff(words.offsets)
    ).astype(int)
    model = _init_model(words, word_labels, languages)
    rng = np.random.default_rng(seed)
    parameters = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    n_batches = len(word_labels) // BATCH_WORDS + 1
    for _ in range(max(EPOCHS, MIN_STEPS // n_batches)):
        for batch in np.array_split(
            _shuffle_word_runs(len(word_labels), rng), n_batches
        ):
            gradients = model.gradients(
                words.forms, words.form[batch], word_labels[batch]
            )
            for param, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model
