"""Executor-side language identification: feature extraction, SVM training and one-vs-one voting."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

UNDETERMINED = "und"

_FEATURE_BITS = 15
N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHARACTERS_AT_ONCE = 1 << 18
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Steepness of the sigmoid that maps an SVM margin to a confidence: 0 gives 0.5 and 1 gives 0.98.
_SCORE_STEEPNESS = 4.0


class SparseFeatures(NamedTuple):
    """An L2-normalized sparse vector, empty if the text has no letters."""

    indices: np.ndarray
    values: np.ndarray


def features_of(text: str) -> SparseFeatures:
    """Extract hashed character 1- to 4-grams, weighted by the square root of relative frequency.

    The full text is lowercased, and each run of non-letters collapses to one separator. Square root
    scaling prevents a frequently repeated phrase from dominating the vector.
    """
    counts = np.zeros(N_FEATURES, np.int64)
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        chunk = f" {text[start : start + _CHARACTERS_AT_ONCE].lower()} "
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        if not is_letter.any():
            continue
        code_points = (code_points * is_letter)[
            np.append(True, is_letter[1:] | is_letter[:-1])
        ]
        hashes = (code_points + np.uint32(1)) * _GOLDEN_RATIO
        ngram_hashes = [hashes[code_points > 0]]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> np.uint32(15)) + code_points[offset:]
            ) * _GOLDEN_RATIO
            ngram_hashes.append(hashes)
        counts += np.bincount(
            np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS), minlength=N_FEATURES
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return SparseFeatures(
        indices, np.sqrt(nonzero_counts / max(nonzero_counts.sum(), 1))
    )


def fit_linear_svm(
    examples: Sequence[SparseFeatures],
    is_positive: np.ndarray,
    penalty: float = 1.0,
    epochs: int = 5,
) -> np.ndarray:
    """Fit a linear SVM and return its weights. ``is_positive`` marks the positive class.

    The solver is dual coordinate descent on the hinge loss (Hsieh et al., 2008), with balanced
    class weights. There is no intercept, so a text that resembles neither class has a margin
    near 0.
    """
    labels = np.where(is_positive, 1.0, -1.0).tolist()
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    upper_bounds = (penalty * len(examples) / (2 * class_sizes)).tolist()
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            residual = 1.0 - labels[i] * float(weights[indices] @ values)
            if delta := min(max(duals[i] + residual, 0.0), upper_bounds[i]) - duals[i]:
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
    return weights


class OneVsOneClassifier:
    """One-vs-one SVM classifier over language families, or over the languages of one family."""

    def __init__(
        self,
        names: Sequence[str],
        weights_by_pair: Mapping[tuple[str, str], np.ndarray],
    ) -> None:
        self.names = sorted(names)
        pairs = list(combinations(self.names, 2))
        self._weights = np.zeros((N_FEATURES, len(pairs)), np.float32)
        for i, pair in enumerate(pairs):
            self._weights[:, i] = weights_by_pair[pair]
        self._duels = np.triu_indices(len(self.names), 1)

    def winner(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the class with the most pairwise votes and a confidence from its minimum margin.

        Ties are broken by the larger minimum margin, then alphabetically by class name.
        """
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = np.full((len(self.names),) * 2, np.inf)
        margins[self._duels] = features.values @ self._weights.take(
            features.indices, axis=0
        )
        margins.T[self._duels] = -margins[self._duels]
        class_scores = list(
            zip((margins > 0).sum(axis=1).tolist(), margins.min(axis=1).tolist())
        )
        best_index = class_scores.index(max(class_scores))
        return self.names[best_index], float(
            0.5 + 0.5 * np.tanh(_SCORE_STEEPNESS / 2 * class_scores[best_index][1])
        )


class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    def __init__(
        self,
        family_classifier: OneVsOneClassifier,
        language_classifiers: Mapping[str, OneVsOneClassifier],
    ) -> None:
        self.families = family_classifier
        self.languages = dict(language_classifiers)

    def predict(self, text: str) -> tuple[str, str, float]:
        """Return the predicted family and language, and the product of their confidences."""
        features = features_of(text)
        if not self.languages or not len(features.indices):
            return UNDETERMINED, UNDETERMINED, 0.0
        family, family_confidence = self.families.winner(features)
        language, language_confidence = self.languages[family].winner(features)
        return family, language, family_confidence * language_confidence
