"""Single-node reference classifiers using plain-Python TF-IDF and Newton's method."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from rolesieve.sources.lexicons import Lexicons


class ReferenceModel:
    """Exactly solved logistic regression. Unlabelled texts affect only the vocabulary and IDF."""

    def __init__(
        self,
        texts: Sequence[str],
        truth: Sequence[str],
        lexicons: Lexicons,
        counts: bool = False,
    ):
        self._lexicons, self._counts = lexicons, counts
        self._stop_words = set(lexicons.terms("stop_words"))
        doc_freq = Counter(term for text in texts for term in self._terms(text))
        self.terms = sorted(
            term for term, n in doc_freq.items() if 2 <= n <= 0.9 * len(texts)
        )
        assert len(self.terms) <= 30_000
        self._idf = np.array(
            [math.log((1 + len(texts)) / (1 + doc_freq[t])) + 1 for t in self.terms]
        )
        labelled = [
            (text, label) for text, label in zip(texts, truth, strict=True) if label
        ]
        texts, truth = zip(*labelled, strict=True)
        self.classes = sorted(set(truth))
        self._matrix = self.features(texts)
        self._truth = np.array(
            [[name == label for name in self.classes] for label in truth], float
        )
        self._row_weights = self._truth @ (
            len(texts) / len(self.classes) / self._truth.sum(axis=0)
        )
        self.weights = self._solve()

    def features(self, texts: Sequence[str]) -> np.ndarray:
        term_index = {term: i for i, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(term_index)))
        for row, text in zip(matrix, texts, strict=True):
            for term, tf in self._terms(text).items():
                if term in term_index:
                    row[term_index[term]] = (1 + math.log(tf)) * self._idf[
                        term_index[term]
                    ]
            row /= np.linalg.norm(row) or 1
        if self._counts:
            return np.hstack([matrix, [self._keyword_counts(text) for text in texts]])
        return matrix

    def probabilities(self, texts: Sequence[str]) -> list[dict[str, float]]:
        probs = _softmax(self.features(texts), self.weights)
        return [dict(zip(self.classes, row, strict=True)) for row in probs]

    def objective(self, weights: np.ndarray) -> float:
        losses = -np.log((_softmax(self._matrix, weights) * self._truth).sum(axis=1))
        return self._row_weights @ losses + (weights[:, :-1] ** 2).sum() / 2

    def _terms(self, text: str) -> Counter:
        words = [
            w for w in re.findall(r"\w\w+", text.lower()) if w not in self._stop_words
        ]
        return Counter(words + [" ".join(pair) for pair in pairwise(words)])

    def _keyword_counts(self, text: str) -> list[int]:
        padded = f" {text.lower()} "
        lexicon_names = ("ai_ml", "data_science", "comp_bio", "biotech_domain", "tools")
        counts = [
            sum(term in padded for term in self._lexicons.terms(name))
            for name in lexicon_names
        ]
        return [*counts, sum(counts) - counts[3]]

    def _solve(self) -> np.ndarray:
        """Solve in the row space, which has the optimum and is small enough for a full Hessian."""
        basis = np.linalg.qr(self._matrix.T).Q
        reduced = self._matrix @ basis
        inputs = np.column_stack([reduced, np.ones(len(reduced))])
        classes = range(len(self.classes))
        weights = np.zeros((len(classes), inputs.shape[1]))
        penalty_mask = np.ones_like(weights)
        penalty_mask[:, -1] = 0
        for _ in range(50):
            probs = _softmax(reduced, weights).T
            errors = (probs - self._truth.T) * self._row_weights
            gradient = errors @ inputs + penalty_mask * weights
            if np.abs(gradient).max() < 1e-7:
                return np.column_stack([weights[:, :-1] @ basis.T, weights[:, -1]])
            curvatures = [
                [probs[a] * ((a == b) - probs[b]) for b in classes] for a in classes
            ]
            weighted = inputs.T * self._row_weights
            blocks = [
                [(weighted * curvature) @ inputs for curvature in row]
                for row in curvatures
            ]
            hessian = np.block(blocks) + np.diag(penalty_mask.ravel() + 1e-9)
            weights -= np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
        raise AssertionError("Newton's method has not converged")


def _softmax(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = matrix @ weights[:, :-1].T + weights[:, -1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
