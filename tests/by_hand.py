"""Naive reference implementations of logic that SQL cannot express, for validating results on small datasets."""

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import regex


def word_terms(text: str) -> list[str]:
    tokens = regex.findall(r"[\p{L}\p{N}_]{2,}", text)
    return tokens + [f"{first} {second}" for first, second in zip(tokens, tokens[1:])]


def char_terms(text: str) -> list[str]:
    padded = [f" {word} " for word in text.split(" ") if word]
    return [
        word[start : start + size]
        for word in padded
        for size in (3, 4, 5)
        for start in range(len(word) - size + 1)
    ]


def strip_accents(text: str) -> str:
    return regex.sub(r"\p{M}", "", unicodedata.normalize("NFKD", text))


class TfIdf:
    def __init__(
        self,
        texts: Sequence[str],
        analyzer: Callable[[str], list[str]],
        min_docs: int,
        size: int,
        max_doc_ratio: float = 1,
    ):
        self.analyze = analyzer
        term_counts = Counter()
        self.doc_counts = Counter()
        for terms in map(analyzer, texts):
            term_counts.update(terms)
            self.doc_counts.update(set(terms))
        candidates = [
            term
            for term, count in self.doc_counts.items()
            if min_docs <= count <= max_doc_ratio * len(texts)
        ]
        self.terms = sorted(candidates, key=lambda term: (-term_counts[term], term))[
            :size
        ]
        self.idf = np.array(
            [
                math.log((1 + len(texts)) / (1 + self.doc_counts[term])) + 1
                for term in self.terms
            ]
        )

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        term_index = {term: index for index, term in enumerate(self.terms)}
        weights = np.zeros((len(texts), len(term_index)))
        for row, text in zip(weights, texts):
            np.add.at(
                row,
                [term_index[term] for term in self.analyze(text) if term in term_index],
                1,
            )
            row *= self.idf
            row /= np.linalg.norm(row) or 1
        return weights


class AttributeFeatures:
    """Word and character n-gram TF-IDF features for the attribute models."""

    def __init__(self, texts: Sequence[str]):
        normalized = [strip_accents(text) for text in texts]
        self.blocks = {
            "word": TfIdf(normalized, word_terms, 3, 8000, 0.95),
            "char": TfIdf(normalized, char_terms, 4, 2500),
        }
        self.names = [
            f"{name}: {term}"
            for name, block in self.blocks.items()
            for term in block.terms
        ]

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        normalized = [strip_accents(text) for text in texts]
        return np.hstack([block.matrix(normalized) for block in self.blocks.values()])


def solve_ridge(
    matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Solve the dual normal equations of ridge regression and return the coefficients and intercept."""
    means = matrix.mean(axis=0)
    centered = matrix - means
    kernel = centered @ centered.T + penalty * np.eye(len(labels))
    coefficients = centered.T @ np.linalg.solve(kernel, labels - labels.mean())
    return coefficients, labels.mean() - means @ coefficients


def kmeans_cost(points: np.ndarray, num_clusters: int, seed: int) -> float:
    """Return the sum of squared distances after k-means++ initialization and Lloyd's iterations."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < num_clusters:
        min_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=min_distances / min_distances.sum())],
            ]
        )
    for _ in range(50):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def root_mean_square(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(values))))
