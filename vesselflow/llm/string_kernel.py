"""A gap-weighted subsequence kernel on words, and an SVM trained on its Nystroem approximation.

Two words are similar if they share subsequences, and each skipped character lowers a subsequence's
weight (Lodhi et al. 2002). Bounding the gaps makes the feature map sparse and linear in word
length, so a trained SVM reduces to one weight per subsequence.
"""

from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np

from vesselflow.llm.words import lengths_to_offsets, concat_ranges, run_start_mask

NGRAM_ORDERS = (3, 4)
MAX_GAPS = 2
GAP_DECAY = 0.6
FEATURE_BITS = 22

# Number of words per feature extraction batch.
BLOCK_WORDS = 2048

# Character offsets of each subsequence, relative to its first character.
SUBSEQUENCE_PATTERNS = [
    (0, *rest)
    for order in NGRAM_ORDERS
    for rest in combinations(range(1, order + MAX_GAPS), order - 1)
]


@dataclass(frozen=True)
class KernelSVM:
    """An SVM decision function on words, stored as a weighted sum of landmark features and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: list[str]) -> np.ndarray:
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        margins = [np.zeros(0)]
        for batch in batched(words, BLOCK_WORDS):
            row, feature, value = extract_features(batch)
            margins.append(
                np.bincount(row, dense_weights[feature] * value, len(batch)) + self.bias
            )
        return np.concatenate(margins)


def extract_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized feature vectors as sorted COO arrays: word index, hashed feature and value.

    Each word is padded with a space on both sides so that subsequences capture word boundaries.
    """
    chars = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)
    padded_lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word_idx = np.repeat(np.arange(len(words)), padded_lengths)
    remaining_chars = lengths_to_offsets(padded_lengths)[word_idx + 1] - np.arange(
        len(word_idx)
    )
    entries = []
    for span in sorted({pattern[-1] + 1 for pattern in SUBSEQUENCE_PATTERNS}):
        starts = np.flatnonzero(remaining_chars >= span)
        columns = [chars[starts + offset] for offset in range(span)]
        rows = word_idx[starts] << (FEATURE_BITS + 2)
        for pattern in (
            pattern for pattern in SUBSEQUENCE_PATTERNS if pattern[-1] + 1 == span
        ):
            hashes = np.full(len(starts), len(pattern), np.uint32)
            for offset in pattern:
                hashes = (hashes ^ hashes >> 15 ^ columns[offset]) * np.uint32(
                    0x9E3779B1
                )
            entries.append(
                rows | (hashes >> (32 - FEATURE_BITS) << 2 | (span - len(pattern)))
            )
    entries = np.sort(np.concatenate(entries))
    is_group_start = run_start_mask(entries >> 2)
    value = np.bincount(
        np.cumsum(is_group_start) - 1, (GAP_DECAY ** np.arange(4))[entries & 3]
    )
    keys = entries[is_group_start] >> 2
    row = keys >> FEATURE_BITS
    return (
        row,
        keys & ((1 << FEATURE_BITS) - 1),
        value / np.sqrt(np.bincount(row, value**2))[row],
    )


def kernel_matrix(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Compute the normalized kernel matrix between ``words`` and ``landmarks``."""
    column, feature, weight = extract_features(landmarks)
    order = np.argsort(feature)
    column = column[order]
    feature = feature[order]
    weight = weight[order]
    blocks = []
    for batch in batched(words, BLOCK_WORDS // 8):
        row, word_feature, value = extract_features(batch)
        match_starts = np.searchsorted(feature, word_feature)
        n_matches = np.searchsorted(feature, word_feature, side="right") - match_starts
        match_idx = concat_ranges(match_starts, n_matches)
        flat_idx = np.repeat(row * len(landmarks), n_matches) + column[match_idx]
        products = np.bincount(
            flat_idx,
            np.repeat(value, n_matches) * weight[match_idx],
            len(batch) * len(landmarks),
        )
        blocks.append(products.reshape(len(batch), -1).astype(np.float32))
    return np.vstack(blocks)


def fit_svm(
    words: list[str], labels: np.ndarray, costs: np.ndarray, landmarks: list[str]
) -> KernelSVM:
    """Minimize the squared hinge loss in the landmarks' span, using Newton steps on margin violators."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    design_matrix = np.column_stack(
        [kernel_matrix(words, landmarks) @ whitening, np.ones(len(words), np.float32)]
    )
    scaled = design_matrix * np.sqrt(costs, dtype=np.float32)[:, None]
    targets = np.float32(labels * np.sqrt(costs))
    active_mask = np.ones(len(words), bool)
    for _ in range(30):
        active = scaled[active_mask]
        coef = np.linalg.solve(
            active.T @ active + np.eye(design_matrix.shape[1]),
            targets[active_mask] @ active,
        )
        previous_mask = active_mask
        active_mask = labels * (design_matrix @ np.float32(coef)) < 1
        if (previous_mask == active_mask).all():
            break
    row, feature, value = extract_features(landmarks)
    features, inverse_idx = np.unique(feature, return_inverse=True)
    weights = np.bincount(inverse_idx, (whitening @ coef[:-1])[row] * value)
    return KernelSVM(np.int32(features), np.float32(weights), float(coef[-1]))
