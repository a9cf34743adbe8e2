"""Toxicity scoring with a subsequence string-kernel SVM trained on labelled sentences.

A sentence's toxicity is the maximum over its words, so training uses multiple-instance learning
(Andrews et al. 2002): every word of a clean sentence is a negative example, and each toxic sentence
contributes its highest-scoring word as a positive. The kernel is robust to inserted or deleted
characters. Logistic regression converts a document's highest margins into a probability.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.llm.boosting import sigmoid
from vesselflow.llm.frames import doc_id, stratified_sample
from vesselflow.llm.string_kernel import KernelSVM, fit_svm
from vesselflow.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
    strings_from_buffer,
    to_utf8_bytes,
)
from vesselflow.storage.working import working_tables

# Per-class limits on the training sample, in documents and in bytes.
TRAINING_ROWS = 4_000
TRAINING_BYTES = 8 << 20

LANDMARKS = 768
TRAINING_PASSES = 3
SVM_COST = 4.0

# Number of highest-scoring clean words added as negatives in each pass.
HARD_NEGATIVES = 1_500

# Each toxic word is augmented with this many obfuscated variants, at a much lower weight.
OBFUSCATIONS_PER_WORD = 3

# Lengths of the word prefixes used as cues to attribute a document's label to its sentences.
STEM_LENGTHS = (3, 4, 5, 6, 7, 9, 12)

# A stem must occur in enough toxic texts that the probability of this happening by chance is below this level.
CUE_SIGNIFICANCE_LEVEL = 0.005

# Longer words are scored in chunks of this size to bound the kernel's memory use.
PIECE_BYTES = 48

# Distinct words are scored once per slice, so slices are large.
SCORING_SLICE_BYTES = 8 << 20

_SENTENCE_END = r"[.!?]\s+|\n"


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and logistic coefficients (``curve``) over ``_extract_text_features``."""

    machine: KernelSVM
    curve: np.ndarray


class BagsOfWords:
    """Texts as bags of words: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owner[i]``."""

    def __init__(self, texts: pa.Array):
        words, counts = zip(
            *(_normalize_words(texts[rows]) for rows in slice_by_bytes(texts))
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = np.concatenate(counts)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def spelled(self, codes: np.ndarray) -> list[str]:
        return self.vocabulary.take(codes).to_pylist()

    def worst(self, word_scores: np.ndarray, floor: float) -> np.ndarray:
        """Return the position of each text's highest-scoring word, if its score exceeds ``floor``."""
        positions = np.flatnonzero(word_scores > floor)
        positions = positions[
            np.lexsort((-word_scores[positions], self.owner[positions]))
        ]
        return positions[run_start_mask(self.owner[positions])]


def train(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on a sample of whole texts, capped per class in rows and bytes.

    Texts may be single sentences or documents, and are deduplicated. If either class is missing, the
    model predicts the smoothed toxic rate for every text, which is 0.5 if there are no labels at all.
    """
    with working_tables(docs.sparkSession) as store:
        grouped = stratified_sample(docs, labels, "toxic", training_rows).groupBy(
            "text", "label"
        )
        sample = store(
            grouped.agg(
                F.min("doc_id").alias("doc_id"), F.sum("weight").alias("weight")
            )
        )
        sizes = sample.select("doc_id", "label", F.octet_length("text").alias("size"))
        running_total = F.sum("size").over(
            Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
        )
        cumulative_sizes = sizes.filter(F.col("size") <= training_bytes).withColumn(
            "size", running_total
        )
        within_budget = F.broadcast(
            cumulative_sizes.filter(F.col("size") <= training_bytes)
        )
        table = (
            sample.join(within_budget, "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )
        class_totals = dict(sample.groupBy("label").agg(F.sum("weight")).collect())
    texts = table["text"].combine_chunks()
    targets = table["label"].to_numpy()
    svm = KernelSVM(np.zeros(0, np.int32), np.zeros(0, np.float32), bias=-1.0)
    if len(set(targets)) < 2:
        return ToxicityModel(
            svm,
            np.array(
                [
                    np.log((class_totals.get(1, 0) + 1) / (class_totals.get(0, 0) + 1)),
                    0,
                    0,
                    0,
                    0,
                ]
            ),
        )
    svm = _fit_sentence_svm(*_label_sentences(texts, targets == 1)) or svm
    weights = (np.array([class_totals[0], class_totals[1]]) / np.bincount(targets))[
        targets
    ]
    return ToxicityModel(
        svm,
        _fit_logistic_regression(
            _extract_text_features(svm, texts), targets, weights / weights.mean()
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, computed only from its full text.

    A null or empty text is scored like a non-toxic one.
    """
    return docs.select(
        doc_id(),
        apply_text_udf(
            partial(_score_texts, model), "double", SCORING_SLICE_BYTES
        ).alias("score"),
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        sigmoid(
            (_extract_text_features(model.machine, texts) * model.curve).sum(axis=1)
        )
    )


def _extract_text_features(svm: KernelSVM, texts: pa.Array) -> np.ndarray:
    """Build per-text features: intercept, top two margins scaled to [0, 1], and log count and density of toxic words."""
    bags = BagsOfWords(texts)
    margins = np.float32(svm.margins(bags.vocabulary.to_pylist()))[bags.codes]
    n_toxic_words = np.bincount(bags.owner, np.clip(margins + 0.5, 0, 1), len(texts))
    top_margins = np.zeros((2, len(texts)))
    for row in top_margins:
        positions = bags.worst(margins, floor=-0.5)
        row[bags.owner[positions]] = np.minimum(margins[positions] + 0.5, 1)
        margins[positions] = -1
    density = np.log1p(100 * n_toxic_words / (bags.counts + 100))
    return np.column_stack(
        [np.ones(len(texts)), *top_margins, np.log1p(n_toxic_words), density]
    )


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words without punctuation, symbols or invisible characters, and per-text word counts.

    Three or more consecutive single letters are merged into one word. Words over ``PIECE_BYTES`` are split.
    """
    # Use regexes only for non-ASCII characters; a byte translation table is much faster for ASCII.
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM\pZ]", "")
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\PZ]", " ")
    punctuation = string.punctuation.encode()
    words = TokenizedTexts(
        [
            text_bytes.translate(None, punctuation)
            for text_bytes in to_utf8_bytes(pc.utf8_lower(texts))
        ]
    )
    is_single_char = words.ends - words.starts == 1
    trigrams = words.windows(3)
    spaced_starts = trigrams[
        is_single_char[trigrams]
        & is_single_char[trigrams + 1]
        & is_single_char[trigrams + 2]
    ]
    is_word_start = np.ones(len(is_single_char) + 1, bool)
    is_word_start[spaced_starts + 1] = is_word_start[spaced_starts + 2] = False
    data = words.data[words.inside]
    word_offsets = lengths_to_offsets(words.ends - words.starts)[is_word_start]

    n_chunks = -(np.diff(word_offsets) // -PIECE_BYTES)
    chunk_starts = np.repeat(word_offsets[:-1], n_chunks) + PIECE_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    while (is_continuation_byte := data[chunk_starts] >> 6 == 2).any():
        chunk_starts -= is_continuation_byte
    text_idx = np.repeat(words.owner[is_word_start[:-1]], n_chunks)
    return strings_from_buffer(data, np.append(chunk_starts, len(data))), np.bincount(
        text_idx, minlength=len(texts)
    )


def _label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[BagsOfWords, np.ndarray, np.ndarray]:
    """Return the texts' sentences, their labels, and an initial toxicity estimate for each word.

    All sentences of a clean text are labelled clean (-1). In a toxic text, sentences with a likely
    toxic word are labelled toxic (1), and the rest are left unlabelled (0).
    """
    sentence_lists = pc.split_pattern_regex(texts, _SENTENCE_END)
    text_idx = pc.list_parent_indices(sentence_lists).to_numpy()
    sentences = BagsOfWords(sentence_lists.flatten())
    word_toxicity = _estimate_word_toxicity(
        sentences.vocabulary, sentences.codes, text_idx[sentences.owner], is_toxic
    )
    has_toxic_word = (
        np.bincount(
            sentences.owner[(word_toxicity > 0.5)[sentences.codes]],
            minlength=len(text_idx),
        )
        > 0
    )
    return sentences, np.where(is_toxic[text_idx], has_toxic_word, -1), word_toxicity


def _estimate_word_toxicity(
    vocabulary: pa.Array, codes: np.ndarray, owner: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Estimate each word's toxicity as the toxic fraction of texts containing its stem, if that stem is a cue.

    Cues are selected greedily, down-weighting toxic texts by the number of cues that already cover them.
    This avoids flagging words that only co-occur with toxic words or appear in many duplicates of one text.
    """
    terminated_words = pc.binary_join_element_wise(vocabulary, "", " ")
    stems = pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated_words, 0, n) for n in STEM_LENGTHS]
    ).dictionary_encode()
    stem_codes = stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)
    n_stems = len(stems.dictionary)

    def get_text_stem_pairs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(
            (owner[positions] * n_stems + stem_codes[:, codes[positions]]).ravel()
        )
        return np.divmod(pairs[run_start_mask(pairs)], max(n_stems, 1))

    n_clean = np.zeros(n_stems)
    clean_positions = np.flatnonzero(~is_toxic[owner])
    for positions in np.split(
        clean_positions, np.flatnonzero(run_start_mask(owner[clean_positions] // 256))
    ):
        n_clean += np.bincount(get_text_stem_pairs(positions)[1], minlength=n_stems)
    text_idx, stem_idx = get_text_stem_pairs(np.flatnonzero(is_toxic[owner]))
    n_toxic = np.bincount(stem_idx, minlength=n_stems)
    # Reweight to a 4:1 clean-to-toxic ratio, regardless of the sample's class balance.
    weighted_n_clean = n_clean * 4 * is_toxic.sum() / (~is_toxic).sum()
    precision = n_toxic / (n_toxic + weighted_n_clean + 0.5)
    text_idx = text_idx[precision[stem_idx] > 0.5]
    stem_idx = stem_idx[precision[stem_idx] > 0.5]
    candidates, stem_idx = np.unique(stem_idx, return_inverse=True)
    n_cues = np.zeros(len(is_toxic))
    is_cue = np.zeros(n_stems, bool)
    min_gain = min(
        np.log(CUE_SIGNIFICANCE_LEVEL) / np.log(is_toxic.mean()), is_toxic.sum() / 10
    )
    while stem_idx.size:
        gain = (
            np.bincount(stem_idx, (1 + n_cues[text_idx]) ** -0.5, len(candidates))
            - weighted_n_clean[candidates]
        )
        if gain[best := np.argmax(gain)] < min_gain:
            break
        is_cue[candidates[best]] = True
        n_cues[text_idx[stem_idx == best]] += 1
        is_candidate = (stem_idx != best) & (gain[stem_idx] >= min_gain)
        text_idx = text_idx[is_candidate]
        stem_idx = stem_idx[is_candidate]
    return np.minimum(
        (precision * is_cue)[stem_codes].max(axis=0), precision[stem_codes[-1]]
    )


def _fit_sentence_svm(
    sentences: BagsOfWords, sentence_labels: np.ndarray, margins: np.ndarray
) -> KernelSVM | None:
    """Alternate between selecting positive instances and hard negatives by ``margins``, and fitting the SVM."""
    vocab_size = len(sentences.vocabulary)
    word_labels = sentence_labels[sentences.owner]
    n_clean = np.bincount(sentences.codes[word_labels < 0], minlength=vocab_size)
    clean_codes = np.flatnonzero(n_clean)
    if not clean_codes.size or not (sentence_labels > 0).any():
        return None
    negatives = clean_codes[:: max(1, len(clean_codes) // HARD_NEGATIVES)]
    for remaining_passes in reversed(range(TRAINING_PASSES)):
        toxic_margins = np.where(
            word_labels > 0, np.float32(margins)[sentences.codes], -np.inf
        )
        positives, n_toxic = np.unique(
            sentences.codes[sentences.worst(toxic_margins, -np.inf)], return_counts=True
        )
        hard_negatives = clean_codes[
            np.argsort(-margins[clean_codes], kind="stable")[:HARD_NEGATIVES]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        positives_by_frequency = positives[np.argsort(-n_toxic, kind="stable")]
        landmarks = list(
            dict.fromkeys([*positives_by_frequency[: LANDMARKS // 2], *hard_negatives])
        )[:LANDMARKS]
        toxic_words = sentences.spelled(positives)
        positive_costs = np.concatenate(
            [4 * np.sqrt(n_toxic), *[np.sqrt(n_toxic) / 16] * OBFUSCATIONS_PER_WORD]
        )
        svm = fit_svm(
            [
                *toxic_words,
                *_obfuscate_words(toxic_words),
                *sentences.spelled(negatives),
            ],
            np.repeat([1, -1], [len(positive_costs), len(negatives)]),
            SVM_COST * np.concatenate([positive_costs, np.sqrt(n_clean[negatives])]),
            sentences.spelled(landmarks),
        )
        if remaining_passes:
            margins = svm.margins(sentences.vocabulary.to_pylist())
    return svm


def _obfuscate_words(words: list[str]) -> list[str]:
    """Return variants of each word, each with an underscore inserted at one of several evenly spaced positions."""
    insertions = (
        (word, len(word) * step // (OBFUSCATIONS_PER_WORD + 1))
        for step in range(1, OBFUSCATIONS_PER_WORD + 1)
        for word in words
    )
    return [f"{word[:position]}_{word[position:]}" for word, position in insertions]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method. A ridge penalty keeps coefficients finite on separable data."""
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([0.01] + [0.3] * (features.shape[1] - 1))
    for _ in range(25):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + ridge, gradient
        )
    return coefficients
