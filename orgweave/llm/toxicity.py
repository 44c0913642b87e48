"""Toxicity classifier: logistic regression on hashed n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features are unigrams, word stems, bigrams, and skip-grams that skip one or two words. Training examples are
hash-partitioned into shards of bounded size. Each shard is trained in its own task, and the weights are averaged
across shards. L1 regularization keeps the model sparse enough to broadcast, so scoring is a single pass with no
shuffle. A long text gets the maximum score over the full text and its overlapping windows, so surrounding benign
text cannot mask an abusive passage.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.arrays import GOLDEN_GAMMA, expand_runs, counts_to_offsets, splitmix64
from orgweave.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    as_strings,
    make_text_udf,
    iter_text_slices,
)
from orgweave.runtime import checkpoint_as_table

# Prefix stems let inflected forms of a word share weights.
STEM_LENGTHS = (4, 5, 7)
MAX_SKIP = 2
# A feature gets full weight if it occurs at least once per this many words, and is down-weighted otherwise.
FULL_WEIGHT_WORDS = 300
# Sliding windows are FULL_WEIGHT_WORDS long and overlap by 50%.
_WINDOW_STEP = FULL_WEIGHT_WORDS // 2

SHARD_CHARACTERS = 8_000_000
# Caps the model size that is collected to the driver and broadcast (12 bytes per weight).
MAX_WEIGHTS = 1_000_000

# Feature hashes are unsigned 32-bit integers; the intercept is stored with them under this sentinel id.
_INTERCEPT = -1
_INTERCEPT_VALUE = 3.0
_FEATURE_FILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: hashed ``features`` in ascending order and their nonzero ``weights``."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return each text's toxicity probability, taking the maximum over the full text and its windows."""
        feature_filter = np.zeros(_FEATURE_FILTER_MASK + 1, bool)
        feature_filter[self.features & _FEATURE_FILTER_MASK] = True
        words = Words.of(texts, LETTERS_AND_DIGITS)
        hashes = words.hashes(*STEM_LENGTHS)
        sums = self._sums(hashes, words.per_text, feature_filter)
        text_indices, word_indices = _build_sliding_windows(words.per_text)
        window_sizes = np.full(len(text_indices), FULL_WEIGHT_WORDS)
        np.maximum.at(
            sums,
            text_indices,
            self._sums(
                [column[word_indices] for column in hashes],
                window_sizes,
                feature_filter,
            ),
        )
        return _sigmoid(self.intercept + sums)

    def _sums(
        self,
        hashes: list[np.ndarray],
        word_counts: np.ndarray,
        feature_filter: np.ndarray,
    ) -> np.ndarray:
        text_indices, features, values = _extract_hashed_features(
            hashes, word_counts, feature_filter
        )
        indices, found = _find_in_sorted(self.features, features)
        return np.bincount(
            text_indices[found], self.weights[indices] * values[found], len(word_counts)
        ).astype(float)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, conflicting labels resolve
    to toxic, and rows are deduplicated. With no training examples, the model scores every text as non-toxic.
    """
    sampled_labels = checkpoint_as_table(
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = checkpoint_as_table(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    [(num_examples, total_chars)] = examples.agg(
        F.count("*"), F.zeroifnull(F.sum(F.length("text")))
    ).collect()
    if num_examples == 0:
        return ToxicityModel(-math.inf, np.zeros(0, np.uint32), np.zeros(0))
    num_shards = total_chars // SHARD_CHARACTERS + 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        features, weights = _fit_shard(
            shard["text"].combine_chunks(), shard["toxic"].to_numpy() > 0, settings
        )
        return pa.table({"feature": features, "weight": weights})

    avg_weights = (
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg(
            (
                F.sum(F.col("weight").cast("decimal(18, 9)")).cast("double")
                / num_shards
            ).alias("weight")
        )
        .orderBy(F.col("feature") != _INTERCEPT, -F.abs("weight"), "feature")
        .limit(MAX_WEIGHTS)
        .toArrow()
        .sort_by("feature")
    )
    features = avg_weights["feature"].to_numpy()
    weights = avg_weights["weight"].to_numpy()
    return ToxicityModel(float(weights[0]), features[1:].astype(np.uint32), weights[1:])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add ``column`` with the maximum toxicity probability over ``text`` and its windows. Only ``text`` is used.

    Null or empty text gets the model's base rate. Rows are scored independently: identical texts get the same
    score, duplicates are preserved, and empty input gives empty output. An existing column with the same name is
    overwritten; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.intercept, model.features, model.weights)
    )
    score_udf = make_text_udf(
        lambda texts: ToxicityModel(*broadcast_model.value).scores(texts), "double"
    )
    return docs.withColumn(column, score_udf("text"))


def ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    size: int,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit ``size`` weights on sparse ``examples`` (indices, values), shuffled with a fixed seed."""
    z = np.zeros(size)
    squared_grad_sums = np.zeros(size)

    def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z_i, -settings.l1, settings.l1) - z_i
        return soft_thresholded / (
            (settings.beta + np.sqrt(n_i)) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            indices, values = examples[row]
            z_i, n_i = z[indices], squared_grad_sums[indices]
            weights = compute_weights(z_i, n_i)
            gradient = (_sigmoid(weights @ values) - labels[row]) * values
            squared_grad_sums[indices] = new_n_i = n_i + gradient**2
            z[indices] = (
                z_i
                + gradient
                - (np.sqrt(new_n_i) - np.sqrt(n_i)) / settings.alpha * weights
            )
    return compute_weights(z, squared_grad_sums)


def _build_sliding_windows(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and the flattened word indices. A text's last window is aligned to its end."""
    last_starts = word_counts - FULL_WEIGHT_WORDS
    text_indices, window_indices = expand_runs(
        np.where(last_starts > 0, (last_starts - 1) // _WINDOW_STEP + 2, 0)
    )
    starts = counts_to_offsets(word_counts)[text_indices] + np.minimum(
        window_indices * _WINDOW_STEP, last_starts[text_indices]
    )
    return text_indices, (starts[:, None] + np.arange(FULL_WEIGHT_WORDS)).ravel()


def _extract_hashed_features(
    word_hashes: list[np.ndarray],
    word_counts: np.ndarray,
    feature_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and value of each distinct feature in consecutive texts of ``word_counts`` words.

    Bigrams and skip-grams have odd hashes; unigrams and stems have even hashes.
    """
    unigrams, *stems = word_hashes
    text_bits = np.repeat(
        np.arange(len(word_counts), dtype=np.uint64) << 32, word_counts
    )
    keys = [text_bits | (hashes >> 33 << 1) for hashes in (unigrams, *stems)]
    for gap in range(1, MAX_SKIP + 2):
        pair_hashes = splitmix64(
            unigrams[:-gap] * GOLDEN_GAMMA + unigrams[gap:] + (gap > 1)
        )
        keys.append(
            (text_bits[gap:] | pair_hashes >> 32 | 1)[
                text_bits[gap:] == text_bits[:-gap]
            ]
        )
    keys = np.concatenate(keys).view(np.int64)
    keys, counts = np.unique(
        (
            keys
            if feature_filter is None
            else keys[feature_filter[keys & _FEATURE_FILTER_MASK]]
        ),
        return_counts=True,
    )
    text_indices = keys >> 32
    values = np.sqrt(
        np.minimum(1, counts * FULL_WEIGHT_WORDS / word_counts[text_indices])
    )
    return text_indices, keys.astype(np.uint32), values.astype(np.float32)


def _fit_shard(
    texts: pa.Array, labels: np.ndarray, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard and return (features, weights) for the nonzero weights and the intercept."""
    examples = []
    for text_slice in iter_text_slices(texts):
        words = Words.of(as_strings(texts[text_slice]), LETTERS_AND_DIGITS)
        text_indices, features, values = _extract_hashed_features(
            words.hashes(*STEM_LENGTHS), words.per_text
        )
        offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=text_slice.stop - text_slice.start)
        )
        examples += [
            (features[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    vocabulary, scales = _build_scaled_vocabulary(
        [features for features, _ in examples], labels
    )
    for row, (features, values) in enumerate(examples):
        indices, found = _find_in_sorted(vocabulary, features)
        scaled_values = np.append(values[found] * scales[indices], _INTERCEPT_VALUE)
        examples[row] = np.append(indices, len(vocabulary)), scaled_values.astype(
            np.float32
        )
    weights = ftrl_proximal(
        examples, labels, len(vocabulary) + 1, settings
    ) * np.append(scales, _INTERCEPT_VALUE)
    if weights[-1] == 0:
        # Too few examples to overcome the L1 penalty: fall back to the base rate, smoothed towards non-toxic.
        weights[-1] = math.log((labels.sum() + 0.1) / ((~labels).sum() + 1))
    features = np.append(vocabulary.astype(np.int64), _INTERCEPT)
    keep_mask = (weights != 0) | (features == _INTERCEPT)
    return features[keep_mask], weights[keep_mask]


def _build_scaled_vocabulary(
    examples: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features seen in at least two examples, with scales based on their absolute log-count ratio.

    Scaling by the log-count ratio between classes (Wang and Manning, 2012) helps identify discriminative words
    from few toxic examples. Word pairs get half the scale, since far more of them are rare by chance.
    """
    vocabulary, counts = np.unique(np.concatenate(examples), return_counts=True)
    vocabulary = vocabulary[counts > 1]
    counts = counts[counts > 1]
    toxic_counts = np.zeros(len(vocabulary))
    for row in np.flatnonzero(labels):
        toxic_counts[_find_in_sorted(vocabulary, examples[row])[0]] += 1
    toxic_fraction = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    log_ratio = np.log1p(toxic_counts / toxic_fraction) - np.log1p(
        (counts - toxic_counts) / (1 - toxic_fraction)
    )
    return vocabulary, np.abs(log_ratio) / np.where(vocabulary & 1, 4, 2)


def _find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``sorted_values`` of the matching ``queries``, and a mask of which queries matched."""
    indices = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )
    return indices[found], found


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
