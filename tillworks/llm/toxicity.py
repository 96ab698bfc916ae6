"""A bag-of-subwords toxicity classifier (fastText; Joulin, Grave, Bojanowski and Mikolov, 2017).

A text is represented by the mean embedding of its words' character n-grams and scored by a linear softmax layer.
Embeddings and softmax are trained jointly. A misspelt or inflected insult shares n-grams with the known form, so it
scores similarly even if unseen. The model is fitted on a bounded sample; full texts are scored without a shuffle.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    broadcast,
    col,
    count_if,
    from_json,
    lit,
    lower,
    octet_length,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.arrays import SPACE, Words, concat_ranges, segment_sums
from tillworks.llm.columns import text_or_empty
from tillworks.scratch import materialize

# N-gram lengths are in code points, with each word boundary counting as one. The whole word is also a feature.
NGRAM_LENGTHS = (3, 4, 5, 6)
NUM_BUCKETS = 2**21
SEPARATORS = string.whitespace + '.,;:!?"()[]{}<>#%&|'
# Pad every bag with this many zero vectors (about 20 words) so that one word cannot dominate a very short text.
PADDING = 400
_BLOCK_BYTES = 2**19
# Training shares memory with the Spark driver, so it expands only this many bytes, words or n-grams at a time.
_TRAINING_BLOCK = 2**16
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample is capped at `max_examples` rows, half per label, and `max_bytes` of untruncated text.
    Every n-gram in the sample gets an embedding, whichever label it is associated with.
    `label_noise` is the expected fraction of incorrect labels, which keeps the model from overfitting to them.
    """

    max_examples: int = 6000
    max_bytes: int = 24 * 2**20
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.03
    weight_decay: float = 0.01
    label_noise: float = 0.01
    seed: int = 0


class SubwordModel(NamedTuple):
    """Trained parameters. Row i of `vectors` embeds hash bucket `buckets[i]`; `softmax` has one column per label."""

    buckets: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null ids and labels are ignored. Rows are deduplicated by id, taking the maximum label and minimum text.
    Near-duplicate texts also count once, so their words are not overrepresented in a class. Null text is treated as
    empty. With no examples, or only one class, the model gives every text the same score.
    """
    texts, targets, weights = _sample_training_data(documents, labels, config)
    bags = _Bags.of_many(texts)
    del texts
    pa.default_memory_pool().release_unused()
    buckets = bags.renumber_buckets()
    return SubwordModel(
        buckets,
        *_fit(
            bags, _feature_scales(bags, len(buckets), targets), targets, weights, config
        )
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic. Null and empty texts are scored as an empty bag."""
    # The logits are linear in the embeddings, so tasks only need each bucket's contribution to the logit difference.
    buckets = model.buckets
    margins = np.diff(model.vectors @ model.softmax)[:, 0]
    bias = np.diff(model.bias)[0]

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        bucket_margins = np.bincount(buckets, margins, NUM_BUCKETS)

        def score_block(block: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(_Bags.of(block).means(bucket_margins) + bias))

        return arrays.apply_in_blocks(score_block, texts, _BLOCK_BYTES)

    return documents.withColumn("score", toxicity.asNondeterministic()(lower("text")))


class _Bags(NamedTuple):
    """Dictionary-encoded texts: each text is a list of word ids, and each distinct word a list of n-gram buckets."""

    words: np.ndarray
    text_bounds: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.of(texts, SEPARATORS)
        encoded = arrays.pack_strings(words.data, words.bounds).dictionary_encode()
        data = np.insert(arrays.unpack_strings(encoded.dictionary)[0], 0, SPACE)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        boundaries = np.flatnonzero(data[char_offsets[:-1]] == SPACE)
        widths = np.diff(boundaries) + 1
        lengths = np.column_stack(
            [widths, np.broadcast_to(NGRAM_LENGTHS, (len(widths), len(NGRAM_LENGTHS)))]
        )
        counts = np.maximum(widths[:, None] - lengths + 1, 0)
        starts = concat_ranges(
            np.repeat(boundaries[:-1], lengths.shape[1]), counts.ravel()
        )
        ends = starts + np.repeat(lengths.ravel(), counts.ravel())
        buckets = (
            arrays.range_hasher(data)(char_offsets[starts], char_offsets[ends])
            & NUM_BUCKETS - 1
        ).astype(np.int32)
        return cls(
            encoded.indices.to_numpy(),
            words.text_bounds,
            buckets,
            arrays.lengths_to_bounds(counts.sum(axis=1)),
        )

    @classmethod
    def of_many(cls, texts: pa.Array) -> "_Bags":
        """Build the same result as `of`, block by block to save memory."""
        vocabulary: dict[bytes, int] = {}
        words = []
        word_counts = []
        buckets = []
        ngram_counts = []
        for block in arrays.batch_slices(
            arrays.unpack_strings(texts)[1], _TRAINING_BLOCK
        ):
            tokens = Words.of(texts[block], SEPARATORS)
            encoded, first_new_id = arrays.pack_strings(
                tokens.data, tokens.bounds
            ).dictionary_encode(), len(vocabulary)
            word_ids = np.array(
                [
                    vocabulary.setdefault(word, len(vocabulary))
                    for word in encoded.dictionary.to_pylist()
                ],
                np.int32,
            )
            new_word_bags = cls.of(encoded.dictionary.filter(word_ids >= first_new_id))
            words.append(word_ids[encoded.indices.to_numpy()])
            word_counts.append(np.diff(tokens.text_bounds))
            buckets.append(new_word_bags.buckets)
            ngram_counts.append(np.diff(new_word_bags.word_bounds))
        vocabulary.clear()
        text_bounds, word_bounds = (
            arrays.lengths_to_bounds(np.concatenate(counts))
            for counts in (word_counts, ngram_counts)
        )
        return cls(
            np.concatenate(words), text_bounds, np.concatenate(buckets), word_bounds
        )

    def renumber_buckets(self) -> np.ndarray:
        """Reindex the used buckets from 0, in place, and return their original ids."""
        is_used = np.zeros(NUM_BUCKETS, bool)
        is_used[self.buckets] = True
        ranks = np.cumsum(is_used, dtype=np.int32)
        for _, span, _ in _iter_blocks(self.word_bounds):
            self.buckets[span] = ranks[self.buckets[span]] - 1
        return np.flatnonzero(is_used)

    def sizes(self) -> np.ndarray:
        return (
            _gather_sum(np.diff(self.word_bounds), self.words, self.text_bounds)
            + PADDING
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = _gather_sum(bucket_values, self.buckets, self.word_bounds)
        return _gather_sum(word_sums, self.words, self.text_bounds) / self.sizes()

    def shares(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `means`: per bucket, sum the text values weighted by its fraction of each bag."""
        word_sums = _scatter_sum(
            text_values / self.sizes(), self.words, self.text_bounds
        )
        return _scatter_sum(word_sums, self.buckets, self.word_bounds)

    def entries(self) -> tuple[np.ndarray, ...]:
        """Return the bags as a sparse matrix in COO format: text indices, buckets and counts."""
        ngram_counts = self.word_bounds[self.words + 1] - self.word_bounds[self.words]
        text_ids = np.repeat(
            np.arange(len(self.text_bounds) - 1),
            segment_sums(ngram_counts, self.text_bounds),
        )
        flat_indices = (
            text_ids * NUM_BUCKETS
            + self.buckets[concat_ranges(self.word_bounds[self.words], ngram_counts)]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return flat_indices // NUM_BUCKETS, flat_indices % NUM_BUCKETS, counts


def _iter_blocks(
    bounds: np.ndarray, block_size: int = _TRAINING_BLOCK
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield blocks of whole segments as (segment slice, element slice, bounds relative to the block)."""
    for segments in arrays.batch_slices(bounds, block_size):
        block_bounds = bounds[segments.start : segments.stop + 1]
        yield segments, slice(
            block_bounds[0], block_bounds[-1]
        ), block_bounds - block_bounds[0]


def _gather_sum(
    values: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum `values[indices]` within each segment."""
    return np.concatenate(
        [
            segment_sums(values.take(indices[span]), block_bounds)
            for _, span, block_bounds in _iter_blocks(bounds)
        ]
    )


def _scatter_sum(
    values: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Add each segment's value at each of its indices and return the totals."""
    totals = np.zeros(indices.max(initial=-1) + 1)
    for segments, span, block_bounds in _iter_blocks(bounds):
        np.add.at(
            totals, indices[span], np.repeat(values[segments], np.diff(block_bounds))
        )
    return totals


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Sample by id hash and return lowercased texts, labels, and weights that restore the class proportions."""
    valid_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    valid_labels = materialize(
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    negatives, positives = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(*sample_order)
        .limit(config.max_examples // 2)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    candidates = materialize(
        texts.groupBy("doc_id", "toxic").agg(
            lower(F.min(text_or_empty())).alias("text")
        )
    )

    remaining_bytes = config.max_bytes
    selected_ids = []
    for doc_id, size in (
        candidates.select("doc_id", octet_length("text"))
        .orderBy(*sample_order)
        .collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ids.append(doc_id)
    sample = candidates.filter(
        array_contains(from_json(lit(str(selected_ids)), "array<long>"), col("doc_id"))
    ).toArrow()
    sample = sample.sort_by("doc_id")
    sample = sample.filter(_near_dedup_mask(sample["text"].combine_chunks()))
    targets = sample["toxic"].to_numpy().astype(np.int64)
    class_counts = np.array(
        valid_labels.agg(*(count_if(col("toxic") == label) for label in (0, 1))).first()
    )
    weights = (
        class_counts[targets]
        / max(class_counts.sum(), 1)
        * len(targets)
        / np.bincount(targets)[targets]
    )
    return sample["text"].combine_chunks(), targets, weights


def _near_dedup_mask(texts: pa.Array) -> pa.Array:
    """Return a mask that drops near duplicates: texts with at least k/2 bottom-k shingle hashes already seen."""
    seen: set[int] = set()
    keep_mask = []
    for i in range(len(texts)):
        words = Words.of(texts[i : i + 1])
        shingles = arrays.range_hasher(words.data)(
            words.bounds[:-_SHINGLE_WORDS], words.bounds[_SHINGLE_WORDS:]
        )
        sketch = np.sort(shingles)[:_SKETCH_SIZE].tolist()
        keep_mask.append(2 * len(seen.intersection(sketch)) < _SKETCH_SIZE)
        seen.update(sketch)
    return pa.array(keep_mask, pa.bool_())


def _feature_scales(bags: _Bags, num_buckets: int, targets: np.ndarray) -> np.ndarray:
    """Compute per-bucket scale factors that allow larger embeddings for rarer, more discriminative n-grams."""
    term_freqs = np.zeros((2, num_buckets))
    doc_freqs = np.zeros(num_buckets, np.int64)
    for block, span, bounds in _iter_blocks(bags.text_bounds, _TRAINING_BLOCK // 8):
        text_ids, buckets, counts = bags._replace(
            words=bags.words[span], text_bounds=bounds
        ).entries()
        # Sublinear term frequency: repeats within a text are weaker evidence than occurrences in different texts.
        np.add.at(
            term_freqs.ravel(),
            targets[block][text_ids] * num_buckets + buckets,
            np.log2(1 + counts),
        )
        np.add.at(doc_freqs, buckets, 1)
    return (
        _feature_relevance(term_freqs) * doc_freqs / bags.shares(np.ones(len(targets)))
    )


def _feature_relevance(term_freqs: np.ndarray) -> np.ndarray:
    """Score each bucket's association with a label, combining significance (G-test) and effect size."""
    prior = term_freqs.sum(axis=1, keepdims=True) / max(term_freqs.sum(), 1)
    if not prior.all():
        return np.zeros(term_freqs.shape[1])
    log_likelihood_ratio = (
        term_freqs
        * np.log(np.maximum(term_freqs, 1) / (prior * term_freqs.sum(axis=0)))
    ).sum(axis=0)
    relevance = (
        log_likelihood_ratio * np.diff(np.log(term_freqs / prior + 2), axis=0)[0] ** 2
    )
    return relevance / (np.linalg.norm(relevance) or 1)


def _fit(
    bags: _Bags,
    scales: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Fit the embeddings, softmax weights and bias by minimising the weighted cross-entropy.

    With two labels the softmax depends only on the logit difference. The optimal embeddings therefore all lie on one
    axis, so each needs only a scalar coefficient.
    """
    class_signs = np.array([-1.0, 1.0])
    label_log_odds = class_signs[targets] * np.log(1 / config.label_noise - 1)
    softmax = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    )
    axis = np.sign(softmax @ class_signs)

    def compute_gradients(
        coefs: np.ndarray, softmax: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        gain = axis @ softmax @ class_signs
        margins = bags.means(scales * coefs) * gain + bias @ class_signs
        # The soft target is the posterior probability of toxicity, given the margin and the noisy label.
        errors = weights * (_sigmoid(margins) - _sigmoid(margins + label_log_odds))
        feature_grads = scales * bags.shares(errors)
        return [
            feature_grads * gain + config.weight_decay * (axis @ axis) * coefs,
            np.outer(feature_grads @ coefs * axis, class_signs)
            + config.weight_decay * softmax,
            errors.sum() * class_signs,
        ]

    coefs, softmax, bias = _adam(
        [np.zeros(len(scales)), softmax, -class_signs], compute_gradients, config
    )
    return [np.outer(scales * coefs, axis), softmax, bias]


def _adam(
    parameters: list[np.ndarray],
    gradient_fn: Callable[..., list[np.ndarray]],
    config: TrainingConfig,
) -> list[np.ndarray]:
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, config.steps + 1):
        for parameter, (mean, mean_square), gradient in zip(
            parameters, moments, gradient_fn(*parameters), strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            parameter -= (
                config.learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
            )
    return parameters


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
