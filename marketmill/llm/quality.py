"""A fastText-style quality classifier using supervised subword embeddings.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, character n-grams and word bigrams
are hashed to rows of a learned embedding table. A document is the average of its embeddings, and a softmax layer maps
that to the probability of high quality. Training runs on the executors, and scoring is a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm.runtime import (
    MAX_BROADCAST_KEYS,
    Columns,
    map_groups,
    release_memory,
    build_hash_sample_filter,
    rebatch_by_bytes,
    materialize,
    make_text_udf,
    whole_text,
)
from marketmill.llm.words import Ragged, hash_strings, index_words, concat_ranges, mix64
from marketmill.operators.grouping import summarize

THRESHOLD = 0.7

_BATCH_BYTES = 2**20
_MERGE_FAN_IN = 8

# Partial sum of shard models. `parameters` holds each embedding row's log-odds contribution, then the two biases.
_MODEL_SUM_SCHEMA = "shard int, models long, examples long, parameters binary"

# Reserved embedding rows outside the hash range: end of text, and any immediately repeated word.
_END_OF_TEXT, _REPEATED_WORD, _RESERVED_ROWS = range(3)


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    All labelled documents are hash-partitioned into shards of about `shard_documents`. Each shard is trained in its own
    task for `steps` SGD steps, or at least one per document, and the shard models are averaged. For a quick experiment,
    set `max_documents` to sample only that many documents.
    """

    rows: int = 2**18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    max_documents: int | None = None
    shard_documents: int = 3_000
    steps: int = 20_000
    learning_rate: float = 0.1
    seed: int = 0


class Subwords:
    """Embedding row indices for a batch of texts. A word's vector is the mean of its own row and its n-gram rows."""

    def __init__(self, texts: pa.Array, config: TrainingConfig):
        self._rows = config.rows
        vocabulary, self.words = index_words(pc.utf8_split_whitespace(texts))
        hashes = hash_strings(vocabulary)
        self.parts = self._parts(vocabulary, hashes, config.ngram_sizes)

        # One embedding row per word bigram; the last word of each text maps to the end-of-text row.
        word_hashes = hashes[self.words.values]
        next_hashes = hashes[np.roll(self.words.values, -1)]
        bigram_rows = np.where(
            word_hashes == next_hashes,
            _REPEATED_WORD,
            self._row(mix64(word_hashes) + next_hashes),
        )
        bigram_rows[self.words.offsets[1:][self.words.lengths > 0] - 1] = _END_OF_TEXT
        self.pairs = Ragged(bigram_rows, self.words.offsets)

    def averages(self, row_scores: np.ndarray) -> np.ndarray:
        """Average `row_scores` (one scalar per embedding row) over each text. Texts with no words get 0."""
        word_scores = (
            np.bincount(self.parts.rows, row_scores[self.parts.values], len(self.parts))
            / self.parts.lengths
        )
        totals = np.bincount(
            self.words.rows,
            word_scores[self.words.values] + row_scores[self.pairs.values],
            len(self.words),
        )
        return totals / np.maximum(2 * self.words.lengths, 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding rows and their weights in the average."""
        subword_counts = self.parts.lengths
        row_positions = np.zeros(self._rows, np.int32)
        for text_idx in range(len(self.words)):
            word_ids, word_counts = np.unique(self.words[text_idx], return_counts=True)
            rows_per_word = subword_counts[word_ids]
            bigram_rows = self.pairs[text_idx]
            rows = np.concatenate(
                [
                    self.parts.values[
                        concat_ranges(self.parts.offsets[word_ids], rows_per_word)
                    ],
                    bigram_rows,
                ]
            )
            weights = np.concatenate(
                [
                    np.repeat(word_counts / rows_per_word, rows_per_word),
                    np.ones(len(bigram_rows)),
                ]
            ) / max(2 * len(bigram_rows), 1)
            sorted_rows = np.sort(rows.astype(np.int32))
            distinct_rows = np.concatenate(
                [
                    sorted_rows[:1],
                    sorted_rows[1:].compress(sorted_rows[1:] != sorted_rows[:-1]),
                ]
            )
            row_positions[distinct_rows] = np.arange(len(distinct_rows))
            yield distinct_rows, np.bincount(row_positions[rows], weights).astype(
                np.float32
            )

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (mix64(hashes) >> np.uint64(32)) * np.uint64(
            self._rows - _RESERVED_ROWS
        ) >> np.uint64(32)
        return buckets.astype(np.int64) + _RESERVED_ROWS

    def _parts(
        self, vocabulary: pa.Array, hashes: np.ndarray, ngram_sizes: tuple[int, ...]
    ) -> Ragged:
        """Return the embedding rows for each word and its character n-grams, using spaces as word boundary markers."""
        padded_words = "".join(
            f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        chars = Ragged.of(
            np.frombuffer(padded_words.encode("utf-32-le"), "<u4"),
            pc.utf8_length(vocabulary).to_numpy() + 2,
        )
        remaining = np.repeat(chars.offsets[1:], chars.lengths) - np.arange(
            len(chars.values)
        )
        rows = np.full((len(remaining), len(ngram_sizes) + 1), -1, np.int32)
        rows[chars.offsets[:-1], -1] = self._row(hashes)
        ngram_hashes = np.zeros(len(remaining), np.uint64)
        for size in range(1, max(ngram_sizes) + 1):
            ngram_hashes = ngram_hashes * np.uint64(0x110001) + np.roll(
                chars.values, 1 - size
            )
            if size in ngram_sizes:
                rows[:, ngram_sizes.index(size)] = np.where(
                    remaining >= size, self._row(ngram_hashes), -1
                )
        return Ragged(rows.ravel(), chars.offsets * rows.shape[1]).where(
            rows.ravel() >= 0
        )


@dataclass(frozen=True)
class QualityModel:
    """An embedding table and a softmax layer over the labels 0 and 1."""

    training: TrainingConfig
    examples: int
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text."""
        # Averaging and the output layer are both linear, so each embedding reduces to a scalar log-odds contribution.
        log_odds = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        config = self.training
        intercept = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(
                (Subwords(texts, config).averages(log_odds.value) + intercept) / 2
            )

        return make_text_udf(spark, predict_proba, "double", _BATCH_BYTES)(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from the full `text` of every labelled document.

    Null labels, other values and labels with no matching document are ignored. A document with conflicting labels takes
    the lower one. With no training examples, the model scores every text 0.5. The result is independent of the input
    partitioning.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1))
    doc_labels = summarize(valid_labels, "doc_id", label=F.min("quality").cast("int"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), "labelled"
    )
    if config.max_documents is not None:
        doc_labels = doc_labels.where(
            build_hash_sample_filter(doc_labels, "doc_id", config.max_documents)[0]
        )
    num_examples = doc_labels.count()
    num_shards = math.ceil(num_examples / config.shard_documents)
    if not num_shards:
        return QualityModel(
            config, 0, np.zeros((config.rows, 0)), np.zeros((0, 2)), np.zeros(2)
        )

    texts = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", whole_text().alias("text")
    )
    if num_examples <= MAX_BROADCAST_KEYS:
        texts = texts.join(F.broadcast(doc_labels.select("doc_id")), "doc_id", "semi")
    shard_models = map_groups(
        _shard_training_data(texts, doc_labels, num_shards),
        ["shard"],
        lambda shard: _fit_shard(shard, config),
        _MODEL_SUM_SCHEMA,
    )
    return _average_models(shard_models, num_shards, config)


def _shard_training_data(
    texts: DataFrame, labels: DataFrame, num_shards: int
) -> DataFrame:
    """Deduplicate and shard the labelled texts. Labels are matched within each shard, so texts are shuffled once."""
    combined = texts.unionByName(labels, allowMissingColumns=True)
    sharded = combined.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
    ).repartitionById(num_shards, "shard")
    return summarize(
        sharded, "shard", "doc_id", label=F.min("label"), text=F.min("text")
    ).dropna()


def _average_models(
    models: DataFrame, num_shards: int, config: TrainingConfig
) -> QualityModel:
    """Average the shard models' log-odds, using a tree reduction so that no task holds many models."""
    while num_shards > 1:
        parent_shard = F.floor(F.col("shard") / _MERGE_FAN_IN).cast("int")
        models = map_groups(
            models.withColumn("shard", parent_shard),
            ["shard"],
            _sum_models,
            _MODEL_SUM_SCHEMA,
        )
        num_shards = math.ceil(num_shards / _MERGE_FAN_IN)
    (total,) = models.collect()
    mean_params = np.frombuffer(total.parameters, np.float32) / total.models
    return QualityModel(
        config,
        total.examples,
        mean_params[:-2, None],
        np.float32([[0, 1]]),
        mean_params[-2:],
    )


def _sum_models(group: pa.Table) -> Columns:
    # Sort before summing so that floating-point rounding doesn't depend on input row order.
    total = sum(
        np.frombuffer(params, np.float32).astype(float)
        for params in sorted(group["parameters"].to_pylist())
    )
    num_models, num_examples = (
        pc.sum(group[column]).as_py() for column in ("models", "examples")
    )
    return [
        [group["shard"][0].as_py()],
        [num_models],
        [num_examples],
        [total.astype(np.float32).tobytes()],
    ]


def _fit_shard(shard: pa.Table, config: TrainingConfig) -> Columns:
    """Minimize cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    release_memory()
    shard = shard.sort_by("doc_id")
    labels = shard["label"].to_numpy()
    batches = rebatch_by_bytes(shard.to_batches(), "text", _BATCH_BYTES)
    bags = [bag for batch in batches for bag in Subwords(batch["text"], config).bags()]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.rows, config.dimensions), np.float32)
    output_weights = rng.normal(
        scale=config.dimensions**-0.5, size=(config.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # View each embedding row as a single element to speed up writes.
    row_view = embeddings.view(f"V{embeddings.strides[0]}")
    num_steps = max(config.steps, len(bags))
    epochs = [
        rng.permutation(len(bags)) for _ in range(math.ceil(num_steps / len(bags)))
    ]
    for step, example_idx in enumerate(np.concatenate(epochs)[:num_steps]):
        rows, weights = bags[example_idx]
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        error *= config.learning_rate * (1 - step / num_steps)
        if len(rows):
            # Divide by the weights' squared L2 norm so the mean embedding moves equally far for short and long texts.
            vectors -= np.dot(
                (weights / (weights @ weights))[:, None], (output_weights @ error)[None]
            )
            row_view.put(rows, vectors.view(row_view.dtype))
        output_weights -= np.outer(hidden, error) / max(1, hidden @ hidden)
        bias -= error
    params = np.concatenate(
        [embeddings @ (output_weights[:, 1] - output_weights[:, 0]), bias]
    )
    return [[shard["shard"][0].as_py()], [1], [len(bags)], [params.tobytes()]]


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, the `score` of its full text, and `predicted` (1 if `score >= threshold`, else 0).

    Null, empty and blank texts are scored on the model's bias alone. Duplicate rows and rows with null ids are scored
    normally. Other columns are ignored, and empty input returns no rows.
    """
    scores = docs.select(
        "doc_id", model.score(docs.sparkSession, whole_text()).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, with all columns. A model trained on no examples keeps every row."""
    return (
        docs.where(model.score(docs.sparkSession, whole_text()) >= threshold)
        if model.examples
        else docs
    )
