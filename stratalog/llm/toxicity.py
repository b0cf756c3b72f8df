"""Score texts for toxicity with a recurrent network over sliding windows of words.

Each word is represented by its own embedding and by the embeddings of its character n-grams, which generalize to
inflections and compounds. A text's score is the maximum over its windows, so a toxic passage is detected at any
position. Labels apply to whole texts, so training also uses each text's highest-scoring window.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm import recurrent
from stratalog.llm.arrays import (
    iter_chunk_slices,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from stratalog.llm.corpus import limit_arrow_batch_size, sanitized_text
from stratalog.llm.scratch import ScratchSpace
from stratalog.llm.words import HashIndex, Words, combine
from stratalog.sources.files import FileSystem

_GRAM_BYTES = (4, 5, 6, 7)
_GRAM_PARTS = 7
_WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    The training sample holds at most `max_rows` distinct texts and `max_bytes` bytes, with half of each limit per
    label. Embeddings are learned for the `n_common` most frequent words, and for the `n_telling` words and n-grams most
    associated with toxic texts that have a G statistic of at least `min_evidence`. Rarer ones would cause overfitting.
    """

    max_rows: int = 8000
    max_bytes: int = 24 << 20
    n_common: int = 100
    n_telling: int = 4000
    min_evidence: float = 20
    window: int = 48
    stride: int = 36
    n_embedding: int = 8
    n_hidden: int = 8
    passes: int = 3
    steps_per_pass: int = 80
    batch_size: int = 128
    learning_rate: float = 0.02
    seed: int = 0


class ToxicityModel:
    """A picklable classifier that applies to any corpus. It holds plain arrays whose size is bounded by the config."""

    def __init__(
        self,
        recipe: TrainingConfig,
        vocabularies: dict[str, np.ndarray],
        weights: recurrent.Weights,
    ):
        self.recipe = recipe
        self.vocabularies = vocabularies
        self.weights = weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, rounded to remove batch-dependent floating-point noise."""
        scores = np.zeros(len(texts))
        for chunk in iter_chunk_slices(texts):
            words = Words.of(texts[chunk]).normalised()
            windows = _Windows(self, words)
            max_logits = np.maximum.reduceat(windows.logits(), windows.offsets[:-1])
            scores[chunk] = np.where(
                words.counts > 0, recurrent.sigmoid(max_logits.astype(np.float64)), 0
            )
        return scores.round(5)


def train(
    docs: DataFrame, labels: DataFrame, recipe: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to a bounded sample of the documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Sampling is based on a hash of the text, so it doesn't depend on ids or partitioning. Null ids and labels are
    ignored, and a text with conflicting labels counts as toxic. If there are no toxic examples, every score is 0.
    """
    texts = docs.select("doc_id", sanitized_text()).withColumn(
        "draw", F.xxhash64("text")
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    doc_stats = texts.select(
        "doc_id", "draw", F.octet_length("text").alias("bytes")
    ).join(doc_labels, "doc_id")
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        deduplicated = doc_stats.groupBy("draw", "bytes").agg(
            F.max("toxic").alias("toxic")
        )
        labelled = scratch.write(deduplicated, n_toxic=F.count_if("toxic"))
        label_by_hash = {
            text_hash: label
            for label in (False, True)
            for text_hash in _sample_text_hashes(labelled.rows, label, recipe)
        }
    sampled_hashes = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash, pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(sampled_hashes), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()], bool
    )
    return fit(
        sample["text"].combine_chunks(),
        is_toxic,
        labelled.totals["n_toxic"] / max(labelled.count, 1),
        recipe,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column between 0 and 1 that depends only on the text.

    Texts are never truncated. Null texts and texts without words score 0, and duplicate rows get identical scores.
    Other columns pass through regardless of their names, and an empty corpus returns no rows.
    """
    return limit_arrow_batch_size(docs).withColumn("score", _score_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return limit_arrow_batch_size(docs).where(_score_column(model) < threshold)


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model to a new JSON file on any file system Spark supports. Words are stored only as hashes."""
    payload = {
        "recipe": asdict(model.recipe),
        "vocabularies": model.vocabularies,
        "weights": model.weights,
    }
    FileSystem(spark, path).publish_text(
        path, json.dumps(payload, default=np.ndarray.tolist)
    )


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save_model`, so that later corpora can be scored consistently without labels."""
    payload = json.loads(FileSystem(spark, path).read_text(path))
    recipe = TrainingConfig(**payload["recipe"])
    vocabularies = {
        kind: np.array(hashes, np.uint64)
        for kind, hashes in payload["vocabularies"].items()
    }
    weights = {
        name: np.array(values, np.float32)
        for name, values in payload["weights"].items()
    }
    embeddings = {
        kind: weights[kind].reshape(-1, recipe.n_embedding) for kind in vocabularies
    }
    return ToxicityModel(recipe, vocabularies, weights | embeddings)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float, recipe: TrainingConfig
) -> ToxicityModel:
    """Train on a sample in class-balanced batches, then adjust the bias to the corpus prior `toxic_rate`."""
    rng = np.random.default_rng(recipe.seed)
    words = Words.of(texts).normalised()
    pa.default_memory_pool().release_unused()
    model = _init_model(words, is_toxic, recipe, rng)
    weights = model.weights
    windows = _Windows(model, words)
    if is_toxic.all() or not is_toxic.any():
        weights["bias"][:] = np.inf if is_toxic.any() else -np.inf
        return model
    optimiser = recurrent.Adam(weights)
    class_indices = [np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)]
    for epoch in range(recipe.passes):
        top_windows = windows.worst(windows.logits() if epoch else windows.leanings())
        learning_rate = recipe.learning_rate / (epoch + 1)
        learning_rates = {
            name: learning_rate / 4 if name in model.vocabularies else learning_rate
            for name in weights
        }
        for _ in range(recipe.steps_per_pass):
            batch = np.concatenate(
                [
                    rng.choice(indices, recipe.batch_size // 2)
                    for indices in class_indices
                ]
            )
            optimiser.step(
                windows.gradients(top_windows[batch], is_toxic[batch], rng),
                learning_rates,
            )
    weights["bias"] += np.log(toxic_rate / (1 - toxic_rate))
    return model


def _score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(sanitized_text())


def _sample_text_hashes(
    labelled: DataFrame, label: bool, recipe: TrainingConfig
) -> Iterator[int]:
    remaining_bytes = recipe.max_bytes // 2
    for row in (
        labelled.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(recipe.max_rows // 2)
        .collect()
    ):
        if row.bytes <= remaining_bytes:
            remaining_bytes -= row.bytes
            yield row.draw


def _iter_feature_hashes(
    words: Words, kind: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of the distinct words or their n-grams, each with its word's code. Spaces mark word boundaries.

    N-grams are partitioned by size and first byte to limit memory use when counting them over a whole sample.
    """
    if kind == "words":
        yield words.vocabulary_hashes(), np.arange(len(words.vocabulary))
        return
    word_bytes = words.spellings()
    padded_lengths = np.fromiter(map(len, word_bytes), np.int64, len(word_bytes)) + 2
    buffer = b" " + b"  ".join(word_bytes) + b" " * 8
    uint64_view = np.ndarray(padded_lengths.sum(), "<u8", buffer, strides=1)
    word_codes = np.repeat(
        np.arange(len(padded_lengths) + 1, dtype=np.int32), np.append(padded_lengths, 8)
    )
    partition_ids = np.frombuffer(buffer, np.uint8, padded_lengths.sum()) % _GRAM_PARTS
    for partition_id in range(_GRAM_PARTS):
        starts = np.flatnonzero(partition_ids == partition_id)
        for size in _GRAM_BYTES:
            starts = starts[word_codes[starts] == word_codes[starts + size - 1]]
            yield combine(uint64_view[starts] & (1 << 8 * size) - 1, size), word_codes[
                starts
            ]


def _init_model(
    words: Words, is_toxic: np.ndarray, recipe: TrainingConfig, rng: np.random.Generator
) -> ToxicityModel:
    """Select the vocabularies and initialize weights. Each embedding's first component encodes toxicity association."""
    doc_freqs = np.zeros((2, len(words.vocabulary)))
    for label, codes in zip(is_toxic, np.split(words.codes, words.offsets[1:-1])):
        doc_freqs[int(label), codes] += 1
    priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    vocabularies = {}
    weights = recurrent.init_weights(2 * recipe.n_embedding, recipe.n_hidden, rng)
    for kind, n_common in (("words", recipe.n_common), ("grams", 0)):
        candidates = []
        for hashes, codes in _iter_feature_hashes(words, kind):
            hashes, feature_indices = np.unique(hashes, return_inverse=True)
            counts = np.array(
                [np.bincount(feature_indices, row[codes]) for row in doc_freqs], float
            )
            total = np.maximum(counts.sum(axis=0), 1)
            association = (counts[1] + 2 * priors[1]) / (total + 2) - priors[1]
            g_statistic = (
                2
                * (counts * np.log(np.maximum(counts, 1) / (total * priors))).sum(
                    axis=0
                )
                * (association > 0)
            )
            g_statistic[np.argsort(-total)[:n_common]] = np.inf
            selected = g_statistic >= recipe.min_evidence
            candidates.append(
                (
                    hashes[selected],
                    g_statistic[selected],
                    association[selected] / priors[0],
                )
            )
        hashes, g_statistic, association = map(np.concatenate, zip(*candidates))
        top_features = np.argsort(-g_statistic)[: n_common + recipe.n_telling]
        top_features = top_features[np.argsort(hashes[top_features])]
        vocabularies[kind] = hashes[top_features]
        weights[kind] = rng.normal(
            0, 0.01, (len(top_features), recipe.n_embedding)
        ).astype(np.float32)
        weights[kind][:, 0] = 3 * association[top_features] ** 3
    return ToxicityModel(recipe, vocabularies, weights)


class _Windows:
    """Sliding windows over a batch of texts. Every text has at least one, and text `i`'s start at `offsets[i]`."""

    def __init__(self, model: ToxicityModel, words: Words):
        self._weights = model.weights
        self._recipe = model.recipe
        self._words = words
        max_start = np.maximum(words.counts - self._recipe.window, 0)
        window_counts = -(-max_start // self._recipe.stride) + 1
        self.offsets = lengths_to_offsets(window_counts)
        self._text = list_parent_indices(window_counts)
        local_starts = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts)
            * self._recipe.stride,
            max_start[self._text],
        )
        self._starts = words.offsets[self._text] + local_starts
        self._lengths = np.minimum(words.counts, self._recipe.window)[self._text]
        self._padding = len(words.vocabulary)
        self._links = {
            kind: self._link(kind, HashIndex(hashes))
            for kind, hashes in model.vocabularies.items()
        }

    def _link(self, kind: str, vocabulary: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices for each distinct word, as flat values and offsets."""
        matches = [
            (codes, *vocabulary.find(hashes))
            for hashes, codes in _iter_feature_hashes(self._words, kind)
        ]
        codes = np.concatenate([codes[hits] for codes, hits, _ in matches])
        rows = np.concatenate([rows for _, _, rows in matches])
        return rows[np.argsort(codes, kind="stable")], lengths_to_offsets(
            np.bincount(codes, minlength=self._padding + 1)
        )

    def _shares(
        self, kind: str, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word's index in `codes`, the embedding row and the scale factor for each of the words' features."""
        rows, offsets = self._links[kind]
        counts = offsets[codes + 1] - offsets[codes]
        word_indices = list_parent_indices(counts)
        return (
            word_indices,
            rows[concat_ranges(offsets[codes], counts)],
            counts[word_indices, None].astype(np.float32) ** -0.5,
        )

    def _embed(self, codes: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(codes), 2 * self._recipe.n_embedding), np.float32)
        for kind, kind_vectors in zip(self._links, np.hsplit(vectors, 2)):
            word_indices, rows, scales = self._shares(kind, codes)
            np.add.at(kind_vectors, word_indices, scales * self._weights[kind][rows])
        return vectors

    def _codes(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes of the given windows, shaped (step, window), and a mask of non-padding positions."""
        steps = np.arange(self._recipe.window)[:, None]
        mask = steps < self._lengths[window_indices]
        codes = np.full(mask.shape, self._padding)
        codes[mask] = self._words.codes[(self._starts[window_indices] + steps)[mask]]
        return codes, mask

    def _inputs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = self._embed(np.arange(self._padding + 1))
        for start in range(0, len(self._starts), _WINDOWS_AT_ONCE):
            codes, mask = self._codes(slice(start, start + _WINDOWS_AT_ONCE))
            yield vectors.take(codes, axis=0).mT, mask

    def logits(self) -> np.ndarray:
        return np.concatenate(
            [recurrent.forward(self._weights, *batch)[0] for batch in self._inputs()]
        )

    def leanings(self) -> np.ndarray:
        """Return each window's maximum per-word toxicity association, used as a proxy for logits before training."""
        return np.concatenate(
            [
                x[:, :: self._recipe.n_embedding].sum(axis=1).max(axis=0)
                for x, _ in self._inputs()
            ]
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort([-scores, self._text])[self.offsets[:-1]]

    def gradients(
        self, window_indices: np.ndarray, is_toxic: np.ndarray, rng: np.random.Generator
    ) -> recurrent.Weights:
        """Compute mean log loss gradients. Word embeddings get per-window dropout so n-grams learn to predict alone."""
        codes, mask = self._codes(window_indices)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        dropout_mask = np.ones(
            (2 * self._recipe.n_embedding, len(window_indices)), np.float32
        )
        dropout_mask[: self._recipe.n_embedding] = rng.random(len(window_indices)) > 0.3
        logits, cache = recurrent.forward(
            self._weights, self._embed(unique_codes)[inverse].mT * dropout_mask, mask
        )
        gradients, d_inputs = recurrent.backward(
            self._weights, cache, (recurrent.sigmoid(logits) - is_toxic) / len(is_toxic)
        )
        d_features = (d_inputs * dropout_mask).swapaxes(0, 1)
        d_vectors = np.stack(
            [
                np.bincount(inverse.ravel(), d_feature.ravel())
                for d_feature in d_features
            ],
            axis=1,
        )
        for kind, d_kind_vectors in zip(
            self._links, np.hsplit(d_vectors.astype(np.float32), 2)
        ):
            word_indices, rows, scales = self._shares(kind, unique_codes)
            gradients[kind] = np.zeros_like(self._weights[kind])
            np.add.at(gradients[kind], rows, scales * d_kind_vectors[word_indices])
        return gradients
