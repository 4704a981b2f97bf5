"""Toxicity scoring based on the maximal-scoring segments of a text.

1. Each word is scored by the toxic-to-clean log-odds of its most significant form (the word itself or a stem), under
   a Dirichlet prior (Monroe et al., 2008). Words that match no toxicity marker get a small negative score.
2. A single linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999).
3. The top segment score of a clean text follows an extreme-value distribution that depends on text length (Karlin and
   Altschul, 1990). This gives each segment a p-value, and logistic regression maps their sum statistic to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import KeyIndex, mix64, owners, segment_sums
from gridloom.llm.frames import (
    select_id_and_text,
    map_arrow_batches,
    apply_text_udf,
    share,
    store,
    unique_column_name,
    with_struct_fields,
)
from gridloom.llm.text import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    read_prefix_bytes,
    hash_shingles,
)

SAMPLE_PER_CLASS = 20_000
SIGNIFICANCE = 0.05
_STEM_BYTES = (4, 5, 6, 7)
_PRIOR_WEIGHT = 2.0
_MIN_LOG_ODDS = math.log(5)
_MIN_Z = 3.3
_MAX_MARKERS = 1 << 17
_MIN_DRIFT = 1e-3
# Cap the intercept so that a text with no markers scores as non-toxic, regardless of class balance.
_MAX_UNMARKED_LOG_ODDS = -0.1
_COUNTING_BLOCK_BYTES = 2 << 20
_PREDICTION_SCHEMA = (
    "struct<score double, n_words long, p_value double, "
    "passages array<struct<start_byte long, end_byte long, log_odds double, p_value double>>>"
)


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(column).lower().words(NOT_ALPHANUMERIC)


def _hash_word_forms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(word indices, hashes)`` for whole words and for each stem length, skipping words that are too short."""
    octets = words.texts.octets()
    lengths = words.ends - words.starts
    forms = [(np.arange(len(lengths)), words.hashes())]
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= size)
        forms.append(
            (word_idx, mix64(read_prefix_bytes(octets, words.starts[word_idx], size)))
        )
    return forms


def find_maximal_segments(
    lows: list[float], highs: list[float]
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of each maximal-scoring segment.

    ``lows`` and ``highs`` hold the cumulative sum before and after each positive score.
    """
    stack: list[tuple[int, int, int]] = []
    for last, high in enumerate(highs):
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and lows[stack[prev_idx][0]] >= lows[first]:
                prev_idx = stack[prev_idx][2]
            if prev_idx < 0 or highs[stack[prev_idx][1]] >= high:
                break
            first, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((first, last, prev_idx))
    return [(first, last, highs[last] - lows[first]) for first, last, _ in stack]


class Markers:
    """Word forms that indicate toxic text, with their log-odds, ranked by z-score."""

    def __init__(self, forms: np.ndarray, log_odds: np.ndarray, z_scores: np.ndarray):
        is_marker = (log_odds >= _MIN_LOG_ODDS) & (z_scores >= _MIN_Z)
        order = np.lexsort((forms[is_marker], z_scores[is_marker]))
        self._index = KeyIndex(forms[is_marker][order])
        self._log_odds = np.append(log_odds[is_marker][order], 0)

    def gains(self, words: Words) -> np.ndarray:
        """Return the log-odds of each word's matching marker with the highest z-score, or zero if none matches."""
        best_idx = np.full(len(words.starts), -1)
        for word_idx, hashes in _hash_word_forms(words):
            best_idx[word_idx] = np.maximum(
                best_idx[word_idx], self._index.find(hashes)
            )
        return self._log_odds[best_idx]


@dataclass(frozen=True)
class ToxicityModel:
    """Segment-based toxicity classifier.

    Words that match no marker score ``-drift``. Clean text is expected to have ``rate * exp(-decay * s)`` segments
    per word with a score of at least ``s``.
    """

    markers: Markers
    drift: float = _MIN_DRIFT
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0

    def segments(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Return the start byte, end byte and score of each text's maximal-scoring segments."""
        gains = self.markers.gains(words)
        matches = np.flatnonzero(gains > 0)
        bounds = np.searchsorted(matches, words.bounds)
        segments_by_text = [[] for _ in words.counts()]
        for row in np.flatnonzero(np.diff(bounds)):
            word_idx = matches[bounds[row] : bounds[row + 1]]
            text_start = words.texts.bounds[row]
            highs = np.cumsum(gains[word_idx]) - self.drift * (
                word_idx - word_idx[0] - np.arange(len(word_idx))
            )
            starts, ends = (words.starts[word_idx] - text_start).tolist(), (
                words.ends[word_idx] - text_start
            ).tolist()
            segments = find_maximal_segments(
                (highs - gains[word_idx]).tolist(), highs.tolist()
            )
            segments_by_text[row] = [
                (starts[first], ends[last], score) for first, last, score in segments
            ]
        return segments_by_text

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log E-value: the expected count of segments reaching ``score`` in clean text this long."""
        return self.decay * score - math.log(self.rate * n_words)

    def evidence(self, segments: list[tuple], n_words: int) -> float:
        """Return a text's negative log p-value, combining its top segment with all others whose E-value is below 1."""
        if not segments:
            return 0.0
        best, *others = sorted(
            (self.surprise(score, n_words) for *_, score in segments), reverse=True
        )
        return _neg_log_gumbel_tail(best + sum(other for other in others if other > 0))

    def judge(self, column: pa.Array) -> list[tuple]:
        words, predictions = _tokenize(column), []
        for segments, n_words in zip(self.segments(words), words.counts().tolist()):
            evidence = self.evidence(segments, n_words)
            score = (
                1 + math.tanh((self.intercept + self.slope * math.log1p(evidence)) / 2)
            ) / 2
            passages = (
                (
                    *segment,
                    math.exp(-_neg_log_gumbel_tail(self.surprise(segment[2], n_words))),
                )
                for segment in segments
            )
            predictions.append(
                (
                    score,
                    n_words,
                    math.exp(-evidence),
                    [passage for passage in passages if passage[3] <= SIGNIFICANCE],
                )
            )
        return predictions


def _neg_log_gumbel_tail(x: float) -> float:
    """Return the negative log of the Gumbel tail probability ``1 - exp(-exp(-x))``."""
    return x if x > 30 else -math.log(-math.expm1(-math.exp(min(-x, 30))))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, list[float]]:
    """Sample labelled texts, keeping one per class from each group of near-duplicates.

    Also returns the class weights: the number of labelled documents per sampled text.
    """
    by_document = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels, label_counts = store(
        by_document.agg(F.expr("max(int(toxic) > 0) AS toxic")),
        "labels",
        toxic="count_if(toxic)",
    )
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for label in (False, True)
    )
    sampled_docs = select_id_and_text(docs).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )

    def compute_minhash(column: pa.Array) -> np.ndarray:
        hashes, bounds = hash_shingles(_tokenize(column), 5)
        min_hashes = np.full(len(column), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, owners(bounds), hashes.view(np.int64))
        return min_hashes

    by_minhash = sampled_docs.withColumn(
        "family", apply_text_udf(sampled_docs, compute_minhash, "long")
    ).groupBy("family", "toxic")
    sample, sample_counts = store(
        by_minhash.agg(F.min("text").alias("text")),
        "toxicity-sample",
        toxic="count_if(toxic)",
    )
    counts = [
        (metrics["rows"] - metrics["toxic"], metrics["toxic"])
        for metrics in (label_counts, sample_counts)
    ]
    return sample, [
        labelled / sampled if sampled else 0.0 for labelled, sampled in zip(*counts)
    ]


def _count_document_frequencies(block: pa.RecordBatch) -> tuple:
    """Count the toxic and clean documents that contain each word form. Repeats within a document count once."""
    words = _tokenize(block["text"])
    rows = owners(words.bounds)
    word_idx, hashes = map(np.concatenate, zip(*_hash_word_forms(words)))
    pairs = pa.table({"form": hashes.view(np.int64), "row": rows[word_idx]})
    pairs = pairs.group_by(["form", "row"], use_threads=False).aggregate([])
    pairs = pairs.append_column(
        "toxic", block["toxic"].cast(pa.int64()).take(pairs["row"])
    )
    counts = pairs.group_by("form", use_threads=False).aggregate(
        [("toxic", "sum"), ("row", "count")]
    )
    toxic_counts = counts["toxic_sum"].to_numpy()
    return (
        counts["form"].to_numpy(),
        toxic_counts,
        counts["row_count"].to_numpy() - toxic_counts,
    )


def _learn_markers(sample: DataFrame) -> list[Markers]:
    """Learn three marker sets: with one clean document held out, with one toxic document held out, and with all data."""
    partial_counts = map_arrow_batches(
        sample,
        _count_document_frequencies,
        "form long, toxic long, clean long",
        _COUNTING_BLOCK_BYTES,
    )
    summed = partial_counts.groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts, totals = store(
        summed, "toxicity-counts", toxic="sum(toxic)", clean="sum(clean)"
    )
    n_toxic = (totals["toxic"] or 0) + 1
    n_clean = (totals["clean"] or 0) + 1
    toxic_prior, clean_prior = (
        _PRIOR_WEIGHT * size / (n_toxic + n_clean) for size in (n_toxic, n_clean)
    )

    def score_forms(held_out_toxic: int, held_out_clean: int) -> tuple[Column, Column]:
        toxic = F.greatest(F.col("toxic") - held_out_toxic, F.lit(0)) + toxic_prior
        clean = F.greatest(F.col("clean") - held_out_clean, F.lit(0)) + clean_prior
        log_odds = F.log(toxic / (n_toxic + _PRIOR_WEIGHT - toxic)) - F.log(
            clean / (n_clean + _PRIOR_WEIGHT - clean)
        )
        return log_odds, log_odds / F.sqrt(1 / toxic + 1 / clean)

    scores = [score_forms(0, 1), score_forms(1, 0), score_forms(0, 0)]
    max_z = F.greatest(
        *(F.when(log_odds >= _MIN_LOG_ODDS, z) for log_odds, z in scores)
    )
    top_forms = (
        counts.filter(max_z >= _MIN_Z).orderBy(max_z.desc(), "form").limit(_MAX_MARKERS)
    )
    table = top_forms.select(
        "form", F.array(*(value for pair in scores for value in pair)).alias("ratings")
    ).toArrow()
    values = (
        table["ratings"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(scores), 2)
    )
    return [
        Markers(table["form"].to_numpy().view(np.uint64), *values[:, i].T)
        for i in range(len(scores))
    ]


def _evaluate_leave_one_out(
    sample: DataFrame, model: ToxicityModel, held_out: list[Markers], metric_fn
) -> list[np.ndarray]:
    """Return ``metric_fn(model, words)`` by class, evaluating each document with markers learned without it."""
    models = [replace(model, markers=markers) for markers in held_out]

    def evaluate_batch(block: pa.RecordBatch) -> tuple:
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        parts = [
            metric_fn(models[label], _tokenize(block["text"].filter(is_toxic == label)))
            for label in (0, 1)
        ]
        return (
            np.sort(is_toxic),
            np.concatenate([np.column_stack(part) for part in parts]).tolist(),
        )

    rows = map_arrow_batches(
        sample, evaluate_batch, "toxic boolean, figures array<double>"
    ).collect()
    return [
        np.array(sorted(row.figures for row in rows if row.toxic == label))
        for label in (False, True)
    ]


def _compute_marker_stats(model: ToxicityModel, words: Words) -> tuple:
    gains = model.markers.gains(words)
    return (
        words.counts(),
        segment_sums(gains > 0, words.bounds),
        segment_sums(gains, words.bounds),
    )


def _compute_segment_stats(model: ToxicityModel, words: Words) -> tuple:
    segments_by_text = model.segments(words)
    return (
        words.counts(),
        list(map(len, segments_by_text)),
        [
            sum(segment[2] - _MIN_LOG_ODDS for segment in segments)
            for segments in segments_by_text
        ],
    )


def _compute_evidence(model: ToxicityModel, words: Words) -> tuple:
    return (list(map(model.evidence, model.segments(words), words.counts().tolist())),)


def _fit_logistic(
    features_by_class: list[np.ndarray], class_weights: list[float]
) -> np.ndarray:
    """Fit the intercept and slope by Newton's method, with a small ridge penalty to handle perfect separation."""
    labels = np.repeat([0, 1], list(map(len, features_by_class)))
    features = np.column_stack(
        [np.ones(len(labels)), np.concatenate(features_by_class)]
    )
    weights = np.take(class_weights, labels)
    coefs = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - ridge * coefs
        )
        coefs += step / max(1, np.abs(step).max())
    return coefs


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> ToxicityModel:
    """Fit a model on at most ``per_class`` documents from each class, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Rows with a null in either are ignored, and a document with
    multiple labels is toxic if any label is. If either class has no examples, the model scores every text 0.
    """
    sample, class_weights = _sample_training_data(docs, labels, per_class)
    if not all(class_weights):
        return ToxicityModel(Markers(np.empty(0, np.uint64), np.empty(0), np.empty(0)))
    *held_out, markers = _learn_markers(sample)
    model = ToxicityModel(markers)

    marker_stats = _evaluate_leave_one_out(
        sample, model, held_out, _compute_marker_stats
    )
    (_, clean_rate, clean_gain), (_, toxic_rate, _) = (
        rows.sum(0) / max(1, rows[:, 0].sum()) for rows in marker_stats
    )
    # Use the log-odds of a non-marker word, with a lower bound that keeps the expected score of clean text negative.
    model = replace(
        model, drift=float(max(toxic_rate - clean_rate, 2 * clean_gain, _MIN_DRIFT))
    )

    n_words, n_segments, excess_score = (
        _evaluate_leave_one_out(sample, model, held_out, _compute_segment_stats)[0].sum(
            0
        )
        + 1
    )
    decay = float(n_segments / excess_score)
    model = replace(
        model,
        decay=decay,
        rate=float(n_segments / n_words) * math.exp(min(decay * _MIN_LOG_ODDS, 500)),
    )

    evidence = [
        np.log1p(rows[:, 0])
        for rows in _evaluate_leave_one_out(sample, model, held_out, _compute_evidence)
    ]
    intercept, slope = _fit_logistic(evidence, class_weights).tolist()
    return replace(model, intercept=min(intercept, _MAX_UNMARKED_LOG_ODDS), slope=slope)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    return apply_text_udf(
        docs, lambda column: broadcast_model.value.judge(column), _PREDICTION_SCHEMA
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of being toxic), ``n_words``, ``p_value`` and the significant ``passages``.

    Scores depend only on the text, which is never truncated, so identical texts get identical scores and ids may be
    null or duplicated. Null and empty texts score the same as any text with no markers. Other columns pass through
    unless their names collide with the added columns.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    temp_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(temp_col, _predict_toxicity(docs, model))
        .filter(F.col(temp_col).score < threshold)
        .drop(temp_col)
    )
