"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Each line is represented by its own features and those of the adjacent lines. A document's score is the
length-weighted mean of its lines' probabilities of being good. Only document-level labels are available, so in
training each line inherits its document's label, and documents are concatenated in pairs so that the CRF can learn
transitions between labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from kinscore.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    get_parent_indices,
    find_run_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from kinscore.llm.batches import Columns, map_batches, map_texts
from kinscore.llm.crf import LinearChainCRF
from kinscore.llm.words import WordBatch

LINE_FEATURES = (
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "stutter_share",
    "ends_sentence",
    "repeats_previous_line",
)

_SAMPLE_SCHEMA = "draw long, label long, lines long, features binary"
_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, _PUNCTUATION, _SYMBOLS)
_CLASS_OF_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LineBatch:
    """The non-blank lines in a batch of texts, with their line ``numbers``, byte ``lengths`` and ``features``."""

    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        split_texts = pc.split_pattern(texts.fill_null(""), "\n")
        lines = pc.ascii_trim_whitespace(split_texts.flatten())
        doc_offsets = split_texts.offsets.to_numpy()
        non_blank_idx = np.flatnonzero(pc.binary_length(lines).to_numpy())
        lines = lines.take(non_blank_idx)
        doc_idx = get_parent_indices(doc_offsets)[non_blank_idx]
        lengths = pc.binary_length(lines).to_numpy()
        return cls(
            non_blank_idx - doc_offsets[doc_idx],
            lengths,
            _extract_line_features(lines, doc_idx),
            np.searchsorted(non_blank_idx, doc_offsets),
        )


@dataclass(frozen=True)
class QualityModel:
    """A CRF with the mean (``centre``) and scale (``spread``) used to standardise line features."""

    field: LinearChainCRF
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 400,
        seed: int = 0,
    ) -> QualityModel:
        """Train on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        The sample is limited to the ``max_documents`` labelled documents with the lowest seeded hash; those with more
        than ``max_lines`` lines are then dropped. Null ids, other label values and ids with conflicting labels are
        ignored. With no training data, every line has probability 0.5 of being good.
        """
        sample_hash = xxhash64(lit(seed), "doc_id")
        sampled_labels = (
            labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(
                F.min("quality").cast("long").alias("label"),
                F.max("quality").alias("highest"),
            )
            .filter("label = highest")
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(sample_hash, "doc_id")
            .limit(max_documents)
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        feature_rows = map_batches(
            labelled_docs.select(sample_hash.alias("draw"), "label", "text"),
            _build_sample_rows,
            _SAMPLE_SCHEMA,
        )
        eligible_rows = feature_rows.filter(col("lines").between(1, max_lines))
        sample = (
            eligible_rows.orderBy("draw", "features").limit(max_documents).toArrow()
        )

        line_counts = sample["lines"].to_numpy()
        features = from_binary_array(sample["features"].combine_chunks(), np.float32)[
            0
        ].reshape(-1, len(LINE_FEATURES))
        mean = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
        scale = (
            np.sqrt(np.square(features - mean).sum(axis=0) / max(len(features), 1))
            + 0.01
        )
        pair_offsets = np.append(lengths_to_offsets(line_counts)[:-1:2], len(features))
        inputs = _add_context_features((features - mean) / scale, pair_offsets)
        return cls(
            LinearChainCRF.fit(
                inputs, np.repeat(sample["label"].to_numpy(), line_counts), pair_offsets
            ),
            mean,
            scale,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``line_scores`` columns, overwriting any existing columns with those names.

        ``line_scores`` lists each non-blank line's zero-based line number and its probability of being good. Null or
        blank text scores 0. Only the text column is read.

        Each row is scored independently and in full, regardless of length or duplicates. Empty input produces an
        empty result.
        """
        scores = map_texts(
            docs,
            self._judge,
            "score double, line_scores array<struct<line: long, good: double>>",
        )
        return docs.withColumns(
            {"score": scores["score"], "line_scores": scores["line_scores"]}
        )

    def _judge(self, texts: pa.Array) -> Columns:
        lines = LineBatch.of(texts)
        inputs = _add_context_features(
            (lines.features - self.centre) / self.spread, lines.bounds
        )
        good_probs = self.field.marginals(inputs, lines.bounds)
        return {
            "score": segment_sums(good_probs * lines.lengths, lines.bounds)
            / np.maximum(segment_sums(lines.lengths, lines.bounds), 1),
            "line_scores": to_list_array(
                pa.StructArray.from_arrays(
                    [lines.numbers, good_probs], ["line", "good"]
                ),
                lines.bounds,
            ),
        }


def _build_sample_rows(batch: pa.RecordBatch) -> Columns:
    lines = LineBatch.of(batch["text"])
    features = to_binary_array(
        lines.features.ravel(), lines.bounds * len(LINE_FEATURES)
    )
    return {
        "draw": batch["draw"],
        "label": batch["label"],
        "lines": np.diff(lines.bounds),
        "features": features,
    }


def _extract_line_features(lines: pa.StringArray, doc_idx: np.ndarray) -> np.ndarray:
    """Compute ``LINE_FEATURES`` for trimmed, non-empty lines. ``doc_idx`` maps each line to its document."""
    data, offsets = from_binary_array(lines, np.uint8)
    lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        get_parent_indices(offsets) * num_classes + _CLASS_OF_BYTE[data],
        minlength=len(lines) * num_classes,
    )

    words = WordBatch.of(lines)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    line_word_keys = get_parent_indices(words.bounds) << 32 | words.codes
    distinct_counts = np.diff(
        np.searchsorted(find_run_offsets(np.sort(line_word_keys)), words.bounds)
    )
    run_counts = np.diff(
        np.searchsorted(find_run_offsets(line_word_keys), words.bounds)
    )
    repeats_previous = np.zeros(len(lines), bool)
    repeats_previous[1:] = pc.equal(lines[1:], lines[:-1]).to_numpy(
        zero_copy_only=False
    ) & (doc_idx[1:] == doc_idx[:-1])
    features = [
        class_counts.reshape(-1, num_classes)[:, 1:] / lengths[:, None],
        np.log(words.counts),
        np.log(segment_sums(word_lengths, words.bounds) / words.counts),
        segment_sums(word_lengths <= 3, words.bounds) / words.counts,
        segment_sums(~has_letter, words.bounds) / words.counts,
        distinct_counts / words.counts,
        1 - run_counts / words.counts,
        np.isin(data[offsets[1:] - 1], list(b'.?"')),
        repeats_previous,
    ]
    return np.column_stack(features).astype(np.float32)


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next lines' features, edge-padding at sequence boundaries."""
    line_idx = np.arange(len(features))
    sequence_idx = get_parent_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[sequence_idx])
    next_idx = np.minimum(line_idx + 1, offsets[sequence_idx + 1] - 1)
    return np.column_stack(
        [np.ones(len(line_idx)), features, features[prev_idx], features[next_idx]]
    )
