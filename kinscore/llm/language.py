"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is encoded in the
longest context in which it was observed, with an escape cost for every longer one. Bytes that a longer context would
have encoded are excluded from the shorter ones. Counts are frozen after training, so a text's code length is exact
and independent of other texts. The predicted language is the one that encodes the text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from kinscore.llm.arrays import (
    find,
    from_binary_array,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from kinscore.llm.batches import Columns, split_batch, map_partitions, map_texts
from kinscore.llm.frames import stored
from kinscore.operators.joins import join_dimension
from kinscore.sources.scratch import staging

UNDETERMINED = "und"
MAX_ORDER = 6

# Each byte of text expands to several 64-bit values, so process texts in small chunks to limit memory use.
CHUNK_BYTES = 2**20

_LEFT_PADDING = b" " * 7


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the ``order`` bytes before it into an integer, and return these with per-text offsets.

    Texts are left-padded with spaces.
    """
    padded_texts = pc.binary_join_element_wise(
        _LEFT_PADDING, texts.cast(pa.binary()).fill_null(b""), b""
    )
    data, offsets = from_binary_array(padded_texts, np.uint8)
    ngrams = np.ndarray(
        len(data) - len(_LEFT_PADDING), ">i8", data, strides=(1,)
    ) & _ngram_mask(order)
    padding_starts = offsets[1:-1] - len(_LEFT_PADDING)
    ngrams = np.delete(
        ngrams,
        concat_ranges(padding_starts, np.full(len(padding_starts), len(_LEFT_PADDING))),
    )
    return ngrams, offsets - len(_LEFT_PADDING) * np.arange(len(offsets))


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1


class _ContextLevel(NamedTuple):
    """Statistics for the contexts of one order.

    ``shadows`` holds the PPM exclusion counts: the total count, in the next shorter context, of the bytes observed
    after each context.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    shadows: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, derived from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices].astype(np.float64)
        self._levels = []
        for context_length in range(order, -1, -1):
            suffixes, suffix_indices = np.unique(
                ngrams & _ngram_mask(context_length - 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_indices, counts)
            offsets = find_run_offsets(ngrams >> 8)
            contexts = ngrams[offsets[:-1]] >> 8
            exclusion_counts = segment_sums(suffix_counts[suffix_indices], offsets)
            self._levels.append(
                _ContextLevel(
                    context_length,
                    ngrams,
                    counts,
                    contexts,
                    segment_sums(counts, offsets),
                    np.diff(offsets),
                    exclusion_counts,
                )
            )
            ngrams, counts = suffixes, suffix_counts

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the bytes before it."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = num_excluded_symbols = 0
        for level in self._levels:
            level_ngrams = ngrams[pending] & _ngram_mask(level.order)
            context_indices, context_found = find(level.contexts, level_ngrams >> 8)
            ngram_indices, ngram_found = find(level.grams, level_ngrams)
            escape_counts = context_found * (
                level.kinds[context_indices] - num_excluded_symbols
            )
            total_counts = (
                level.totals[context_indices] - excluded_count + escape_counts
            )
            symbol_counts = np.where(
                ngram_found, level.counts[ngram_indices], escape_counts
            )
            bits[pending] += np.log2(
                np.divide(
                    total_counts,
                    symbol_counts,
                    out=np.ones(len(level_ngrams)),
                    where=escape_counts > 0,
                )
            )
            excluded_count = (context_found * level.shadows[context_indices])[
                ~ngram_found
            ]
            num_excluded_symbols = (context_found * level.kinds[context_indices])[
                ~ngram_found
            ]
            pending = pending[~ngram_found]
        bits[pending] += np.log2(256 - num_excluded_symbols)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
    ) -> LanguageModel:
        """Train on the full text of every row with a non-null ``lang``. Duplicate rows are counted separately.

        The model is broadcast, so it keeps at most ``max_grams`` highest-order n-grams: those with the highest
        relative frequency in their language. Pruned n-grams are encoded through escapes, like unseen ones.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
        labelled_docs = docs.filter(col("lang").isNotNull()).select("lang", "text")
        partial_counts = map_partitions(
            labelled_docs,
            partial(_count_ngrams, order=order),
            "lang string, gram long, n long",
        )
        with staging(docs.sparkSession):
            counts = stored(
                partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            )
            lang_totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("total")))
            ranked_ngrams = join_dimension(counts, lang_totals, "lang").orderBy(
                col("total") / col("n"), "lang", "gram"
            )
            top_ngrams = ranked_ngrams.limit(max_grams).toArrow()
        trees = {}
        for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
            lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
            trees[lang] = ContextTree(
                lang_ngrams["gram"].to_numpy(), lang_ngrams["n"].to_numpy(), order
            )
        return cls(order, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits by text (row) and language (column), scoring a batch's distinct n-grams once."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                segment_sums(tree.code_lengths(distinct_ngrams)[codes], offsets)
                for tree in self.trees.values()
            ]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its probability among the trained languages as ``score``.

        Ties are broken by language name. A text that is null or has no letters gets ``und`` with score 0, as does
        every text if the model has no languages. Existing ``lang_pred`` and ``score`` columns are overwritten.

        Each row is classified independently on its full text, regardless of length or duplicates. Empty input gives
        an empty result.
        """
        if not self.trees:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_texts(
            docs,
            lambda texts: broadcast_model.value._choose(texts),
            "lang string, score double",
            CHUNK_BYTES,
        )
        has_letter = col("text").rlike(r"\p{L}")
        return docs.withColumns(
            {
                "lang_pred": when(has_letter, prediction["lang"]).otherwise(
                    UNDETERMINED
                ),
                "score": when(has_letter, prediction["score"]).otherwise(0.0),
            }
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all trained languages. Rows are returned unchanged.
        """
        is_target_language = col("lang_pred").isin(
            list(self.trees if languages is None else languages)
        )
        predictions = self.predict(
            docs.select("text", struct("*").dropFields("text").alias("others"))
        )
        filtered_docs = predictions.filter(
            is_target_language & (col("score") >= min_score)
        )
        return filtered_docs.select(
            *(
                (
                    filtered_docs[name]
                    if name == "text"
                    else filtered_docs.others[name].alias(name)
                )
                for name in docs.columns
            )
        )

    def _choose(self, texts: pa.Array) -> Columns:
        bits = self.code_lengths(texts)
        relative_likelihoods = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        return {
            "lang": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": 1 / relative_likelihoods.sum(axis=1),
        }


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for rows in (
        chunk for batch in batches for chunk in split_batch(batch, CHUNK_BYTES)
    ):
        for lang in rows["lang"].unique():
            ngrams, _ = extract_byte_ngrams(
                rows["text"].filter(pc.equal(rows["lang"], lang)), order
            )
            distinct_ngrams, counts = pc.value_counts(ngrams).flatten()
            yield {
                "lang": pa.repeat(lang, len(distinct_ngrams)),
                "gram": distinct_ngrams,
                "n": counts,
            }
