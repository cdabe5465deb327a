"""Split text into words on ASCII whitespace and fingerprint word sequences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

from kinscore.llm.arrays import to_list_array

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit constants from SplitMix64: the rolling hash base and the two finalizer multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def count_words(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into the batch's ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts into words and dictionary-encode them. Null text is treated as empty."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        flat_words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(pc.binary_length(flat_words).to_numpy() == 0)
        encoded = flat_words.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as ``bytes`` objects."""
        return self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Join the words at ``positions`` with single spaces, producing one text per segment defined by ``offsets``."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes[positions]), offsets), " "
        )

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the words in each ``[start, stop)`` range, independent of batch and position."""
        prefix_sums, inverse_powers = self._rolling_hash
        hashes = (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        for multiplier in _HASH_MIX_MULTIPLIERS:
            hashes = (hashes ^ (hashes >> 31)) * np.uint64(multiplier)
        return hashes ^ (hashes >> 31)

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of word hashes weighted by powers of the base, and the inverse powers, all modulo 2**64."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.codes
        ]
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes) + 1, factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(word_hashes * powers[:-1], out=prefix_sums[1:])
        return prefix_sums, inverse_powers
