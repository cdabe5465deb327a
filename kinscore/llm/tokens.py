"""Encode batches of text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from kinscore.llm.arrays import lengths_to_offsets, find, concat_ranges, segment_sums
from kinscore.llm.words import WordBatch

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 2_000_000

_PROBE = " It's  a\tprobe,\nof 12 words\r\n- or so. "

# A plain word consists of Latin-1 letters followed by optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = '.,;:!?")*#%&$'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{_MARKS}]*)")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each. Intended to be broadcast to executors.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is
    then tokenized once, and every worker caches up to ``MAX_REMEMBERED_WORDS`` words. If the tokenizer is also
    case-insensitive and splits on punctuation, ``Word,`` is looked up as ``word`` and ``,``, and these pre-tokens are
    passed directly to its model. Both properties are detected with probe strings. Other tokenizers, such as
    byte-level ones, receive the full texts.
    """

    def __init__(self, path: str, end_id: int) -> None:
        if end_id < 0:
            raise ValueError("token ids are not negative")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = WordBatch.of(pa.array([_PROBE])).vocabulary
        self._by_word = self._splits_probe_into(probe_words) and not any(
            re.search(r"\s", token) for token in added_tokens
        )
        self._model_letters = {
            ord(letter): "".join(self._pieces(letter)) for letter in _LETTERS
        }
        self._simplifies = (
            self._splits_probe_into(_normalize_words(probe_words))
            and self._pieces(_LETTERS + _MARKS)
            == [_LETTERS.translate(self._model_letters), _MARKS]
            and not any(map(_PLAIN_WORD.fullmatch, added_tokens))
        )
        self._memory = _WordTokenCache()
        self.end_id = end_id
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null or empty text encodes to just ``end_id``."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._by_word:
            ids, lengths = self._encode_each(
                texts.cast(pa.binary()).fill_null(b"").to_pylist()
            )
        else:
            words = WordBatch.of(texts)
            vocabulary = (
                _normalize_words(words.vocabulary)
                if self._simplifies
                else words.vocabulary
            )
            ids, lengths = self._encode_words(WordBatch.of(vocabulary))
            ids, lengths = _gather_token_ids(
                words, ids, lengths_to_offsets(lengths), lengths
            )
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths_to_offsets(
            lengths + 1
        )

    def _splits_probe_into(self, texts: pa.StringArray) -> bool:
        """Check whether pre-tokenizing ``texts`` word by word matches pre-tokenizing the full probe string."""
        words = [word for text in texts.to_pylist() for word in text.split()]
        return self._pieces(_PROBE) == [
            pre_token for word in words for pre_token in self._pieces(word)
        ]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_words(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        if len(self._memory.keys) > MAX_REMEMBERED_WORDS:
            self._memory = _WordTokenCache()
        word_bytes = words.spellings()
        keys, checksums = (
            np.frombuffer(b"".join(map(xxh3_128_digest, word_bytes)), np.uint64)
            .reshape(-1, 2)
            .T
        )
        starts, lengths, cache_misses = self._memory.recall(keys, checksums)
        new_ids, lengths[cache_misses] = self._encode_each(word_bytes[cache_misses])
        starts[cache_misses] = self._memory.add(
            keys[cache_misses], checksums[cache_misses], new_ids, lengths[cache_misses]
        )
        return _gather_token_ids(words, self._memory.ids, starts, lengths)

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        for text_bytes in texts:
            text = text_bytes.decode(errors="replace")
            if plain_match := self._simplifies and _PLAIN_WORD.fullmatch(text):
                for pre_token in filter(
                    None,
                    (plain_match[1].translate(self._model_letters), plain_match[2]),
                ):
                    ids += map(get_id, tokenize(pre_token))
            else:
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase A-Z and insert a space before a trailing period or comma, in words that are otherwise only letters."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, f"^[{_LETTERS}]*[.,]?$"), normalized, words
    )


def _gather_token_ids(
    words: WordBatch, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text token counts, given each vocabulary word's slice of ``ids``."""
    word_lengths = lengths[words.codes]
    return ids[concat_ranges(starts[words.codes], word_lengths)], segment_sums(
        word_lengths, words.bounds
    )


class _WordTokenCache:
    """Per-word token id cache. Half of a word's 128-bit hash is the sort key; the other half is a checksum."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.checks = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int32)
        self.ids = np.empty(0, ID_TYPE)

    def recall(
        self, keys: np.ndarray, checksums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset and length in ``ids``, plus the indices of cache misses sorted by key."""
        sort_indices = np.argsort(keys)
        positions, is_hit = find(self.keys, keys[sort_indices])
        is_hit[is_hit] = (
            self.checks[positions[is_hit]] == checksums[sort_indices[is_hit]]
        )
        starts, lengths = np.zeros((2, len(keys)), np.int64)
        starts[sort_indices[is_hit]], lengths[sort_indices[is_hit]] = (
            self.starts[positions[is_hit]],
            self.lengths[positions[is_hit]],
        )
        return starts, lengths, sort_indices[~is_hit]

    def add(
        self,
        keys: np.ndarray,
        checksums: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Insert entries, which must be sorted by key, and return the start offsets of their token ids."""
        starts = len(self.ids) + lengths_to_offsets(lengths)[:-1]
        positions = np.searchsorted(self.keys, keys)
        self.keys, self.checks = np.insert(self.keys, positions, keys), np.insert(
            self.checks, positions, checksums
        )
        self.starts, self.lengths = np.insert(
            self.starts, positions, starts
        ), np.insert(self.lengths, positions, lengths)
        self.ids = np.concatenate([self.ids, ids])
        return starts
