"""Encode texts as token ids with a `tokenizers` definition, calling the library only for uncached words."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from salesweave.llm.arrays import lengths_to_offsets, concat_ranges
from salesweave.llm.words import PACKED_BYTES, Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-z]+)([.,]?)")
_PROBE_TEXT = (
    " The QUICK  brownFox,\tjumps over\n\nlazy dogs. It's 12 . 5\x0bde\x0cjà\r\nvu "
)


def default_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a tokenizer definition so executors do not need the file. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that returns exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that drops whitespace encodes each word independently, so its results are cached. The cache holds
    `capacity` words, has two candidate slots per word and is cleared when full. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 1 << 21) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._marks = self._tokenizer.model, {
            punct: self._encode_text(punct) for punct in ("", ".", ",")
        }
        self._wordwise = (
            self._encode_text(_PROBE_TEXT)
            == self._encode_words(_PROBE_TEXT.split())[0].tolist()
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._takes_plain_words = not any(
            re.fullmatch("[A-Za-z.,]+", token) for token in added_tokens
        ) and all(
            self._encode_plain(word) == self._encode_text(word[0])
            for word in _PLAIN_WORD_PATTERN.finditer(_PROBE_TEXT)
        )
        self._capacity = capacity
        self._reset(0, 0)

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text boundary offsets."""
        if self._wordwise:
            ids, offsets = self._encode_cached(Words(texts))
        else:
            encoded = [
                np.array(
                    self._encode_text(text.decode(errors="replace")), TOKEN_ID_DTYPE
                )
                for text in texts
            ]
            ids = np.concatenate(encoded)
            offsets = lengths_to_offsets([len(token_ids) for token_ids in encoded])
        return np.insert(
            ids.astype(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(chunk)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            )
        return np.array(ids, TOKEN_ID_DTYPE), counts

    def _encode_plain(self, match: re.Match) -> list[int]:
        return [
            token.id for token in self._model.tokenize(match[1].lower())
        ] + self._marks[match[2]]

    def _encode_new(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words and return their token ids and per-word token counts.

        Plain words go directly to the model if preprocessing only lowercases them and splits off trailing punctuation.
        """
        matches = [
            self._takes_plain_words and _PLAIN_WORD_PATTERN.fullmatch(word)
            for word in words
        ]
        plain_ids = [self._encode_plain(match) for match in matches if match]
        other_ids, other_counts = self._encode_words(
            [word for word, match in zip(words, matches) if not match]
        )

        is_plain = np.array(matches, bool)
        counts = np.empty(len(words), np.int64)
        counts[is_plain], counts[~is_plain] = [
            len(ids) for ids in plain_ids
        ], other_counts
        is_plain_id = np.repeat(is_plain, counts)
        ids = np.empty(counts.sum(), TOKEN_ID_DTYPE)
        ids[is_plain_id], ids[~is_plain_id] = (
            np.fromiter(chain.from_iterable(plain_ids), TOKEN_ID_DTYPE),
            other_ids,
        )
        return ids, counts

    def _reset(self, min_words: int, min_ids: int) -> None:
        """Clear the cache and allocate at least `min_words` entries and `min_ids` ids. Entry 0 matches no word."""
        num_entries = max(self._capacity, min_words) + 1
        self._slots = np.zeros(2 << self._capacity.bit_length(), np.int32)
        self._low, self._high = np.zeros((2, num_entries), np.uint64)
        self._offsets = np.zeros(num_entries + 1, np.int32)
        self._ids = np.zeros(
            max(5 * num_entries, min_ids),
            np.min_scalar_type(max(self._tokenizer.get_vocab().values())),
        )
        self._used = 1

    def _look_up(
        self, words: Words, indices: np.ndarray | slice, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache entries in the selected words' slots, and the positions of the cache misses."""
        entries, (low, high) = self._slots[slots].astype(np.int64), words.packed
        is_mismatch = (self._low[entries] != low[indices]) | (
            self._high[entries] != high[indices]
        )
        # A word that fills the packed bytes could be a prefix of a longer one, so always treat it as a cache miss.
        return entries, np.flatnonzero(
            is_mismatch | (words.lengths[indices] >= PACKED_BYTES)
        )

    def _encode_cached(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        low, high = words.packed
        first_slots = (words.hashes & len(self._slots) - 1).view(np.int64)
        entries, misses = self._look_up(words, slice(None), first_slots)
        second_slots = (words.hashes[misses] >> 32 & len(self._slots) - 1).view(
            np.int64
        )
        entries[misses], second_misses = self._look_up(words, misses, second_slots)
        misses = misses[second_misses]
        slots = np.where(
            self._slots[first_slots[misses]] == 0,
            first_slots[misses],
            second_slots[second_misses],
        )
        codes, new_words = pd.factorize(np.array(words.spell(misses), object))
        new_ids, new_counts = self._encode_new(
            [word.decode(errors="replace") for word in new_words]
        )

        next_entry = self._used
        id_offset = int(self._offsets[self._used])
        if next_entry + len(new_words) > len(self._low) or id_offset + len(
            new_ids
        ) > len(self._ids):
            self._reset(len(words), len(new_ids))
            return self._encode_cached(words)
        self._used += len(new_words)
        self._offsets[next_entry : self._used + 1] = id_offset + lengths_to_offsets(
            new_counts
        )
        self._ids[id_offset : id_offset + len(new_ids)] = new_ids
        self._slots[slots] = entries[misses] = next_entry + codes
        self._low[next_entry + codes], self._high[next_entry + codes] = (
            low[misses],
            high[misses],
        )

        starts = self._offsets[entries]
        counts = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    return Encoder(tokenizer_json)
