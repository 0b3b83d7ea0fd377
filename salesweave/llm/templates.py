"""Convert texts to templates with typed slots for numbers, names and units, and hash their sliding windows."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesweave.llm.arrays import binary_array, list_array, mix, lengths_to_offsets
from salesweave.llm.bloom import BloomFilter
from salesweave.llm.words import Words

# English numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and a few others.
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes hr hrs hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees celsius fahrenheit volt volts watt watts joule joules calorie calories kb mb gb tb
""".split()

LITERAL, NUMBER, NAME, UNIT = range(4)

_GAP, _LETTER, _DIGIT, _DIGIT_JOINER = range(4)
_KIND_PATTERNS = {
    _LETTER: "[A-Za-z\x80-\xff]",
    _DIGIT: "[0-9]",
    _DIGIT_JOINER: "[.,:/]",
}
_BYTE_KINDS = bytes(
    next(
        (
            kind
            for kind, pattern in _KIND_PATTERNS.items()
            if re.match(pattern, chr(byte))
        ),
        _GAP,
    )
    for byte in range(256)
)
# UTF-8 sequences for Latin-1 symbols, general punctuation, currency symbols and CJK punctuation.
_MULTIBYTE_PUNCTUATION_PATTERN = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80-\x83][\x80-\xbf]|\xe3\x80[\x80-\x83]"
)
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """Texts tokenized into runs of letters and numbers such as `1,200.5`. Hashes ignore case, spacing and punctuation.

    `codes` holds each token's dictionary index; `hashes`, `capitalised` and `quantities` are per dictionary entry.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        texts = [
            text if text.isascii() else _MULTIBYTE_PUNCTUATION_PATTERN.sub(b" ", text)
            for text in texts
        ]
        joined = b" ".join([b"", *texts, b""])
        kinds = np.frombuffer(bytearray(joined).translate(_BYTE_KINDS), np.uint8)
        joiners = np.flatnonzero(kinds == _DIGIT_JOINER)
        kinds[joiners] = np.where(
            (kinds[joiners - 1] == _DIGIT) & (kinds[joiners + 1] == _DIGIT),
            _DIGIT,
            _GAP,
        )
        in_token = kinds != _GAP
        is_boundary = kinds[1:] != kinds[:-1]
        starts = np.flatnonzero(is_boundary & in_token[1:])
        ends = np.flatnonzero(is_boundary & in_token[:-1])
        encoded = binary_array(
            lengths_to_offsets(ends - starts), np.frombuffer(joined, np.uint8)[in_token]
        ).dictionary_encode()

        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        unique_tokens = encoded.dictionary.cast(pa.string())
        lowered = pc.utf8_lower(unique_tokens)
        self.hashes = Words(
            [
                pc.binary_join(list_array([0, len(lowered)], lowered), " ")[0]
                .as_py()
                .encode()
            ]
        ).hashes
        self.capitalised = np.array(pc.not_equal(unique_tokens, lowered))
        word_idx = (
            pc.index_in(lowered, pa.array(NUMBER_WORDS + UNIT_WORDS))
            .fill_null(-1)
            .to_numpy()
        )
        self.quantities = np.select(
            [word_idx >= len(NUMBER_WORDS), word_idx >= 0], [UNIT, NUMBER], LITERAL
        )
        self.quantities[self.codes[kinds[starts + 1] == _DIGIT]] = NUMBER


@dataclass(frozen=True)
class Lexicon:
    """Bloom filters of a benchmark's lowercase words and capitalised words."""

    common: BloomFilter
    capitalised: BloomFilter

    def slot_types(self, tokens: Tokens) -> np.ndarray:
        """Return the slot type of each distinct token.

        A name is a word that is capitalised in the input or the benchmark and is never lowercase in the benchmark.
        This needs no sentence boundaries, and gives a copy the same types as its original even if its case changed.
        """
        is_name = (
            tokens.capitalised | self.capitalised.holds(tokens.hashes)
        ) & ~self.common.holds(tokens.hashes)
        return np.where(
            is_name & (tokens.quantities == LITERAL), NAME, tokens.quantities
        ).astype(np.uint8)


class Templates:
    """Tokenized texts, with each token's hash in `values` and its slot type in `types`."""

    def __init__(self, texts: Sequence[bytes], lexicon: Lexicon) -> None:
        tokens = Tokens(texts)
        types = lexicon.slot_types(tokens)
        self.bounds = tokens.bounds
        self.values = tokens.hashes[tokens.codes]
        self.types = types[tokens.codes]
        self._shapes = mix(np.where(types == LITERAL, tokens.hashes, types))[
            tokens.codes
        ]

    def window_keys(
        self, widths: Sequence[int]
    ) -> Iterator[tuple[int, bool, np.ndarray]]:
        """Yield (width, verbatim, keys) with a rolling hash per window, for verbatim tokens and then for templates.

        Windows can cross text boundaries; use `place` to filter those out.
        """
        for verbatim, symbols in ((True, self.values), (False, self._shapes)):
            keys = np.zeros(len(symbols) + 1, np.uint64)
            for width in range(1, max(widths, default=0) + 1):
                keys = keys[:-1] * _ROLLING_HASH_MULTIPLIER + symbols[width - 1 :]
                if width in widths:
                    yield width, verbatim, keys

    def place(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `starts` whose window lies within a single text, and the index of that text for each."""
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + width <= self.bounds[text_idx + 1]
        return starts[in_bounds], text_idx[in_bounds]

    def slot_counts(self, starts: np.ndarray, width: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(self.types != LITERAL)
        return prefix_sums[starts + width] - prefix_sums[starts]

    @cached_property
    def _echoes(self) -> np.ndarray:
        """Distance in tokens from each slot to the previous slot with the same value in its text; 0 otherwise."""
        slots, text_idx = self.place(np.flatnonzero(self.types != LITERAL), 1)
        order = np.argsort(self.values[slots], kind="stable")
        slots, text_idx = slots[order], text_idx[order]
        is_repeat = (self.values[slots[1:]] == self.values[slots[:-1]]) & (
            text_idx[1:] == text_idx[:-1]
        )
        distances = np.zeros(len(self.values), np.int64)
        distances[slots[1:][is_repeat]] = np.diff(slots)[is_repeat]
        return distances

    def slot_patterns(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode which slots in each window repeat an earlier value.

        Returns the back-reference distances within the window, packed at four bits per token, and a bitmask of the
        slots whose previous occurrence is before the window.
        """
        offsets = np.arange(width)
        lags = self._echoes[starts[:, None] + offsets]
        return (lags * (lags <= offsets) << 4 * offsets).sum(axis=1), (
            (lags > offsets) << offsets
        ).sum(axis=1)
