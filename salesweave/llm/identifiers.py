"""Spark expressions that detect PII: email addresses, IP addresses, card numbers, phone numbers and listed names.

The patterns use possessive quantifiers and match only from the start of a character run. They find the same matches
as their greedy equivalents, but in linear time and without recursion, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    ifnull,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from salesweave.llm.expressions import find_all

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: ifnull(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class IdentifierDetector:
    """Detector for matches of `pattern` that pass `valid`. Matches with the same `identity` refer to the same entity.

    `clue` is a substring present in every match, used as a prefilter to skip texts that cannot match.
    """

    kind: str
    pattern: str
    clue: str = ""
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower

    def find(self, text: Column, build_result: Callable[..., Column]) -> Column:
        """Return `build_result(value, start, end)` per valid match. Substrings of invalid matches are not retried."""
        matches = find_all(
            text,
            self.pattern,
            lambda value, *span: when(self.valid(value), build_result(value, *span)),
        )
        return when(
            text.contains(self.clue), F.filter(matches, lambda match: match.isNotNull())
        ).otherwise(array())


PERSONAL_IDENTIFIERS = (
    IdentifierDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        _is_ip_address,
    ),
    IdentifierDetector(
        "card", r"[0-9](?:[\x20-]?+[0-9])++", "", _is_card_number, _extract_digits
    ),
    IdentifierDetector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone, _extract_digits
    ),
)


def build_name_detector(names: Sequence[str]) -> IdentifierDetector:
    """Build a case-insensitive, whole-word detector for additional sensitive entities, such as people or conditions."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
        or "(?!)"
    )
    return IdentifierDetector(
        "entity", f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    )
