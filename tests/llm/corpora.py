"""Small synthetic text corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from salesweave.llm.tokens import default_tokenizer_path
from tests.support import make_df

Row = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "version",
    "score",
    "spans",
    "fingerprint",
    "count",
    "label",
    "start",
    "ids",
    "odd.name",
)


def generate_vocabulary(seed: int, size: int = 400) -> list[str]:
    rng = Random(seed)
    syllables = [
        rng.choice("bcdfghklmnprstvz") + rng.choice("aeioué") for _ in range(25)
    ]
    return list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(size)
        )
    )


def generate_text(seed: int, words: int = 120, language: int = 0) -> str:
    rng = Random(seed)
    vocabulary = generate_vocabulary(language)
    sampled_words = rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=words
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in sampled_words
    ).strip()


EDGE_CASE_ROWS: list[Row] = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "One"),
    (
        9004,
        "İSTANBUL ΟΔΟΣ naïve e\u0301 😀 中文\u00a0字 a\x00b \x1c <|endoftext|> it's",
    ),
    (None, generate_text(9005)),
    (None, generate_text(9006)),
    (None, None),
    (9007, generate_text(9007)),
    (9007, generate_text(9007)),
    (9008, generate_text(9008)),
    (9008, generate_text(9009)),
    (-5, generate_text(9010)),
    (9011, generate_text(9011, words=150_000)),
    (9012, "z" * 30_000),
    (9013, "again " * 5_000),
]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that test for column name collisions."""
    extra_columns = {name: lit("untouched") for name in CLASHING_COLUMNS}
    return make_df(spark, "doc_id bigint, text string", rows).withColumns(extra_columns)


def words_of(text: str | None, fold_case: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if fold_case
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer_path()))


@cache
def plain_ids(text: str | None) -> tuple[int, ...]:
    """Return reference token IDs from the tokenizers library, followed by the end-of-text token ID."""
    return (*_tokenizer().encode(text or "", add_special_tokens=False).ids, 1)
