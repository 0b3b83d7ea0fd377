"""Test the vectorised text helpers against pure Python and the cached encoder against the tokenizers library."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesweave.llm.tasks import sum_over_tasks
from salesweave.llm.tokens import Encoder, default_tokenizer_path
from salesweave.llm.vocabulary import count_words, collect_frequent_words
from salesweave.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    plain_ids,
    generate_text,
    words_of,
)

FRAGMENTS = [
    *"abAB.,'s1 \n\t\x0b\x00\x1c\x85\u00a0\u0301\u030cJΣİé中😀",
    "<|endoftext|>",
    "abcdefgh",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_splits_and_hashes_words_without_collisions(texts):
    words = Words([text.encode() for text in texts])
    decoded = [word.decode() for word in words.spell(np.arange(len(words)))]
    assert [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))
    assert (
        len(set(decoded))
        == len(set(words.hashes))
        == len(set(zip(decoded, words.hashes, words.endings)))
    )


@pytest.fixture(scope="module")
def cramped_encoder() -> Encoder:
    return Encoder(default_tokenizer_path().read_text(encoding="utf-8"), capacity=300)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[tuple]:
    ids, offsets = encoder.encode([text.encode() for text in texts], 1)
    return [tuple(chunk) for chunk in np.split(ids, offsets[1:-1])]


@given(TEXTS)
@settings(database=None, deadline=None, max_examples=300)
def test_cached_encoder_matches_tokenizer_across_evictions_and_resets(
    cramped_encoder, texts
):
    assert encode_texts(cramped_encoder, texts) == list(map(plain_ids, texts))


def test_encodes_text_exceeding_cache_capacity(cramped_encoder):
    texts = [
        generate_text(1, 3000),
        "x" * 20_000,
        "abcdefghijklmnop",
        "abcdefghijklmnopq",
        "",
    ]
    assert (
        encode_texts(cramped_encoder, texts)
        == encode_texts(cramped_encoder, texts)
        == list(map(plain_ids, texts))
    )


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    path = default_tokenizer_path().with_name("byte_bpe_50k.json")
    texts = ["Two  words\n\nand more ", ""]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        (*tokenizer.encode(text, add_special_tokens=False).ids, 1) for text in texts
    ]
    assert encode_texts(Encoder(path.read_text(encoding="utf-8")), texts) == expected


def test_sum_over_tasks_is_exact(spark):
    pattern = np.zeros(70_000, np.int64)
    pattern[[0, 1, 40_000, 69_999]] = [128, -129, 2**40, 1]
    total = sum_over_tasks(
        spark.range(0, 10, numPartitions=4),
        lambda batches: pattern * sum(map(len, batches)),
        (7, 10_000),
    )
    assert np.array_equal(total.ravel(), 10 * pattern)


def test_word_counts_are_exact_and_frequent_words_respect_limit(spark):
    counts_df = count_words(documents(spark, EDGE_CASE_ROWS), fold_case=True).cache()
    expected = sorted(
        Counter(
            word for _, text in EDGE_CASE_ROWS for word in words_of(text, True)
        ).values(),
        reverse=True,
    )
    assert collect_frequent_words(counts_df, 10**6)["count"].tolist() == expected
    top_counts = collect_frequent_words(counts_df, 100)["count"].tolist()
    assert 20 < len(top_counts) <= 100 and top_counts == expected[: len(top_counts)]
    counts_df.unpersist()
