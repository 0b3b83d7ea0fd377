from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesweave.llm.grammar import compress
from salesweave.llm.token_shards import (
    Shard,
    read_token_documents,
    read_token_range,
    write_token_shards,
)
from salesweave.llm.tokens import default_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, plain_ids, generate_text
from tests.support import LARGE_DATA_CONF, records, settings_of, collect_sorted

ROWS = [*((n * 37 % 101, generate_text(n)) for n in range(100)), *EDGE_CASE_ROWS]
SORTED_ROWS = sorted(
    ROWS, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
)


@given(st.lists(st.integers(0, 3), max_size=300), st.integers(2, 4), st.data())
@settings(database=None, deadline=None, max_examples=300)
def test_serialized_grammar_decodes_any_range(ids, min_count, data):
    shard = Shard(
        pa.array([-1, None]),
        np.array([0, len(ids)]),
        compress(np.array(ids, "<u4"), min_count, min_gain=0),
    )
    restored = Shard.from_bytes(shard.to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        restored.doc_ids == shard.doc_ids
        and restored.grammar.decode(0, len(ids)).tolist() == ids
    )
    assert restored.grammar.decode(start, stop).tolist() == ids[start:stop]


def test_nested_rules_track_expansion_lengths():
    grammar = compress(np.array([5, 6] * 8 + [7]), min_count=2)
    assert list(zip(grammar.left, grammar.right, grammar.expansion_lengths)) == [
        (5, 6, 2),
        (8, 8, 4),
        (9, 9, 8),
    ]
    assert grammar.sequence.tolist() == [10, 10, 7]
    assert len(compress(np.zeros(100_000, int)).sequence) < 30


def test_compress_handles_ids_too_wide_to_pack_with_positions():
    ids = np.tile([1 << 24, 3, 4], 20_000)
    assert np.array_equal(compress(ids).decode(0, len(ids)), ids)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    output_dir = f"{tmp_path_factory.mktemp('tokens')}/a b%41"
    with settings_of(spark, LARGE_DATA_CONF):
        write_token_shards(
            documents(spark, ROWS),
            output_dir,
            default_tokenizer_path(),
            shard_tokens=1000,
        )
    return output_dir


def test_reads_documents_in_id_order_ignoring_orphan_files(spark, folder):
    # Simulate a partial file left by a failed task attempt.
    Path(folder, "0000000-00000-999999.rpg").write_bytes(b"RPG1 cut off")
    offsets = accumulate((len(plain_ids(text)) for _, text in SORTED_ROWS), initial=0)
    expected = [
        (next(offsets), doc_id, np.array(plain_ids(text), "<u4").tobytes())
        for doc_id, text in SORTED_ROWS
    ]
    assert (
        collect_sorted(read_token_documents(spark, folder), "start", "doc_id", "ids")
        == expected
    )


def test_reads_token_range_across_compressed_shards(spark, folder):
    ids = [token for _, text in SORTED_ROWS for token in plain_ids(text)]
    chunks = collect_sorted(read_token_range(spark, folder, 1234, 45_678))
    assert (
        len(chunks) > 2
        and np.frombuffer(b"".join(chunk for _, chunk in chunks), "<u4").tolist()
        == ids[1234:45_678]
    )
    assert sum(path.stat().st_size for path in Path(folder).glob("*.rpg")) < len(ids)


def test_skewed_doc_id_is_split_across_shards_in_order(spark, tmp_path):
    texts = [generate_text(seed, words=20) for seed in range(200)]
    docs_df = documents(spark, [(None, text) for text in texts])
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = records(
            write_token_shards(docs_df, str(tmp_path), default_tokenizer_path())
        )
    assert max(shard["n_docs"] for shard in manifest) < len(texts) / 3
    actual = sorted(
        records(read_token_documents(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    assert [tuple(np.frombuffer(row["ids"], "<u4")) for row in actual] == [
        plain_ids(text) for text in sorted(texts)
    ]


def test_refuses_to_overwrite_committed_shards(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS[:1]), folder, default_tokenizer_path())


def test_handles_empty_input(spark, tmp_path):
    assert not records(
        write_token_shards(
            documents(spark, []), str(tmp_path), default_tokenizer_path()
        )
    )
    assert not records(read_token_documents(spark, str(tmp_path)))
