import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesweave.llm.capture_index import (
    SORT_KEYS,
    read_capture_runs,
    summarize_capture_history,
    index_archives,
    merge_capture_runs,
    url_key,
)
from salesweave.llm.loser_tree import merge_runs
from salesweave.llm.warc_records import PageFetch, encode_record, read_records
from salesweave.llm.web_archive import fetch_payloads, write_archives
from salesweave.storage import checkpoint
from tests.llm.corpora import generate_text
from tests.support import make_df, records, settings_of, collect_sorted

SCHEMA = "page_id bigint, url string, html string, seen timestamp, text string, digest string"
NOON = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)
# Synthetic pages, including adversarial content.
PAGES = [
    *(
        (
            n,
            "http://www.example.com/news",
            f"<p>{n // 50}</p>",
            NOON - timedelta(hours=n),
        )
        for n in range(200)
    ),
    *(
        (n, f"https://s{n % 7}.example.org/{n}", generate_text(n), NOON)
        for n in range(200, 300)
    ),
    (300, None, None, None),
    (301, "", "", NOON),
    (
        302,
        "http://example.net/é b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀",
        NOON,
    ),
    (303, "not a url", generate_text(1, 300_000), NOON),
    *[(304, "http://example.net/twice", "twice", NOON)] * 2,
    (None, "http://example.net/no-id", "twice", NOON),
    (None, "http://example.net/no-id", "alone", NOON),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("archives"))
    with settings_of(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_archives(
            make_df(spark, SCHEMA, PAGES).repartition(3),
            output_dir,
            "seen",
            archive_records=30,
        )
    return output_dir


@pytest.fixture(scope="module")
def index(spark, folder):
    return checkpoint(
        merge_capture_runs(read_capture_runs(spark, folder), part_captures=40)
    )


def test_index_records_match_brute_force(index):
    expected = []
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            {
                other_id
                for other_id, _, other_html, _ in PAGES
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    actual = collect_sorted(
        index, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(actual) == Counter(expected)


def test_index_is_globally_sorted_and_splits_hot_url_across_partitions(index):
    rows = collect_sorted(index, "part", "rank", *SORT_KEYS, "page_id")
    assert [row[2:6] for row in rows] == sorted(row[2:6] for row in rows) and len(
        {row[4] for row in rows}
    ) > 10
    assert [row[-1] for row in rows if row[2] == "com,example)/news"] == list(
        range(199, -1, -1)
    )
    assert max(Counter(row[0] for row in rows).values()) < 60
    assert (
        "com,example)/news",
        200,
        "20240302050000",
        "20240310120000",
        4,
    ) in collect_sorted(summarize_capture_history(index))


def test_fetches_all_payloads_via_index(index, folder):
    actual = collect_sorted(fetch_payloads(index, index, folder), "page_id", "payload")
    assert Counter(actual) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html, _ in PAGES
    )


def test_archives_are_valid_gzip_with_deduplicated_payloads(folder):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(folder).glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
        and content.count(b"<p>0</p>") == 1
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        SCHEMA,
        [(1, "a", "ab"), (2, "a", "ab"), (3, "a", "abc"), (4, "a", "abc")],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    index_df = index_archives(spark, str(tmp_path))
    assert collect_sorted(index_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_corrupt_records_raise_value_error():
    record = encode_record(
        PageFetch(1, "http://example.com", "2024-01-01T00:00:00Z"), b"payload"
    )
    tampered = gzip.compress(
        gzip.decompress(record).replace(b"\npayload", b"\ndaolyap")
    )
    for corrupt_bytes in (
        record + record[:-5],
        record + b"junk" * 9,
        gzip.compress(b"no record"),
        tampered,
    ):
        with pytest.raises(ValueError, match="at byte"):
            [
                parsed.verified_payload()
                for parsed in read_records(io.BytesIO(corrupt_bytes))
            ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.com:443/A?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("http://m.example.com:8080", "com,example,m:8080)/"),
        ("http://192.0.2.1/", "192.0.2.1)/"),
        ("http://[::1]:81/", "[::1]:81)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
@settings(database=None, deadline=None)
def test_loser_tree_merge_is_stable(runs):
    # Ints and floats of the same value compare equal, so the type shows which run a tied item came from.
    runs = [list(map(float, run)) if i % 2 else run for i, run in enumerate(runs)]
    assert list(map(repr, merge_runs(runs))) == list(
        map(repr, sorted(item for run in runs for item in run))
    )


def test_handles_empty_input(spark, tmp_path):
    assert not records(write_archives(make_df(spark, SCHEMA, []), str(tmp_path)))
    assert not records(index_archives(spark, str(tmp_path)))
