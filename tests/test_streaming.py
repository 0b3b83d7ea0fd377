"""Tests for the streaming jobs, fed manually to exercise worst-case micro-batch boundaries and failure points."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from salesweave import Masters
from salesweave.sinks.partitioned import PartitionedTable
from salesweave.sources.tables import read_feeds, read_masters
from salesweave.statements import load_sql
from salesweave.storage import write_note
from salesweave.streaming import totals
from salesweave.streaming.ingest import STREAMED_COLUMNS, CuratedRows, LandingIngest
from salesweave.streaming.job import DroppedRowsError, TableReplay
from salesweave.streaming.panel_match import PanelMatch, find_hot_listings
from salesweave.streaming.totals import BrandShare, WeeklyClose
from tests.support import (
    assert_matches_sql,
    data_files,
    make_feed,
    make_df,
    make_sale,
    settings_of,
    collect_sorted,
)


def process_and_replay_batch(job) -> None:
    """Process pending input, delete the last commit log entry to simulate a crash before commit, and restart."""
    job.catch_up()
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.catch_up()


def test_upsert_moves_key_between_curated_and_rejected(spark, tmp_path):
    replay = TableReplay({"circana": make_feed(spark, "circana")}, "arrived_at")
    job = CuratedRows(replay.streams, Masters(), str(tmp_path))
    for row, expected_curated, expected_rejected in [
        ({"row_id": 5, "units": "2"}, [(5,)], []),
        ({"row_id": 6, "units": "3", "net_sales": "-1"}, [], [(6, "negative_values")]),
        ({"row_id": 1, "units": "3"}, [(1,)], []),
    ]:
        replay.deliver("circana", make_feed(spark, "circana", row))
        process_and_replay_batch(job)
        assert collect_sorted(job.curated.read(), "row_id") == expected_curated
        assert (
            collect_sorted(job.rejected.read(), "row_id", "rejection_reason")
            == expected_rejected
        )


def test_crash_during_partition_overwrite_loses_no_rows(spark, tmp_path, monkeypatch):
    def delete_files_and_crash(table, df, covering=()):
        for path in data_files(table.path):
            path.unlink()
        raise RuntimeError("power cut")

    replay = TableReplay({"circana": make_feed(spark, "circana")}, "arrived_at")
    job = CuratedRows(replay.streams, Masters(), str(tmp_path))
    replay.deliver("circana", make_feed(spark, "circana", {"upc": "earlier"}))
    job.catch_up()
    replay.deliver("circana", make_feed(spark, "circana", {"upc": "later"}))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "replace_folders", delete_files_and_crash)
        job.catch_up()
    job.catch_up()
    assert collect_sorted(job.curated.read(), "upc") == [("earlier",), ("later",)]


def test_files_split_across_micro_batches_match_batch_result(
    spark, awkward_dir, tmp_path
):
    replay = TableReplay(read_feeds(spark, awkward_dir), "arrived_at")
    for batch_filter in (F.hash("row_id") < 0, F.hash("row_id") >= 0):
        for provider, feed_df in replay.tables.items():
            replay.deliver(provider, feed_df.filter(batch_filter))
        job = CuratedRows(
            replay.streams, read_masters(spark, awkward_dir), str(tmp_path), buckets=2
        )
        job.catch_up()
    assert_matches_sql(
        job.curated.read().select(*STREAMED_COLUMNS),
        load_sql("stream_curated_rows"),
        awkward_dir,
    )


def test_landed_files_are_ingested_exactly_once(spark, tmp_path):
    content = b"week_start,upc,retailer,channel,units,dollar_sales\n2025-01-06,U1,Acme,Club,1,2\nTBD,U1,Acme,Club,1,2\n"
    replay = TableReplay({"files": make_df(spark, "landing_files", [])}, "arrived_at")
    job = LandingIngest(replay.streams["files"], Masters(), str(tmp_path))
    paths = [("circana/a.csv",), ("circana/b.csv",)]
    for (path,) in paths:
        files = [(path, None, content), (f"{path}.bak", None, content)]
        replay.deliver("files", make_df(spark, "landing_files", files))
        process_and_replay_batch(job)
    assert (
        collect_sorted(job.curated.read(), "__source_file")
        == collect_sorted(job.dead_letters.read(), "__source_file")
        == paths
    )


def test_late_row_updates_market_share_of_other_brands(spark, tmp_path):
    replay = TableReplay({"history": make_df(spark, "sales_history", [])}, "loaded_at")
    job = BrandShare(replay.streams["history"], str(tmp_path))
    for rows, expected_shares in [
        ([make_sale(brand="A"), make_sale()], [(None, 1, 0.5), ("A", 1, 0.5)]),
        ([make_sale(net_sales=2)], [(None, 3, 0.75), ("A", 1, 0.25)]),
    ]:
        replay.deliver("history", make_df(spark, "sales_history", rows))
        process_and_replay_batch(job)
        assert (
            collect_sorted(job.aggregate.read(), "brand", "net_sales", "market_share")
            == expected_shares
        )


@pytest.mark.parametrize("noted", [False, True])
def test_crash_after_write_counts_sales_exactly_once_without_state_store(
    spark, tmp_path, monkeypatch, noted
):
    def crash_on_metadata_write(*args):
        if noted:
            write_note(*args)
        raise RuntimeError("power cut")

    replay = TableReplay({"history": make_df(spark, "sales_history", [])}, "loaded_at")
    job = BrandShare(replay.streams["history"], str(tmp_path))
    replay.deliver(
        "history", make_df(spark, "sales_history", [make_sale(net_sales=0.1)])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(totals, "write_note", crash_on_metadata_write)
        job.catch_up()
    job.catch_up()
    replay.deliver(
        "history", make_df(spark, "sales_history", [make_sale(net_sales=0.2)])
    )
    job.catch_up()
    assert collect_sorted(job.aggregate.read(), "units", "net_sales") == [(2, 0.3)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_weekly_close_routes_late_and_undated_rows_to_side_outputs(spark, tmp_path):
    deadline = datetime(2025, 2, 3)
    replay = TableReplay({"nielsen": make_feed(spark, "nielsen")}, "arrived_at")
    job = WeeklyClose(replay.streams, str(tmp_path))
    for rows in (
        [
            {"row_id": 1, "arrived_at": deadline, "net_sales": "5"},
            {"row_id": 2, "retail_week_start": "TBD"},
        ],
        [
            {"row_id": 3, "arrived_at": deadline - timedelta(microseconds=1)},
            {"row_id": 4, "net_sales": "-1"},
        ],
    ):
        replay.deliver("nielsen", make_feed(spark, "nielsen", *rows))
        process_and_replay_batch(job)
    assert [row[2:] for row in collect_sorted(job.totals())] == [(2, 1, 1, 5, deadline)]
    assert (
        collect_sorted(job.late.read(), "row_id"),
        collect_sorted(job.undated.read(), "row_id"),
    ) == ([(1,)], [(2,)])


@pytest.mark.parametrize("salted", [False, True])
def test_panel_join_window_is_14_days_inclusive_across_dst_change(
    spark, tmp_path, salted
):
    first_arrival = datetime(2025, 10, 25)
    arrivals = [
        first_arrival + timedelta(days=14, microseconds=offset) for offset in (0, 1)
    ]
    sunday = {"retail_week_start": "2025-01-05"}
    tables = {
        "circana": make_feed(
            spark,
            "circana",
            {"arrived_at": first_arrival},
            {"arrived_at": first_arrival},
        ),
        "nielsen": make_feed(
            spark,
            "nielsen",
            *(sunday | {"arrived_at": arrival} for arrival in arrivals),
        ),
    }
    with settings_of(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        replay = TableReplay(tables, "arrived_at")
        job = PanelMatch(
            replay.streams,
            str(tmp_path),
            hot_listings=find_hot_listings(tables) if salted else [],
        )
        assert (
            len(
                PanelMatch(replay.streams, str(tmp_path), hot_listings=[1, 2]).salting[
                    "hot"
                ]
            )
            == salted
        )
        replay.run(job)
        process_and_replay_batch(job)
    assert collect_sorted(job.matches(), "circana_row_id", "nielsen_row_id") == [
        (1, 1),
        (2, 1),
    ]


def test_raises_when_watermark_drops_late_row(spark, tmp_path):
    replay = TableReplay(
        {panel: make_feed(spark, panel) for panel in ("circana", "nielsen")},
        "arrived_at",
    )
    job = PanelMatch(replay.streams, str(tmp_path))
    for day in (20, 21):
        for panel in replay.streams:
            replay.deliver(
                panel, make_feed(spark, panel, {"arrived_at": datetime(2025, 1, day)})
            )
        job.catch_up(state_partitions=1)
    replay.deliver(
        "circana", make_feed(spark, "circana", {"arrived_at": datetime(2025, 1, 17)})
    )
    with pytest.raises(DroppedRowsError, match="1 row"):
        job.catch_up()
    assert [path.name for path in (tmp_path / "checkpoint/state/0").glob("[0-9]*")] == [
        "0"
    ]


def test_single_row_upsert_rewrites_one_bucket_of_week_partition(spark, tmp_path):
    feeds = TableReplay({"circana": make_feed(spark, "circana")}, "arrived_at")
    history = TableReplay({"history": make_df(spark, "sales_history", [])}, "loaded_at")
    curated_job = CuratedRows(feeds.streams, Masters(), f"{tmp_path}/rows", buckets=4)
    share_job = BrandShare(history.streams["history"], f"{tmp_path}/shares", buckets=4)
    file_snapshots = []
    for count in (40, 1):
        feeds.deliver(
            "circana",
            make_feed(spark, "circana", *({"upc": f"U{n}"} for n in range(count))),
        )
        history.deliver(
            "history",
            make_df(
                spark,
                "sales_history",
                [make_sale(retailer=f"R{n}") for n in range(count)],
            ),
        )
        curated_job.catch_up()
        share_job.catch_up(state_partitions=2)
        file_snapshots.append(
            [
                set(data_files(table.path))
                for table in (curated_job.curated, share_job.aggregate)
            ]
        )
    assert [
        (len(before), len(before & after)) for before, after in zip(*file_snapshots)
    ] == [(4, 3), (4, 3)]
    assert (
        curated_job.curated.read().count() == share_job.aggregate.read().count() == 40
    )


def test_hashed_join_key_reduces_state_without_matching_on_collisions(spark, tmp_path):
    # Spark's hash functions skip nulls, so these two outlets collide.
    outlets = {"banner": "North"}, {"region": "North"}
    replay = TableReplay(
        {panel: make_feed(spark, panel, *outlets) for panel in ("circana", "nielsen")},
        "arrived_at",
    )
    hashed_job = PanelMatch(replay.streams, str(tmp_path / "hashed"))
    replay.run(hashed_job)
    write_note(spark, f"{tmp_path}/spelled/salting.json", {"hot": [], "side": 2})
    legacy_job = PanelMatch(replay.streams, str(tmp_path / "spelled"))
    legacy_job.catch_up(state_partitions=2)
    for job in (hashed_job, legacy_job):
        assert collect_sorted(job.matches(), "circana_row_id", "nielsen_row_id") == [
            (1, 1),
            (2, 2),
        ]
    hashed_bytes, legacy_bytes = (
        sum(f.stat().st_size for f in Path(j.folder).rglob("*.changelog"))
        for j in (hashed_job, legacy_job)
    )
    assert 0 < hashed_bytes < legacy_bytes
