"""Match Circana and Nielsen records of the same sale with a stream-stream join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from salesweave.functions.columns import safe_divide
from salesweave.functions.weeks import nearest_monday
from salesweave.operators.harmonize import harmonize
from salesweave.operators.joins import KeySkewProfile
from salesweave.schema import OUTLET
from salesweave.session import shuffle_partitions
from salesweave.sources.tables import read_feeds
from salesweave.storage import new_scratch_path, read_with_schema_of
from salesweave.streaming.job import TableReplay, StreamingJob

PANELS = ("circana", "nielsen")
LISTING_KEY = ("upc", *OUTLET)
SALE_KEY = ("week", *LISTING_KEY)


def _listing_hash() -> Column:
    return xxhash64(*LISTING_KEY)


def _sale_join_condition(by_hash: bool) -> str:
    """Build the SQL condition that joins `c` and `n` on the sale key and salt columns.

    Spark uses the equi-join columns as the state store key and stores them twice per row. `by_hash` reduces that key
    to the week and a hash, and compares the full values with <= and >= so that the match remains exact.
    """
    join_keys = (*SALE_KEY, "circana_salt", "nielsen_salt")
    if not by_hash:
        return " AND ".join(f"c.{name} <=> n.{name}" for name in join_keys)
    left, right = (
        f"struct({', '.join(f'{side}.{name}' for name in join_keys)})" for side in "cn"
    )
    return f"c.week = n.week AND xxhash64({left}) = xxhash64({right}) AND {left} <= {right} AND {left} >= {right}"


def find_hot_listings(
    historical_feeds: Mapping[str, DataFrame], min_share: float = 0.01
) -> list[int]:
    """Return hashes of the (product, outlet) keys that account for more than `min_share` of historical rows."""
    return KeySkewProfile(
        harmonize(historical_feeds), LISTING_KEY, share=min_share
    ).hot_hashes(LISTING_KEY)


class PanelMatch(StreamingJob):
    """Append every pair of Circana and Nielsen rows that share a sale key and arrived at most `max_days_apart` apart.

    This is a stream-stream join. State is evicted once no further match is possible, assuming that the disorder in
    arrival times stays within `watermark_delay`. The job stops if a row is later than that.

    Keys in `hot_listings` are salted on both sides to mitigate skew: each row gets one salt for its own panel and is
    replicated across all salts of the other, so each pair matches exactly once. The state depends on the salting
    configuration, so it is fixed on the first start.
    """

    has_watermark = True

    def __init__(
        self,
        panels: Mapping[str, DataFrame],
        folder: str,
        max_days_apart: int = 14,
        watermark_delay: str = "1 day",
        hot_listings: Sequence[int] = (),
    ) -> None:
        super().__init__(panels["circana"].sparkSession, folder)
        num_salts = isqrt(shuffle_partitions(self.spark)) + 1
        self.salting = self._first_choice(
            "salting", {"hot": list(hot_listings), "side": num_salts, "by_hash": True}
        )

        circana, nielsen = (
            self._reports(name, panels[name]).withWatermark(
                "event_time", watermark_delay
            )
            for name in PANELS
        )
        key_condition = _sale_join_condition(self.salting.get("by_hash", False))
        # The event-time range bounds the state, with a one-day margin for clock changes.
        # The exact limit is then applied to arrived_at.
        max_gap = f"INTERVAL {max_days_apart + 1} DAYS"
        time_condition = f"n.event_time >= c.event_time - {max_gap} AND n.event_time <= c.event_time + {max_gap}"
        self.pairs = (
            circana.alias("c")
            .join(nielsen.alias("n"), expr(f"{key_condition} AND {time_condition}"))
            .filter(
                f"abs(c.arrived_at - n.arrived_at) <= INTERVAL {max_days_apart} DAYS"
            )
            .selectExpr(
                "c.row_id AS circana_row_id",
                "n.row_id AS nielsen_row_id",
                "c.week",
                "c.upc",
                "c.retailer",
                "c.net_sales AS circana_sales",
                "n.net_sales AS nielsen_sales",
            )
            .withColumn("sales_ratio", safe_divide("nielsen_sales", "circana_sales"))
        )

    def _reports(self, panel: str, feed_df: DataFrame) -> DataFrame:
        harmonized_df = harmonize({panel: feed_df}).withColumn("week", nearest_monday())
        valid_df = harmonized_df.dropna(subset=["week", "upc", "retailer"]).filter(
            "net_sales > 0"
        )
        sales_df = valid_df.selectExpr(
            *SALE_KEY,
            "row_id",
            "net_sales",
            "arrived_at",
            "timestamp(arrived_at) AS event_time",
        )
        num_salts = when(
            _listing_hash().isin(self.salting["hot"]), self.salting["side"]
        ).otherwise(1)
        row_salt = pmod(F.hash("row_id"), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return sales_df.withColumns(
            {
                f"{name}_salt": row_salt if name == panel else all_salts
                for name in PANELS
            }
        )

    def _writer(self) -> DataStreamWriter:
        return self.pairs.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def matches(self) -> DataFrame:
        """Return the matched pairs committed so far."""
        return read_with_schema_of(self.pairs, f"{self.folder}/pairs")


def stream_panel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both panels in arrival order and return the matched pairs with their sales ratio."""
    feeds = read_feeds(spark, data_dir, PANELS)
    replay = TableReplay(feeds, "arrived_at")
    job = PanelMatch(
        replay.streams,
        new_scratch_path(spark, "panel-match"),
        hot_listings=find_hot_listings(feeds),
    )
    replay.run(job)
    return job.matches()
