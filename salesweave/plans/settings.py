"""Run configuration and output paths."""

from __future__ import annotations

from dataclasses import dataclass

from salesweave.functions.parsing import DATE_FORMATS
from salesweave.schema import DEDUPE_KEY, DEFAULT_DIMENSIONS, REQUIRED_FIELDS
from salesweave.sinks.partitioned import COMPRESSIONS, validate_run_id


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    Attributes:
        dimensions: The aggregate's grouping columns in addition to the week. All except `brand` define the market.
        required_fields: A row is rejected if any of these is missing.
        dedupe_key: One row is kept per key. It includes the source file, so rows are not deduplicated across files.
        week_offset: Offset in weeks between the retail and fiscal calendars; use 1 for feeds with Sunday-start weeks.
        offset_mode: How the offset handles year boundaries, `simple` or `calendar`. See `functions.weeks.fiscal_week`.
        date_formats: Accepted date formats, in order of preference.
        partition_column: The column that both Parquet outputs are partitioned by.
        compression: The Parquet codec.
        fail_on_repeated_master_keys: Fail on duplicate master keys, which would fan out sales rows in the join.
    """

    dimensions: tuple[str, ...] = DEFAULT_DIMENSIONS
    required_fields: tuple[str, ...] = REQUIRED_FIELDS
    dedupe_key: tuple[str, ...] = DEDUPE_KEY
    week_offset: int = 0
    offset_mode: str = "simple"
    date_formats: tuple[str, ...] = DATE_FORMATS
    partition_column: str = "fiscal_week"
    compression: str = "snappy"
    fail_on_repeated_master_keys: bool = False

    def __post_init__(self) -> None:
        if self.compression not in COMPRESSIONS:
            raise ValueError(
                f"Unknown compression {self.compression!r}; choose from {COMPRESSIONS}."
            )

    @property
    def layout(self) -> dict[str, str]:
        """Partitioning and compression keyword arguments for a PartitionedTable."""
        return {"folder_column": self.partition_column, "compression": self.compression}


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Outputs:
    """Output paths for a run. The aggregate path is the curated path with an `_agg` suffix."""

    curated: str
    dead_letters: str

    @classmethod
    def under(cls, base_dir: str) -> Outputs:
        return cls(f"{base_dir}/curated", f"{base_dir}/dead_letters")

    @property
    def aggregate(self) -> str:
        return f"{self.curated.rstrip('/')}_agg"

    def report(self, run_id: str) -> str:
        """Return the path of the report written when the given run completes."""
        return f"{self.curated.rstrip('/')}_runs/{validate_run_id(run_id)}.json"

    def remainder(self, run_id: str) -> str:
        """Return the path of the manifest used to resume the given run after its curated rows are written."""
        return (
            f"{self.curated.rstrip('/')}_runs/_{validate_run_id(run_id)}.remainder.json"
        )
