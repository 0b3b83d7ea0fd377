"""Canonical sales schema, provider column mappings and master table specs."""

from __future__ import annotations

from dataclasses import dataclass

# In order of precedence: the manufacturer's internal ERP, then the two retail panels.
PROVIDERS = ("internal", "circana", "nielsen")

# Source names for each canonical column, in PROVIDERS order; None if the provider does not supply the column.
_SOURCE_COLUMN_NAMES = {
    "retail_week_start": ("week_start_date", "week_start", "week_beg_dt"),
    "upc": ("upc_code", "upc", "upc"),
    "gtin": ("gtin_code", None, None),
    "retailer": ("customer_name", "retailer", "retlr"),
    "banner": ("retailer_banner", "banner", "bnr"),
    "region": ("area", "market", "geo"),
    "channel": ("sales_channel", "channel", "chnl"),
    "category": ("prod_category", "category", "cat"),
    "segment": ("prod_segment", "segment", "seg"),
    "brand": ("prod_brand", "brand", "brd"),
    "packsize": ("pack_size", "pack", "pack_sz"),
    "units": ("quantity_units", "units", "unit_sls"),
    "net_sales": ("net_revenue", "dollar_sales", "net_sls"),
    "promo_flag": ("on_promo", "promo", "promo_ind"),
}

# provider -> canonical name -> source name
LAYOUTS = {
    provider: {
        canonical: names[position]
        for canonical, names in _SOURCE_COLUMN_NAMES.items()
        if names[position]
    }
    for position, provider in enumerate(PROVIDERS)
}

TEXT_COLUMNS = (
    "upc",
    "gtin",
    "retailer",
    "banner",
    "region",
    "channel",
    "category",
    "segment",
    "brand",
    "packsize",
)
CANONICAL_COLUMNS = (
    "retail_week_start",
    "fiscal_week",
    *TEXT_COLUMNS,
    "units",
    "net_sales",
    "promo_flag",
)

# Metadata columns added to a raw feed by its reader. row_id increases in read order; arrived_at is optional.
READER_COLUMNS = ("row_id", "source_file", "arrived_at")
# Columns that trace a harmonized row back to its source feed row.
LINEAGE = ("__source", "row_id", "__source_file")

OUTLET = ("retailer", "banner", "region", "channel")
DEDUPE_KEY = ("fiscal_week", "upc", *OUTLET, "__source_file")
REQUIRED_FIELDS = (
    "retail_week_start",
    "upc",
    "retailer",
    "channel",
    "units",
    "net_sales",
)
DEFAULT_DIMENSIONS = ("retailer", "channel", "region", "brand")

# Columns of the published row-level table, in output order.
CURATED_COLUMNS = (
    "fiscal_week",
    "retail_week_start",
    "upc",
    "gtin",
    "brand",
    "segment",
    "category",
    "packsize",
    *OUTLET,
    "units",
    "net_sales",
    "avg_price_per_unit",
    "promo_flag",
    "market_share",
    "__source",
    "__source_file",
)


@dataclass(frozen=True)
class MasterSpec:
    """A master table's join key, the sales attributes it fills, and its suffix for column name collisions."""

    name: str
    key: str
    attributes: tuple[str, ...]
    suffix: str


PRODUCT = MasterSpec(
    "product", "upc", ("brand", "segment", "category", "packsize"), "_pm"
)
CUSTOMER = MasterSpec("customer", "retailer", ("banner", "region", "channel"), "_cm")
