"""Parse free-text pack sizes such as `6 x 12 fl oz` into a quantity in a standard unit of measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, replace, struct, when

from salesweave.functions.columns import ColumnOrName, column

# Pack unit -> (standard unit of measure, conversion factor).
PACK_UNITS = {
    "oz": ("kg", 0.028349523125),
    "lb": ("kg", 0.45359237),
    "g": ("kg", 0.001),
    "kg": ("kg", 1.0),
    "floz": ("l", 0.0295735295625),
    "ml": ("l", 0.001),
    "l": ("l", 1.0),
    "ct": ("ct", 1.0),
}

_PACK_PATTERN = rf"(?iu)\A(?:(\d++)x)?(\d++(?:\.\d++)?)({'|'.join(PACK_UNITS)})\z"


def parse_pack(packsize: ColumnOrName) -> tuple[Column, Column]:
    """Return a pack's unit of measure (kg, l, ct or unknown) and its total quantity, which is null if unknown."""
    normalized = replace(column(packsize), lit(" "))
    multiplier, item_size, unit = (
        regexp_extract(normalized, _PACK_PATTERN, group) for group in (1, 2, 3)
    )
    conversion = coalesce(
        *(
            when(
                unit.rlike(rf"(?iu)\A{name}\z"),
                struct(lit(measure).alias("to"), lit(factor).alias("factor")),
            )
            for name, (measure, factor) in PACK_UNITS.items()
        )
    )
    item_count = when(multiplier != "", multiplier.cast("double")).otherwise(1.0)
    pack_quantity = when(
        item_size != "", item_count * item_size.cast("double") * conversion["factor"]
    )
    return coalesce(conversion["to"], lit("unknown")), pack_quantity
