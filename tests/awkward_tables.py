"""Generate a small test dataset, far dirtier than real data. All values, including corrupted text, are synthetic.

Values are sampled from short lists to force key collisions and ties, and to hit every rule's edge cases many times.
"""

from __future__ import annotations

import csv
import gzip
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from salesweave.schema import LAYOUTS, PROVIDERS
from salesweave.sources.tables import FEED_TABLES, TABLE_SCHEMAS, table_path
from tests.support import arrow_table, feed_rows, make_sale

TEXT_VALUES = {
    "upc": ["001", "002", "003", "1", "004.0", "NA"],
    "gtin": ["G1", "G2", "001"],
    "retailer": [
        "Acme Mart",
        "Acme Mart",
        "acme mart",
        "Bolt",
        "Épicerie 商店",
        "Acme Mrat",
        "🛒 Cart",
    ],
    "banner": ["Fresh", "Express"],
    "region": ["East", "Côte Nord", "Co\u0302te Nord"],
    "channel": ["Grocery", "Club"],
    "category": ["Sauces", "sauces", "a/b=c%20 [d]*", "007", "_x", "NULL"],
    "segment": ["Hot", 'say "hi", twice'],
    "brand": ["Alpha", "Beta", "～", "😀"],
    "packsize": [
        "12oz",
        "6 x 12 FL OZ",
        "1.5 lb",
        "bulk",
        "0g",
        ".5l",
        "2x",
        "10x200ml",
        "3 CT",
        "1 \u212ag",
        "8oz\n",
    ],
}
EDGE_CASE_DATES = [
    *(
        "2021-02-30",
        "3/8/21",
        "TBD",
        "",
        "2021",
        "2021-03",
        "2021-03-08x",
        "3/8/2021 10:00",
        "0000-01-03",
        "202138",
    ),
    *(
        "2019-12-30",
        "2021-01-03",
        "2020-12-27",
        "2021-12-26",
        "1582-10-10",
        "9999-01-04",
        "0999-06-05",
        "２０２１-03-08",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0",
        "-0.0",
        "-1",
        ".5",
        "5.",
        "+2",
        "1e1",
        "1E-2",
        "1,200",
        "$5",
        "5d",
        "5f",
        "0x10",
        "1_0",
        "NaN",
        ".",
    ),
    *("", "1 2", "٣", "1e"),
]
FLAGS = ["Y", "n", "1", "0", "TRUE", "t", "yes", "maybe", "", "1.0", "y es"]
RAW_DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%dT23:59",
    "%Y-%m-%d\n?",
    "%m/%d/%Y",
    "%Y%m%d",
    "%Y/%m/%d",
]
ARRIVALS = [
    datetime(2021, 3, 15),
    datetime(2021, 3, 29),
    datetime(2021, 3, 29, 0, 0, 0, 1),
    datetime(2021, 4, 5),
]
LATE_ARRIVALS = [datetime(2021, 6, 1), datetime(2021, 9, 1)]


def _add_noise(rng: Random, text: str, null_rate: float = 0.08) -> str | None:
    if rng.random() < null_rate:
        return rng.choice([None, None, "", " \u3000"])
    if rng.random() < 0.15:
        return (
            rng.choice([" ", "\x00", "\x85", ""])
            + text.replace(" ", "\xa0\t")
            + rng.choice(["\r\n", "\x7f"])
        )
    return text


def _raw_sale(rng: Random, infinities: bool = False) -> dict:
    day = date(2021, 3, 1) + timedelta(
        weeks=rng.randrange(9), days=rng.choice([0, 0, 0, -1, 3, 4])
    )
    numbers = EDGE_CASE_NUMBERS + (["inf", "-Infinity", "1e999"] if infinities else [])
    row = {
        name: _add_noise(rng, rng.choice(values))
        for name, values in TEXT_VALUES.items()
    }
    row |= {
        name: _add_noise(rng, TEXT_VALUES[name][0], 0.5)
        for name in ("banner", "region")
        if rng.random() < 0.8
    }
    for name in ("units", "net_sales"):
        row[name] = _add_noise(
            rng,
            rng.choice(numbers) if rng.random() < 0.15 else str(rng.randint(1, 4)),
            0.03,
        )
    raw_date = (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.06
        else day.strftime(rng.choice(RAW_DATE_FORMATS))
    )
    return row | {
        "retail_week_start": _add_noise(rng, raw_date, 0.02),
        "promo_flag": _add_noise(rng, rng.choice(FLAGS)),
    }


def _feed(rng: Random, provider: str) -> list[dict]:
    rows = []
    for _ in range(900):
        row = _raw_sale(rng, infinities=True)
        row["source_file"] = rng.choice(
            [f"{provider}/a.csv", f"{provider}/b c.csv", "shared.csv", ""]
        )
        row["arrived_at"] = rng.choice(
            LATE_ARRIVALS if rng.random() < 0.006 else ARRIVALS
        )
        if provider == "internal":
            row["fiscal_week"] = _add_noise(
                rng, rng.choice(["202109", "202153", "0042", "W 9/21", "it's"]), 0.9
            )
            row["flow_type"] = rng.choice(
                ["sell_in", "sell_out", "sell_out", "Sell_In", " sell_in", None]
            )
            row["remark"] = rng.choice([None, "", 'line\n"quoted"\u2028é\\'])
        rows.append(row)
    original = [_raw_sale(rng) for _ in range(3)]
    resent_files = {
        "z.csv": original,
        "y.csv": original[::-1],
        "x.csv": original + original[:1],
        "w.csv": original,
    }
    for i, (name, content) in enumerate(resent_files.items()):
        rows += [
            row | {"source_file": name, "arrived_at": ARRIVALS[i // 2]}
            for row in content
        ]
    return feed_rows(provider, *rows)


def _master(rng: Random, columns: list[str], extra_rows: list[dict]) -> list[dict]:
    column_values = TEXT_VALUES | {
        columns[0]: TEXT_VALUES[columns[0]][:2] + TEXT_VALUES[columns[0]][3:5]
    }
    rows = [
        {
            name: _add_noise(rng, rng.choice(column_values[name]), 0.2)
            for name in columns
        }
        for _ in range(14)
    ] + extra_rows
    row_ids = rng.sample(range(-5, 500), len(rows))
    column_mapping = LAYOUTS["internal"] | {"gtin": "gtin"}
    return [
        {column_mapping.get(k, k): v for k, v in row.items()} | {"row_id": n}
        for row, n in zip(rows, row_ids)
    ]


def _products(rng: Random) -> list[dict]:
    chained_rows = [
        {"upc": f"C{(link + offset) * 7 % 40}", "gtin": f" L{link}"}
        for link in range(30)
        for offset in (0, 1)
    ]
    description_rows = [
        {"upc": f"D{i}", "category": category, "description": description}
        for i, (category, description) in enumerate(
            [
                ("Soup", "thick SOUP"),
                ("Soup", "thin soup"),
                (None, "soup"),
                ("Tea", "green tea"),
                ("Tea", "!!"),
            ]
        )
    ]
    return _master(
        rng,
        ["upc", "brand", "segment", "category", "packsize", "gtin"],
        chained_rows + description_rows,
    )


def _customers(rng: Random) -> list[dict]:
    parents = {f"R{i}": f"R{i + 1}\t" for i in range(20)}
    parents |= {
        "Self": "Self",
        "Loop1": "Loop2",
        "Loop2": "Loop1",
        "Tail": "Loop1",
        "Twig": "R3",
        "ACME MART": "R0",
    }
    hierarchy_rows = [
        {"retailer": name, "parent_customer": parent}
        for name, parent in parents.items()
    ]
    return _master(rng, ["retailer", "banner", "region", "channel"], hierarchy_rows)


def _history(rng: Random) -> list[dict]:
    rows = []
    for _ in range(90):
        dimensions = {
            name: rng.choice(values + [None]) for name, values in TEXT_VALUES.items()
        }
        dimensions |= {"upc": rng.choice(TEXT_VALUES["upc"] + ["C7", ""])}
        dimensions |= {"category": rng.choice(["Sauces"] * 3 + ["", None])}
        dimensions |= {
            "retailer": rng.choice(["Acme Mart", "Bolt", "R0", "Twig", "Tail"]),
            "channel": rng.choice("GC"),
        }
        dimensions |= {"provider": rng.choice(PROVIDERS)}
        start_week = rng.choice([0, 0, 13, 45])
        if start_week and rng.random() < 0.3:
            dimensions["upc"] = f"new{rng.randrange(4)}"
        for week in range(start_week, start_week + rng.choice([3, 30, 60])):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                units = rng.choice([0, 0.25, 1, 2, 3, 4, 6])
                price = rng.choice([2, 2, 2.5, 3, 3.1, 2.9, 0, 0.1, 40])
                row = make_sale(week, units, (units or 1) * price, **dimensions)
                row["retail_week_start"] += timedelta(
                    days=rng.choice([0, 0, 0, 0, 6, -1])
                )
                row["promo_flag"] = rng.choice([True, False, False, None])
                row["source_file"] = rng.choice(["a", "B", "😀", "～"])
                rows += [
                    row | {"loaded_at": rng.choice(ARRIVALS)}
                    for _ in range(rng.choice([1, 1, 1, 1, 3]))
                ]
    extremes = {
        "units": [float("inf"), 1e15, 1e-9],
        "net_sales": [Decimal("99999999999999.9999"), Decimal("0.0001")],
        "fiscal_week": ["", "NULL"],
        "retailer": [""],
    }
    for name, values in extremes.items():
        for value in values * 2:
            rng.choice(rows)[name] = value
    return rows + [make_sale(200, 0, 0, upc="unsold", fiscal_week="W 9/21")] * 40


def _csv_bytes(rng: Random, header: list[str], rows: list[list]) -> bytes:
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for row in rows:
        writer.writerow(
            rng.choice(["", "#N/A", "null", "-nan", " NA"]) if cell is None else cell
            for cell in row
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    return (
        rng.choice(["", "\ufeff"])
        + buffer.getvalue().removesuffix(rng.choice([line_ending, ""]))
    ).encode()


def _parquet_bytes(
    rng: Random, header: list[str], rows: list[list], layout: dict[str, str]
) -> bytes:
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(header)
    }
    typed_values = {
        "upc": rng.choice(
            [[1, 12345678905], [1.0, 12345678905.0, 2.5, float("nan")], ["001"]]
        ),
        "retail_week_start": [date(2021, 3, 1), date(2021, 1, 3)],
        "units": [1.0, 0.1 + 0.2, -2.0, 1e-7, 1e22, float("nan")],
        "promo_flag": [True, False],
    }
    for name, values in typed_values.items():
        if layout[name] in columns:
            columns[layout[name]] = pa.array(
                [rng.choice(values + [None]) for _ in rows], pa.array(values).type
            )
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=7)
    return buffer.getvalue()


def _landed_file(rng: Random, file_index: int) -> dict:
    provider = PROVIDERS[file_index % 3]
    layout = LAYOUTS[provider]
    column_mapping = {
        source_name if rng.random() < 0.9 else name: name
        for name, source_name in layout.items()
    }
    column_mapping = {
        source_name: name
        for source_name, name in column_mapping.items()
        if rng.random() < 0.96
    }
    column_mapping |= rng.choice(
        [
            {},
            {"region": "banner"},
            {"store.count": "units"},
            {"gtin": "gtin", "fiscal_week": "upc"},
        ]
    )
    header = rng.sample(list(column_mapping), len(column_mapping))
    sales = [_raw_sale(rng) for _ in range(rng.choice([0, 30, 30, 60]))]
    rows = [[sale[column_mapping[name]] for name in header] for sale in sales]
    suffix = [".csv", ".CSV", ".csv.gz", ".Csv.GZ", ".parquet", ".PARQUET", ".csv.bak"][
        file_index % 7
    ]
    is_parquet = suffix.lower() == ".parquet"
    content = (
        _parquet_bytes(rng, header, rows, layout)
        if is_parquet
        else _csv_bytes(rng, header, rows)
    )
    return {
        "file_path": f"{provider}/2021-03/drop {file_index}+%20é{suffix}",
        "content": gzip.compress(content) if suffix.lower().endswith("gz") else content,
    }


def _landing(rng: Random) -> list[dict]:
    ignored_paths = (
        "circana/2021-03/x.done",
        "other/2021-03/a.csv",
        "Internal/2021-03/a.csv",
        "a.csv",
        "internals/a.csv",
    )
    files = [_landed_file(rng, file_index) for file_index in range(28)]
    files += [{"file_path": path, "content": b"upc\n1\n"} for path in ignored_paths]
    return [file | {"arrived_at": rng.choice(ARRIVALS)} for file in files]


def _calendar() -> list[tuple]:
    start_dates = [
        date(2020, 2, 2) + timedelta(weeks=4 * period) for period in range(15)
    ]
    periods = [
        (day, day + timedelta(days=27), 2020 + n // 12, n % 12 // 3 + 1, n % 12 + 1)
        for n, day in enumerate(start_dates)
    ]
    return periods[:3] + periods[4:]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to the data directory as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    return write_tables(data_dir, {})


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    tables = {FEED_TABLES[provider]: _feed(rng, provider) for provider in PROVIDERS}
    tables |= {"product_master": _products(rng), "customer_master": _customers(rng)}
    tables |= {
        "sales_history": _history(rng),
        "landing_files": _landing(rng),
        "fiscal_calendar": _calendar(),
    }
    for name, regenerated_rows in (
        ("product_master", _products(Random(seed))),
        ("customer_master", _customers(Random(seed))),
    ):
        # Simulate master data corrections: update every fourth row and delete the last three.
        pairs = enumerate(zip(tables[name][:-3], regenerated_rows))
        tables[f"{name}_corrected"] = [
            old if i % 4 else new | {"row_id": old["row_id"]} for i, (old, new) in pairs
        ]
    return write_tables(
        data_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
