"""Run the weekly job on provider folders: curated rows, their weekly aggregate and dead letters."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from salesweave import (
    Masters,
    Outputs,
    Settings,
    build_session,
    read_feed_files,
    read_master,
    run_weekly,
)
from salesweave.plans.intake import quarantine_malformed_files
from salesweave.schema import PROVIDERS


def _build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with input and output options, plus one option per Settings field."""
    parser = argparse.ArgumentParser(prog="salesweave", description=__doc__)
    for provider in PROVIDERS:
        parser.add_argument(
            f"--{provider}",
            metavar="PATTERN",
            help=f"the {provider} feed's CSV and Parquet files",
        )
    for master in ("product", "customer"):
        parser.add_argument(
            f"--{master}-master",
            metavar="PATH",
            help=f"fills gaps in {master} attributes",
        )
    parser.add_argument(
        "--curated",
        metavar="FOLDER",
        required=True,
        help="for valid rows; FOLDER_agg gets their sums",
    )
    parser.add_argument(
        "--dead-letters", metavar="FOLDER", required=True, help="for rejected rows"
    )
    parser.add_argument(
        "--run-id", help="lets the run be started again without doubling rows"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="names the dead-letter folder (default: today)",
    )
    parser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no cell holds a line break, so files can split",
    )
    parser.add_argument(
        "--set-aside",
        metavar="FOLDER",
        help="copy malformed CSV files there and go on without them",
    )

    settings_group = parser.add_argument_group("settings")
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        if isinstance(default, bool):
            settings_group.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            settings_group.add_argument(
                flag,
                type=_parse_comma_separated,
                metavar="A,B",
                help=f"default: {','.join(default)}",
            )
        else:
            settings_group.add_argument(
                flag, type=type(default), help=f"default: {default}"
            )
    return parser


def _parse_comma_separated(text: str) -> tuple[str, ...]:
    return tuple(filter(None, map(str.strip, text.split(","))))


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    settings = Settings(
        **{
            field.name: getattr(args, field.name) or field.default
            for field in fields(Settings)
        }
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesweave").setLevel(logging.INFO)

    spark = build_session()
    patterns = {provider: getattr(args, provider) for provider in PROVIDERS}
    if args.set_aside:
        feeds, _ = quarantine_malformed_files(
            spark, patterns, args.set_aside, multi_line=not args.single_line_csv
        )
    else:
        feeds = read_feed_files(spark, patterns, multi_line=not args.single_line_csv)
    run_weekly(
        spark,
        feeds,
        Masters(
            read_master(spark, args.product_master),
            read_master(spark, args.customer_master),
        ),
        Outputs(args.curated, args.dead_letters),
        settings,
        run_date=args.run_date,
        run_id=args.run_id,
    )


if __name__ == "__main__":
    main()
