"""Command line: run a job over a folder of input tables.

    python -m cohortflow extract INPUTS --as-of 2021-07-15 --secret S [--mapping random|crosswalk|identity]
        [--course dense|inpatient] [--rounding calendar|nearest] [--procedures exact|regex]
        [--decimals fixed|trimmed] [--prefix P2] [--output FOLDER] [--run NAME] [--strict] [--catalog]
    python -m cohortflow show JOB INPUTS [--rows 20]

INPUTS is a folder of Parquet tables or, with ``--catalog``, the name of a database.
``extract`` runs the whole extract and prints the row count of each written
table; ``show`` prints the first rows of any job in ``cohortflow.queries``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from . import queries
from .plans.extract import run_extract
from .session import build_session, new_run_dir
from .settings import ExtractOptions
from .sources.site import read_catalog_config, read_catalog_maps, read_config, read_site_maps
from .sources.tables import read_catalog_inputs, read_inputs


def _as_of(text: str):
    return dt.datetime.fromisoformat(text) if "T" in text or " " in text else dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortflow")
    sub = parser.add_subparsers(dest="command", required=True)
    ex = sub.add_parser("extract", help="run the whole extract")
    ex.add_argument("inputs")
    ex.add_argument("--as-of", required=True, type=_as_of)
    ex.add_argument("--secret", default="")
    ex.add_argument("--mapping", default="random", choices=["random", "crosswalk", "identity"])
    ex.add_argument("--course", default="dense", choices=["dense", "inpatient"])
    ex.add_argument("--rounding", default="calendar", choices=["calendar", "nearest"])
    ex.add_argument("--procedures", default="exact", choices=["exact", "regex"])
    ex.add_argument("--decimals", default="fixed", choices=["fixed", "trimmed"])
    ex.add_argument("--prefix", default="P2")
    ex.add_argument("--output", default=None, help="folder for the run (default: under the checkpoint folder)")
    ex.add_argument("--run", default=None, help="name of the run; with the same --output a stopped run is continued")
    ex.add_argument("--strict", action="store_true", help="fail when key or NULL checks find problems")
    ex.add_argument("--catalog", action="store_true", help="INPUTS names a database that holds the input tables")
    show = sub.add_parser("show", help="print the first rows of a job")
    show.add_argument("job")
    show.add_argument("inputs")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "show":
        getattr(queries, args.job)(spark, args.inputs).show(args.rows, truncate=False)
        return 0
    if args.mapping == "random" and not args.secret:
        parser.error("--secret is required for random study numbers")
    options = ExtractOptions(
        as_of=args.as_of,
        secret=args.secret,
        mapping=args.mapping,
        course=args.course,
        rounding=args.rounding,
        procedures=args.procedures,
        decimals=args.decimals,
        save_prefix=args.prefix,
        strict_checks=args.strict,
    )
    readers = (read_inputs, read_site_maps, read_config)
    if args.catalog:
        readers = (read_catalog_inputs, read_catalog_maps, read_catalog_config)
    result = run_extract(
        spark,
        *[read(spark, args.inputs) for read in readers],
        options,
        args.output or new_run_dir(spark, "extract"),
        run=args.run,
    )
    result.counts.show(truncate=False)
    if result.csv_folder:
        print(f"CSV files: {result.csv_folder}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
