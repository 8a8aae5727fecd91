"""Run the jobs on raw files from the command line."""

import argparse
import datetime as dt
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabloom.errors import BadRowsError, MissingColumnsError, MissingTableError
from tabloom.functions.times import LOOKBACK_DAYS
from tabloom.operators.percentiles import HIGH, LOW
from tabloom.operators.ranking import LIST_LENGTH
from tabloom.plans import drop_folder, flatten_files, loads, pets, takeover
from tabloom.plans.feed import export_feed, read_readings_csv
from tabloom.plans.sensor_files import analyse_readings, analyse_sensor_files
from tabloom.queries.index import discover_queries
from tabloom.sinks.jdbc_table import Database
from tabloom.sinks.target import Target
from tabloom.sources.files import read_deliveries, read_lines
from tabloom.streaming.deliveries import (
    FlattenNutrition,
    FlattenPets,
    IngestSensorFiles,
)
from tabloom.workspace import RUN_FOLDER_SETTING, stage_df, write_parquet

_WATCH_JOBS = {
    "pets": FlattenPets,
    "nutrition": FlattenNutrition,
    "sensors": IngestSensorFiles,
}


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    landed = drop_folder.land_folder(
        args.folder, drop_folder.landing_table(spark, args.location)
    )
    rejected = landed.filter("NOT accepted")
    print(
        f"{args.location}: {landed.count()} files landed, {rejected.count()} of them refused"
    )


def _run_flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    json, xml = (
        path and read_deliveries(spark, path) for path in (args.pets, args.nutrition)
    )
    if args.pets and args.nutrition:
        outputs = flatten_files.flatten_files(json, xml, args.out)
    elif args.pets:
        outputs = [flatten_files.flatten_pet_files(json, args.out)]
    else:
        outputs = [flatten_files.flatten_nutrition_files(xml, args.out)]
    for output in outputs:
        counts = output.summary().first()
        print(
            f"{output.location}: {counts.rows_written} rows;"
            f" {counts.refused_files} of {counts.files} files refused"
        )


def _run_flatten_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    flat_df = pets.flatten_pet_lines(read_lines(spark, args.lines), args.out)
    print(f"{args.out}/pets_flat: {flat_df.count()} rows")


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.on_bad == "refuse-file":
        analyse_sensor_files(
            read_deliveries(spark, args.csv), args.out, args.days, *args.band
        )
    else:
        raw_df = stage_df(read_readings_csv(spark, args.csv, multiline=not args.split))
        analyse_readings(
            raw_df, args.out, args.days, *args.band, strict=args.on_bad == "fail"
        )
    print(f"{args.out}: hottest_{args.days}, coldest_{args.days} and clean are written")


def _get_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    database = args.jdbc_url and Database.from_settings(spark, args.jdbc_url)
    if args.existing:
        return takeover.resolve_target_table(spark, args.table, database, args.location)
    if database:
        return loads.readings_database_table(spark, database, args.table)
    table = loads.readings_table(spark, args.table, args.location)
    if table.is_present():
        table.ensure_table()
    return table


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    feed_df = stage_df(read_readings_csv(spark, args.csv, multiline=not args.split))
    if args.backfill:
        loads.backfill(feed_df, _get_target(spark, args), *args.backfill)
    elif args.mode == "full":
        loads.full_load(feed_df, _get_target(spark, args))
    else:
        loads.incremental_load(
            feed_df, _get_target(spark, args), args.as_of, args.days_back
        )
    print(f"{args.table}: loaded")


def _run_truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    _get_target(spark, args).truncate_table()
    print(f"{args.table}: emptied")


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    location = f"{args.out}/readings"
    print(
        f"{location}: {export_feed(_get_target(spark, args).read(), location).count()} rows"
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _WATCH_JOBS[args.kind](spark, args.out)
    job.take_in(args.inbox)
    while args.every:
        time.sleep(args.every.total_seconds())
        job.take_in(args.inbox)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.run_folder:
        spark.conf.set(RUN_FOLDER_SETTING, args.run_folder)
    result = discover_queries()[args.name](spark, args.data_dir)
    (write_parquet(result, f"{args.out}/{args.name}") if args.out else result).show()


def _parse_interval(text: str) -> dt.timedelta:
    """Parse an interval such as ``5 minutes`` or ``1 hour``."""
    amount, unit = text.split()
    return dt.timedelta(**{unit.removesuffix("s") + "s": float(amount)})


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    """Build the parent parsers for the CSV input, table and output directory options."""
    csv, table, out = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    csv.add_argument("csv", help="a CSV file of readings, a folder of them or a glob")
    csv.add_argument(
        "--split",
        action="store_true",
        help="split large files; no cell may hold a line break",
    )
    table.add_argument("--table", required=True, help="the table's name")
    table.add_argument(
        "--existing",
        action="store_true",
        help="fail if the table is absent; never create it",
    )
    storage = table.add_mutually_exclusive_group()
    storage.add_argument(
        "--location", help="the table's folder, if the catalog does not manage it"
    )
    storage.add_argument("--jdbc-url", help="the database that holds the table")
    out.add_argument("--out", required=True, help="the folder for the outputs")
    return [csv, table, out]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    csv, table, out = _build_parent_parsers()
    iso_date = dt.date.fromisoformat

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, parents=parents, help=summary)
        subparser.set_defaults(run=handler)
        return subparser

    land = add_command(
        "land",
        _run_land,
        "add a drop folder's new and changed files to a table, as text",
    )
    land.add_argument(
        "folder", help=f"holds the subfolders {', '.join(drop_folder.SOURCES)}"
    )
    land.add_argument("--location", required=True, help="the landing table's folder")

    flatten = add_command(
        "flatten", _run_flatten, "flatten JSON and XML files into CSV", out
    )
    flatten.add_argument("--pets", help="JSON files of pets")
    flatten.add_argument("--nutrition", help="XML files of foods")

    lines = add_command(
        "flatten-lines", _run_flatten_lines, "flatten JSON Lines of any size", out
    )
    lines.add_argument("lines", help="files with one pet per line")

    analyse = add_command(
        "analyse", _run_analyse, "rank days and clean readings", csv, out
    )
    analyse.add_argument("--days", type=int, default=LIST_LENGTH, help="days per list")
    analyse.add_argument(
        "--band", type=float, nargs=2, default=(LOW, HIGH), help="quantiles kept"
    )
    analyse.add_argument(
        "--on-bad",
        choices=("fail", "quarantine", "refuse-file"),
        default="fail",
        help="whether a bad reading fails the run, is set aside, or gets its file set aside;"
        " only refuse-file takes files whose headers differ",
    )

    load = add_command("load", _load, "load clean readings into a table", csv, table)
    mode_group = load.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--mode", choices=("full", "incremental"))
    mode_group.add_argument(
        "--backfill", type=iso_date, nargs=2, metavar=("FIRST", "LAST")
    )
    load.add_argument(
        "--as-of", type=iso_date, help="the date of an incremental load; default today"
    )
    load.add_argument(
        "--days-back", type=int, default=LOOKBACK_DAYS, help="its look-back"
    )

    add_command(
        "truncate",
        _run_truncate,
        "remove all rows of a table and keep its definition",
        table,
    )
    add_command(
        "export",
        _run_export,
        "write a table as CSV that can be loaded again",
        table,
        out,
    )

    watch = add_command(
        "watch", _run_watch, "open files as they appear in a folder", out
    )
    watch.add_argument("kind", choices=_WATCH_JOBS)
    watch.add_argument("inbox", help="the folder")
    watch.add_argument(
        "--every", type=_parse_interval, help='keep running, such as every "5 minutes"'
    )

    query = add_command(
        "query", _run_query, "run a ready-made query over landing tables"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir", help="the folder of the landing tables")
    query.add_argument(
        "--out", help="also write the whole result as Parquet below this folder"
    )
    query.add_argument(
        "--run-folder", help="keep the run's state here, and resume from it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the input was rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _run_flatten and not (args.pets or args.nutrition):
        parser.error("flatten needs --pets, --nutrition or both")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("tabloom").getOrCreate(), args)
    except (BadRowsError, MissingColumnsError, MissingTableError) as error:
        print(error, file=sys.stderr)
        if isinstance(error, BadRowsError):
            error.rows.show()
        return 1
    return 0
