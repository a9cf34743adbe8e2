"""Command-line interface for scheduled and manually triggered jobs."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession

from vesselflow.plans import audit, daily, evolution, publishing, readmission
from vesselflow.plans.dashboard import Dashboard, HexDashboard
from vesselflow.plans.sectors import SectorIndex
from vesselflow.plans.setup import set_up
from vesselflow.session import build_session
from vesselflow.sources.archives import read_archive_folder, report_unusable
from vesselflow.sources.port_index import read_port_index_csv, get_port_sites
from vesselflow.storage.catalog import Catalog
from vesselflow.storage.definitions import (
    ACCEPTED,
    DAILY_JOB_TABLES,
    HEX_TRAFFIC,
    PORTS,
    RAW,
)
from vesselflow.storage.lake import Lake
from vesselflow.streaming import latest, occupancy, sessions, timely

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100

TABLES = {spec.name: spec for spec in DAILY_JOB_TABLES}

DASHBOARD_VIEWS = {
    "kpis": methodcaller("kpis"),
    "map": methodcaller("intensity_map"),
    "ports": methodcaller("port_ranking"),
    "vessels": methodcaller("vessels_in_port"),
    "port-page": methodcaller("port_page"),
    "alerts": methodcaller("alerts"),
}

TRAJECTORY_VERSIONS = {spec.version: spec for spec in evolution.TRAJECTORY_VERSIONS}

LIVE_VIEWS = {
    "hourly": lambda lake: timely.process_backlog(
        lake, lake[RAW].read(), timely.count_hourly_traffic
    ),
    "latest": lambda lake: latest.track_latest_positions(lake, lake[RAW].read_stream()),
    "occupancy": lambda lake: occupancy.track_port_occupancy(
        lake, lake[RAW].read_stream(), _read_port_sites(lake)
    ),
    "sessions": lambda lake: sessions.track_sessions(lake, lake[RAW].read_stream()),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vesselflow").setLevel(logging.INFO)
    return args.command(spark or build_session(), args) or 0


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare the tables and load the port catalogue."""
    set_up(
        Catalog(Lake(spark, args.lake), args.database),
        read_port_index_csv(spark, args.ports),
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land, ingest, validate, publish and score one day."""
    lake = Lake(spark, args.lake)
    job_day = daily.resolve_job_day(args.day, args.anchor, args.started_on)
    if args.archives:
        archives = read_archive_folder(spark, job_day.strftime(args.archives))
        report_unusable(daily.land_new_archives(lake, archives))
    daily.run_daily(lake, job_day, with_hexagons=args.hexagons)
    if args.database:
        Catalog(lake, args.database).register(*DAILY_JOB_TABLES)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and score a past day again; the products of later days stay."""
    daily.publish_and_score(Lake(spark, args.lake), args.day, args.hexagons)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live view up to date with the raw table."""
    LIVE_VIEWS[args.view](Lake(spark, args.lake))


def _readmit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Accept quarantined messages that only lack a course or speed; the next daily run republishes their days."""
    readmission.readmit(Lake(spark, args.lake))


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the trajectories under a newer version of their data contract."""
    lake = Lake(spark, args.lake)
    evolution.migrate_trajectories(
        lake,
        publishing.accepted_position_source(lake),
        TRAJECTORY_VERSIONS[args.version],
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the accepted positions of one day, or of all, into the table that is clustered by H3 cell."""
    lake = Lake(spark, args.lake)
    SectorIndex(lake).add(lake[ACCEPTED].read([args.day] if args.day else None))


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the compacted positions of one day in one H3 cell."""
    _show_or_export(
        SectorIndex(Lake(spark, args.lake)).positions(args.day, args.cell), args.output
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the stored tables and check the products and scores; exit with 1 on a finding."""
    lake = Lake(spark, args.lake)
    checks = [
        audit.reconcile_row_counts(lake, lake[RAW].read()).filter("NOT balanced"),
        audit.check_products(lake).filter("repeated_keys > 0 OR broken_rows > 0"),
        audit.check_scores(lake).filter("NOT passed"),
    ]
    if lake[HEX_TRAFFIC].folder.has_data():
        checks.append(
            audit.check_hex_products(lake, _read_port_sites(lake)).filter("NOT passed")
        )
    findings = [
        row_json
        for failed_df in checks
        for (row_json,) in failed_df.selectExpr("to_json(struct(*))").collect()
    ]
    for finding in findings:
        log.error("%s", finding)
    return 1 if findings else 0


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export one dataset of the dashboard."""
    dashboard = (HexDashboard if args.hexagons else Dashboard)(
        Lake(spark, args.lake), args.day
    )
    _show_or_export(DASHBOARD_VIEWS[args.view](dashboard), args.output)


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table's columns, comments and properties from the catalog."""
    catalog = Catalog(Lake(spark, args.lake), args.database)
    catalog.register(TABLES[args.table])
    catalog.describe(TABLES[args.table]).show(PREVIEW_ROWS, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a recorded feed."""
    _show_or_export(args.query(spark, args.recording), args.output)


def _read_port_sites(lake: Lake) -> DataFrame:
    return get_port_sites(lake[PORTS].read())


def _show_or_export(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"vesselflow.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vesselflow", description="Vessel traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if requires_lake:
            subparser.add_argument("lake", help="root folder of the lake")
        return subparser

    setup_parser = add_command("setup", _setup)
    setup_parser.add_argument(
        "--ports", required=True, help="the world port catalogue as a CSV file"
    )

    daily_parser = add_command("daily", _daily)
    daily_parser.add_argument(
        "day", help=f"ISO date, or {daily.AUTO} to replay one archive day per day"
    )
    daily_parser.add_argument(
        "--anchor", type=date.fromisoformat, help="date on which the replay began"
    )
    daily_parser.add_argument(
        "--started-on", type=date.fromisoformat, help="date of this run's first attempt"
    )
    daily_parser.add_argument(
        "--archives",
        help="folder or glob of zip files to land; %%Y, %%m, %%d give the day",
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("day", type=date.fromisoformat)

    add_command("live", _live).add_argument("view", choices=LIVE_VIEWS)
    add_command("audit", _audit)
    add_command("readmit", _readmit)
    add_command("migrate", _migrate).add_argument(
        "version", choices=TRAJECTORY_VERSIONS
    )
    compact_parser = add_command("compact", _compact)

    lookup_parser = add_command("lookup", _lookup)
    lookup_parser.add_argument("day", type=date.fromisoformat)
    lookup_parser.add_argument("cell", help="H3 id at resolution 8")

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument("view", choices=DASHBOARD_VIEWS)
    dashboard_parser.add_argument(
        "--hexagons", action="store_true", help="read the H3 products"
    )

    describe_parser = add_command("describe", _describe)
    describe_parser.add_argument("table", choices=TABLES)

    query_parser = add_command("query", _query, requires_lake=False)
    query_parser.add_argument(
        "query",
        type=_resolve_query,
        help="module and function, as in profile.null_audit",
    )
    query_parser.add_argument("recording", help="folder of the recorded tables")

    for subparser in (setup_parser, daily_parser, describe_parser):
        subparser.add_argument(
            "--database", help="catalog database in which the tables are declared"
        )
    for subparser in (daily_parser, backfill_parser):
        subparser.add_argument(
            "--hexagons", action="store_true", help="also publish the H3 products"
        )
    for subparser in (dashboard_parser, compact_parser):
        subparser.add_argument(
            "--day", type=date.fromisoformat, help="one day instead of all"
        )
    for subparser in (dashboard_parser, lookup_parser, query_parser):
        subparser.add_argument(
            "--output", help="new folder for all rows as Parquet, instead of a preview"
        )
    return parser
