"""Keep a warehouse of food-truck orders and weather up to date, and run reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from curbside.entry_points import ENTRY_POINTS
from curbside.jobs.corrections import refresh_weather
from curbside.jobs.metrics import METRICS, TotalsStrategy, rebuild_metrics
from curbside.jobs.orders import ORDERS
from curbside.jobs.quarantine import summarize_dropped_lines, rebuild_quarantine
from curbside.jobs.raw_tables import stage_export
from curbside.jobs.reconciliation import reconcile
from curbside.jobs.refresh import Deployment
from curbside.session import build_session
from curbside.sources.export import Export, DimensionTables
from curbside.sources.stage import Stage
from curbside.streaming.live_tables import LIVE_TABLES
from curbside.streaming.runner import run_available_now
from curbside.streaming.view_changes import summarize_pending_changes
from curbside.warehouse import ANALYTICS, LAYERS, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    options.action(options)


def _cmd_stage(options: Namespace) -> None:
    """Write an export to the staging area."""
    stage_export(Export(_session(), options.data), Stage(options.stage))


def _cmd_load(options: Namespace) -> None:
    """Load new staged files into the raw tables and leave their changes pending."""
    rows_added = _build_deployment(options).load(
        Stage(options.stage), options.years, options.name
    )
    for table, row_count in rows_added.items():
        print(f"{table}: {row_count} rows added")


def _cmd_refresh(options: Namespace) -> None:
    """Load new staged files and propagate the changes to the orders and metrics tables."""
    deployment = replace(
        _build_deployment(options), max_broken_share=options.max_broken_share
    )
    for result in deployment.refresh(Stage(options.stage), options.years, options.name):
        print(result)


def _cmd_withdraw(options: Namespace) -> None:
    """Roll back a named load from the raw order tables and the orders and metrics tables."""
    for result in _build_deployment(options).withdraw(options.name):
        print(result)


def _cmd_reconcile(options: Namespace) -> None:
    """Reconcile the raw order tables against the staged files by month."""
    deployment = _build_deployment(options)
    deployment.publish()
    monthly_df = reconcile(deployment.warehouse, Stage(options.stage))
    _write_or_show(monthly_df.orderBy("table_name", "month_start"), options)


def _cmd_refresh_weather(options: Namespace) -> None:
    """Update the metrics table with the provider's latest weather data."""
    deployment = _build_deployment(options)
    pipeline = deployment.chain()
    changed_count = (
        refresh_weather(pipeline.metrics, pipeline.weather).filter("refreshed").count()
    )
    deployment.publish()
    print(f"the weather of {changed_count} city days changed")


def _cmd_rebuild_metrics(options: Namespace) -> None:
    """Rebuild the entire metrics table from the orders table."""
    deployment = _build_deployment(options)
    pipeline = deployment.chain()
    # Consume pending changes first: the rebuild includes them, so later runs must not reapply them.
    pipeline.update_metrics()
    version = rebuild_metrics(
        pipeline.metrics, pipeline.orders.read(), pipeline.weather
    )
    deployment.publish()
    print(f"{version.note['rows']} city days written")


def _cmd_quarantine(options: Namespace) -> None:
    """Quarantine order lines dropped by the flattened view and summarize losses by reason."""
    deployment = _build_deployment(options)
    lines_df = deployment.table("order_detail")
    headers_df = deployment.table("order_header")
    dropped_df = rebuild_quarantine(
        deployment.warehouse,
        lines_df,
        headers_df,
        DimensionTables.read(deployment.table),
    )
    _write_or_show(summarize_dropped_lines(dropped_df), options)


def _cmd_compact(options: Namespace) -> None:
    """Compact the orders and metrics tables without waiting for a refresh to trigger it."""
    deployment = _build_deployment(options)
    pipeline = deployment.chain()
    for name, table in [(ORDERS, pipeline.orders), (METRICS, pipeline.metrics)]:
        print(f"{name}: {table.compact().note['rows']} rows rewritten")
    deployment.publish()


def _cmd_follow(options: Namespace) -> None:
    """Update a live table once and show it, or update it continuously with --every."""
    live_table = LIVE_TABLES[options.name](_build_deployment(options))
    if options.every:
        live_table.writer.trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        run_available_now(live_table.writer)
        _write_or_show(live_table.read(), options)


def _cmd_pending(options: Namespace) -> None:
    """Show loaded changes not yet applied to the orders table, without consuming them."""
    _write_or_show(
        summarize_pending_changes(_build_deployment(options).chain().changes), options
    )


def _cmd_sql(options: Namespace) -> None:
    """Run a SQL statement on the warehouse."""
    deployment = _build_deployment(options)
    deployment.publish()
    with deployment.warehouse.using(options.namespace):
        _write_or_show(deployment.warehouse.spark.sql(options.statement), options)


def _cmd_run(options: Namespace) -> None:
    """Run one report or job on an export."""
    _write_or_show(ENTRY_POINTS[options.name](_session(), options.data), options)


def _cmd_list(options: Namespace) -> None:
    """List the reports and jobs available to 'run'."""
    for name, function in sorted(ENTRY_POINTS.items()):
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_deployment(options: Namespace) -> Deployment:
    spark = _session()
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    return Deployment(warehouse, Export(spark, options.weather), options.totals)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    deployment_args = ArgumentParser(add_help=False)
    deployment_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    deployment_args.add_argument(
        "--weather", required=True, help="folder with the weather provider's tables"
    )
    deployment_args.add_argument(
        "--prefix", default="", help="put before the name of each namespace"
    )
    deployment_args.add_argument(
        "--totals",
        type=TotalsStrategy,
        choices=list(TotalsStrategy),
        default=TotalsStrategy.RECOMPUTE,
        help="where a changed city day's sales come from; default %(default)s",
    )
    export_args = ArgumentParser(add_help=False)
    export_args.add_argument(
        "--data", required=True, help="export folder with <table>.parquet"
    )
    stage_args = ArgumentParser(add_help=False)
    stage_args.add_argument("--stage", required=True, help="folder of the staged files")
    load_args = ArgumentParser(add_help=False, parents=[deployment_args, stage_args])
    load_args.add_argument(
        "--years", type=int, nargs="+", help="years of orders to load; default all"
    )
    load_args.add_argument("--name", help="a name by which the load can be withdrawn")
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = ArgumentParser(prog="curbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("stage", _cmd_stage, export_args, stage_args)
    add_command("load", _cmd_load, load_args)
    add_command("refresh", _cmd_refresh, load_args).add_argument(
        "--max-broken-share",
        type=float,
        help="stop if more raw rows have a null or unlisted id",
    )
    add_command("withdraw", _cmd_withdraw, deployment_args).add_argument("name")
    add_command("reconcile", _cmd_reconcile, deployment_args, stage_args, output_args)
    add_command("refresh-weather", _cmd_refresh_weather, deployment_args)
    add_command("rebuild-metrics", _cmd_rebuild_metrics, deployment_args)
    add_command("quarantine", _cmd_quarantine, deployment_args, output_args)
    add_command("compact", _cmd_compact, deployment_args)
    follow_parser = add_command("follow", _cmd_follow, deployment_args, output_args)
    follow_parser.add_argument("name", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--every", help="look for new files at this interval, such as '1 minute'"
    )
    add_command("pending", _cmd_pending, deployment_args, output_args)
    sql_parser = add_command("sql", _cmd_sql, deployment_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--namespace", choices=LAYERS, default=ANALYTICS, help="for unqualified names"
    )
    run_parser = add_command("run", _cmd_run, export_args, output_args)
    run_parser.add_argument("name", choices=sorted(ENTRY_POINTS), metavar="name")
    add_command("list", _cmd_list)
    return parser
