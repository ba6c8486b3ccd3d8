"""Command-line interface: ``python -m tillbook <command> ...``.

The exit status is 0 on success, and 1 if a change was rejected or an integrity test failed.
"""

import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.draws import DEFAULT_SEED
from tillbook.intake import checks
from tillbook.models import demand, ratings, segments
from tillbook.operators.constraints import ConstraintViolation
from tillbook.plans import (
    accounts,
    catch_up,
    end_to_end,
    extract,
    feeds,
    load,
    migrate,
    point_changes,
    publish,
    purge,
    repair,
    restore,
    sales,
    seed,
    storage,
)
from tillbook.plans import intake as intake_jobs
from tillbook.plans import orders as order_jobs
from tillbook.plans import stock as stock_jobs
from tillbook.plans.outcomes import APPLIED
from tillbook.quality import audits, integrity, keys, statistics
from tillbook.reports import (
    catalog,
    customers,
    inventory,
    lookups,
    orders,
    products,
    reachability,
    revenue,
)
from tillbook.session import build_session
from tillbook.sources.dataset import Dataset, list_superseded_folders
from tillbook.sources.scratch import materialize
from tillbook.sources.spanish import create_spanish_views
from tillbook.streaming import feeds as feed_streams
from tillbook.streaming import intake as intake_streams
from tillbook.streaming import orders as order_streams
from tillbook.streaming import stock as stock_streams
from tillbook.streaming.runner import TriggerConfig

Query = Callable[..., DataFrame]
Command = Callable[[SparkSession, Namespace], None]

JOBS: dict[str, Query] = {
    "import-dump": migrate.import_dump,
    "export-dump": migrate.export_dump,
    "merge-customers": accounts.merge_duplicate_customers,
    "load": load.load_shop,
    "append-intake": intake_jobs.append_intake_batches,
    "register-customers": intake_jobs.register_offered_customers,
    "book-sales": sales.book_offered_sales,
    "apply-feeds": feeds.apply_shop_feeds,
    "apply-changes": catch_up.apply_changes_once,
    "try-triggers": point_changes.apply_point_changes,
    "recompute-totals": order_jobs.recompute_order_totals,
    "merge-updates": order_jobs.merge_order_updates,
    "audit-updates": order_jobs.audit_status_changes,
    "reconcile-stock": stock_jobs.reconcile_stock,
    "apply-movements": stock_jobs.apply_stock_movements,
    "book-deliveries": stock_jobs.book_inbound_deliveries,
    "book-missed-sales": stock_jobs.book_missed_sales,
    "repair-ledger": repair.repair_stock_ledger,
    "purge-products": purge.purge_inactive_products,
    "purge-customers": purge.purge_customers_without_orders,
    "purge-orders": purge.purge_cancelled_orders,
    "purge-categories": purge.purge_empty_categories,
    "retire-products": purge.retire_sold_out_products,
    "rebuild": seed.rebuild_derived_tables,
    "restore": restore.restore_shop_as_of,
    "extract": extract.extract_test_shop,
    "publish-reports": publish.publish_reports,
    "export-facts": publish.export_sales_facts,
    "cluster": publish.write_clustered_tables,
    "bucket": storage.write_bucketed_tables,
    "partition": storage.write_partitioned_tables,
    "compact": storage.compact_tables,
    "end-to-end": end_to_end.run_end_to_end,
}

STREAMS: dict[str, Query] = {
    "shop-feeds": feed_streams.stream_shop_feeds,
    "stock-levels": stock_streams.stream_stock_levels,
    "daily-stock-flow": stock_streams.stream_daily_stock_flow,
    "status-audit": order_streams.stream_status_audit,
    "order-totals": order_streams.stream_order_totals,
    "monthly-revenue": order_streams.stream_monthly_revenue,
    "payment-matching": order_streams.stream_payment_matching,
    "intake-quarantine": intake_streams.stream_intake_quarantine,
}

LOOKUPS: dict[str, Query] = {
    "customer-orders": lookups.orders_for_customer,
    "product-lines": lookups.lines_for_product,
    "order-lines": lookups.lines_for_order,
    "category-products": lookups.products_in_category,
}

_REPORTING_MODULES = (
    *(catalog, customers, inventory, orders, products, reachability, revenue),
    *(audits, keys, statistics, checks),
    *(demand, ratings, segments),
)
REPORTS: dict[str, Query] = {
    name.removeprefix("run_").replace("_", "-"): function
    for module in _REPORTING_MODULES
    for name, function in vars(module).items()
    if name.startswith("run_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(spark or build_session(), args)
    except (ConstraintViolation, load.SchemaMismatchError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_job(job: Query, spark: SparkSession, args: Namespace) -> None:
    kwargs = {
        name: getattr(args, name) for name in signature(job).parameters if name in args
    }
    job(spark, args.data, args.output, **kwargs).show(truncate=False)


def _run_statement(
    statement: Callable[..., str], spark: SparkSession, args: Namespace
) -> None:
    kwargs = {
        name: getattr(args, name)
        for name in signature(statement).parameters
        if name in args
    }
    if (outcome := statement(spark, args.data, **kwargs)) != APPLIED:
        raise ConstraintViolation(f"refused: {outcome}")


def _run_seed(spark: SparkSession, args: Namespace) -> None:
    size = _settings_from_args(seed.ShopSize, args)
    seed.seed_shop(spark, args.output, size, args.seed, args.now).show()


def _run_test(spark: SparkSession, args: Namespace) -> None:
    expectations = _settings_from_args(integrity.Expectations, args)
    results = materialize(integrity.run_integrity_tests(spark, args.data, expectations))
    results.show(truncate=False)
    if not integrity.all_passed(results):
        raise ConstraintViolation("FAILED")
    print("PASSED")


def _run_report(spark: SparkSession, args: Namespace) -> None:
    _show_or_save(REPORTS[args.name](spark, args.data), args)


def _run_lookup(spark: SparkSession, args: Namespace) -> None:
    _show_or_save(LOOKUPS[args.name](spark, args.data, args.id), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    shop = Dataset.open(spark, args.data)
    shop.create_views()
    if args.spanish:
        create_spanish_views(shop)
    _show_or_save(spark.sql(args.query), args)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    trigger = TriggerConfig(
        args.max_files_per_batch, args.poll_interval, args.chunk_bits
    )
    STREAMS[args.name](spark, args.data, args.output, trigger).show()


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    for folder in list_superseded_folders(spark, args.data, args.keep_versions):
        print(folder)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook", description="Data jobs for an online shop, on Spark."
    )
    parser.set_defaults(strict=True)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, summary: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    def add_statement(name: str, statement: Callable[..., str]) -> ArgumentParser:
        return add_command(
            name, partial(_run_statement, statement), _docstring_summary(statement)
        )

    seed_cmd = add_command(
        "seed", _run_seed, "Replace a folder's shop with a generated one."
    )
    _add_options(seed_cmd, seed.ShopSize)
    test_cmd = add_command("test", _run_test, "Run the integrity tests.")
    _add_options(test_cmd, integrity.Expectations)
    report_cmd = add_command(
        "report", _run_report, "Compute a report, an audit or a model's output."
    )
    _add_name_argument(report_cmd, REPORTS)
    lookup_cmd = add_command(
        "lookup", _run_lookup, "Find the rows that belong to one id."
    )
    _add_name_argument(lookup_cmd, LOOKUPS)
    lookup_cmd.add_argument("id", type=int)
    sql_cmd = add_command("sql", _run_sql, "Run a SQL query over the shop's tables.")
    sql_cmd.add_argument("query")
    sql_cmd.add_argument(
        "--spanish", action="store_true", help="offer the Spanish names as well"
    )
    stream_cmd = add_command("stream", _run_stream, "Run a streaming job.")
    _add_name_argument(stream_cmd, STREAMS)
    stream_cmd.add_argument("--max-files-per-batch", type=int)
    stream_cmd.add_argument(
        "--poll-interval", help='keep running at this interval, such as "1 minute"'
    )
    stream_cmd.add_argument(
        "--chunk-bits",
        type=int,
        default=TriggerConfig.chunk_bits,
        help="of seq, per task",
    )
    move_cmd = add_statement("move-stock", point_changes.book_movement)
    for name, arg_type in (
        ("product_id", int),
        ("kind", str),
        ("quantity", int),
        ("--reason", str),
    ):
        move_cmd.add_argument(name, type=arg_type)
    update_cmd = add_statement("update-order", point_changes.update_order)
    for name, arg_type in (("order_id", int), ("--status", str), ("--total", Decimal)):
        update_cmd.add_argument(name, type=arg_type)
    superseded_cmd = add_command(
        "superseded", _list_superseded, "List the folders that only older versions use."
    )
    superseded_cmd.add_argument("--keep-versions", type=int, default=1)
    job_cmds = {
        name: add_command(name, partial(_run_job, job), _docstring_summary(job))
        for name, job in JOBS.items()
    }

    for subparser in (
        test_cmd,
        report_cmd,
        lookup_cmd,
        sql_cmd,
        stream_cmd,
        move_cmd,
        update_cmd,
        superseded_cmd,
        *job_cmds.values(),
    ):
        subparser.add_argument("data", help="the folder of the shop to read")
    for subparser in (seed_cmd, stream_cmd, *job_cmds.values()):
        subparser.add_argument("output", help="the folder to publish in")
    for subparser in (report_cmd, lookup_cmd, sql_cmd):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--save", help="a new folder to write all rows to, as Parquet"
        )
    for subparser in (seed_cmd, job_cmds["rebuild"], job_cmds["extract"]):
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for subparser in (
        seed_cmd,
        job_cmds["rebuild"],
        job_cmds["merge-updates"],
        job_cmds["audit-updates"],
    ):
        subparser.add_argument(
            "--now", type=_parse_timestamp, default=datetime.now(UTC), help="ISO 8601"
        )
    job_cmds["restore"].add_argument(
        "--cutoff", type=_parse_timestamp, required=True, help="ISO 8601"
    )
    job_cmds["extract"].add_argument(
        "--share", type=float, default=0.1, help="of the customers"
    )
    job_cmds["end-to-end"].add_argument(
        "--restart",
        dest="resume",
        action="store_false",
        help="redo finished stages too",
    )
    return parser


def _docstring_summary(query: Query) -> str:
    return (query.__doc__ or "").partition("\n")[0].replace("``", "")


def _add_name_argument(parser: ArgumentParser, queries: dict[str, Query]) -> None:
    """Add a positional argument that selects one of ``queries``, and list them in the help text."""
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the names below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:29} {_docstring_summary(query)}" for name, query in queries.items()
    )


def _add_options(parser: ArgumentParser, settings_cls: type) -> None:
    """Add an integer option for each field of a dataclass."""
    for field in fields(settings_cls):
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, type=int, default=field.default, help="default: %(default)s"
        )


def _settings_from_args(settings_cls: type, args: Namespace):
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
