"""Command-line interface for running warehouse jobs and displaying or saving query results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cutbook.jobs import archiving, maintenance, publishing
from cutbook.jobs.checking import check_warehouse
from cutbook.jobs.daily import run_daily
from cutbook.jobs.history import CutTruncated
from cutbook.jobs.loading import load_pending, night_after, wall_clock
from cutbook.operators.checks import ChecksFailed
from cutbook.plans.migration import TEXT_RULES
from cutbook.queries.catalog import named_queries
from cutbook.session import build_session
from cutbook.sources import tables
from cutbook.sources.landing import Landing
from cutbook.sources.warehouse import Warehouse
from cutbook.streaming.cuts import ChangeFeed, NetFlowDashboard
from cutbook.streaming.landing import watch_landing
from cutbook.streaming.loads import CutFollower, ledger_count_policy, whole_loads
from cutbook.streaming.rows import FaultMonitor, StagedTable
from cutbook.streaming.runner import raw_stream

STREAMED_TABLES = {
    "staged": StagedTable,
    "faults": FaultMonitor,
    "changes": ChangeFeed,
    "net-flow": NetFlowDashboard,
}
# Writer options that preserve nulls, quotes and surrounding whitespace for downstream tools.
OUTPUT_FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

log = logging.getLogger(__name__)


class UsageError(Exception):
    """Raised when well-formed arguments refer to a resource that does not exist."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a data quality check fails or a snapshot is rejected."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cutbook").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (UsageError, maintenance.NotApplicable) as exc:
        parser.error(str(exc))
    except (AnalysisException, FileNotFoundError) as exc:
        # The first line of the message identifies the missing table or column.
        parser.error(str(exc).strip().splitlines()[0])
    except ChecksFailed as exc:
        exc.report.show(truncate=False)
        log.error("%s", exc)
        return 1
    except CutTruncated as exc:
        log.error("%s; discard it, or run again without --max-missing", exc)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Load and merge pending snapshots, publish the marts and run data quality checks."""
    spark = build_session()
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    report = run_daily(
        landing, warehouse, args.clock, max_missing_percent=args.max_missing
    )
    report.show(truncate=False)


def _load(args: argparse.Namespace) -> None:
    """Load pending snapshots without merging, so they can be inspected before the next run."""
    spark = build_session()
    load_pending(
        Landing(spark, args.landing), Warehouse(spark, args.warehouse), args.clock
    )


def _watch(args: argparse.Namespace) -> None:
    """Load and merge snapshots as they arrive."""
    spark = build_session()
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    watch_landing(
        landing, warehouse, args.clock, args.every, max_missing_percent=args.max_missing
    ).awaitTermination()


def _discard(args: argparse.Namespace) -> None:
    """Discard an unmerged load so that the next run reloads its file."""
    maintenance.discard_load(_open_existing_warehouse(args), args.filename)


def _publish(args: argparse.Namespace) -> None:
    """Publish the marts and run data quality checks. Can run concurrently with `watch`."""
    warehouse = _open_existing_warehouse(args)
    publishing.publish_marts(warehouse)
    check_warehouse(warehouse).show(truncate=False)


def _follow(args: argparse.Namespace) -> None:
    """Stream raw rows from the source to incrementally update a table in the target directory."""
    spark = build_session()
    sink_cls = STREAMED_TABLES[args.table]
    if not issubclass(sink_cls, CutFollower):
        sink = sink_cls(spark, args.target)
    elif args.ledger:
        sink = sink_cls(
            spark,
            args.target,
            ledger_count_policy(lambda: tables.ledger(spark, args.ledger)),
        )
    elif args.whole_loads:
        sink = sink_cls(spark, args.target, whole_loads)
    else:
        raise UsageError(
            f"{args.table} needs --ledger or --whole-loads to tell a complete load"
        )
    sink.follow(raw_stream(spark, args.source), args.every).awaitTermination()


def _adopt(args: argparse.Namespace) -> None:
    """Initialize a warehouse from a legacy system's tables, which must remain in place."""
    maintenance.adopt(Warehouse(build_session(), args.warehouse), args.export)


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the history from the raw layer and the archive. Any older history is dropped."""
    maintenance.rebuild(_open_existing_warehouse(args))


def _rollback(args: argparse.Namespace) -> None:
    """Roll back all merges after a timestamp; the next run reapplies them."""
    maintenance.roll_back(_open_existing_warehouse(args), args.instant, args.forget)


def _repair(args: argparse.Namespace) -> None:
    """Repair the issues reported by the history_violations query."""
    maintenance.repair(_open_existing_warehouse(args))


def _migrate(args: argparse.Namespace) -> None:
    """Rekey the history after the staging rule for a key column has changed."""
    maintenance.migrate(
        _open_existing_warehouse(args), {args.column: TEXT_RULES[args.rule]}
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files produced by daily merges."""
    maintenance.compact(_open_existing_warehouse(args))


def _trail(args: argparse.Namespace) -> None:
    """Update the audit trail, which records a tombstone for every deletion."""
    maintenance.update_trail(_open_existing_warehouse(args))


def _archive(args: argparse.Namespace) -> None:
    """Move old load-month partitions from the raw layer to the archive."""
    for month in archiving.archive_old_months(
        _open_existing_warehouse(args), args.keep_months
    ):
        log.info("archived %s", month)


def _unused(args: argparse.Namespace) -> None:
    """List directories orphaned by superseded or failed writes. Nothing is deleted."""
    for folder in maintenance.unused_folders(_open_existing_warehouse(args)):
        print(folder.path)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the layers and marts of a warehouse."""
    warehouse = _open_existing_warehouse(args)
    publishing.register_layers(warehouse)
    _output_result(warehouse.spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a warehouse or an export."""
    query = named_queries()[args.name]
    parameters = dict(_parse_query_parameter(query, setting) for setting in args.set)
    _output_result(query(build_session(), args.folder, **parameters), args)


def _list(args: argparse.Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query in named_queries().items():
        options = "".join(f" [{option}]" for option in _get_query_parameters(query))
        print(f"{name}{options}\n    {inspect.getdoc(query).splitlines()[0]}")


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), args.warehouse)
    if not warehouse.exists():
        raise UsageError(f"there is no warehouse in {args.warehouse}")
    return warehouse


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.options(**OUTPUT_FORMATS[args.format]).save(
            args.output, args.format
        )
    else:
        result.show(args.show, truncate=False)


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _items(text: str) -> list[str]:
    """Parse a comma-separated list, which may be empty."""
    return text.split(",") if text else []


def _get_query_parameters(query: Callable) -> dict[str, type]:
    """Return a query's parameter names and types, skipping the session and directory."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {parameter.name: parameter.annotation for parameter in parameters}


def _parse_query_parameter(query: Callable, setting: str) -> tuple[str, object]:
    """Parse NAME=VALUE, converting the value to the parameter's annotated type."""
    name, _, text = setting.partition("=")
    param_type = _get_query_parameters(query).get(name)
    if param_type is None:
        raise UsageError(f"{query.__name__} has no parameter {name!r}")
    converters = {
        datetime: _instant,
        date: date.fromisoformat,
        Sequence[str]: _items,
        str | None: str,
    }
    try:
        return name, converters.get(param_type, param_type)(text)
    except ValueError as exc:
        raise UsageError(f"{name}: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cutbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    run_parser = add_command("run", _run, "landing", "warehouse")
    load_parser = add_command("load", _load, "landing", "warehouse")
    watch_parser = add_command("watch", _watch, "landing", "warehouse")
    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("table", choices=STREAMED_TABLES)
    follow_parser.add_argument("source")
    follow_parser.add_argument("target")
    completeness_group = follow_parser.add_mutually_exclusive_group()
    completeness_group.add_argument(
        "--ledger", help="a warehouse or export that has each load's row count"
    )
    completeness_group.add_argument(
        "--whole-loads", action="store_true", help="no load arrives in pieces"
    )
    for command_parser in (watch_parser, follow_parser):
        command_parser.add_argument(
            "--every", help='keep running and look this often, e.g. "5 minutes"'
        )
    for command_parser in (run_parser, load_parser, watch_parser):
        command_parser.add_argument(
            "--backfill",
            dest="clock",
            action="store_const",
            const=night_after,
            default=wall_clock,
            help="date each load by the YYYYMMDD in its file name instead of by the present",
        )
    for command_parser in (run_parser, watch_parser):
        command_parser.add_argument(
            "--max-missing",
            type=float,
            metavar="PERCENT",
            help="stop before merging a cut that lacks more than this share of the transactions",
        )

    add_command("discard", _discard, "warehouse", "filename")
    add_command("adopt", _adopt, "export", "warehouse")
    add_command("publish", _publish, "warehouse")
    add_command("rebuild", _rebuild, "warehouse")
    rollback_parser = add_command("rollback", _rollback, "warehouse")
    rollback_parser.add_argument("instant", type=_instant)
    rollback_parser.add_argument(
        "--forget",
        action="store_true",
        help="also strike later loads from the ledger, so that their files are loaded afresh",
    )
    add_command("repair", _repair, "warehouse")
    migrate_parser = add_command("migrate", _migrate, "warehouse")
    migrate_parser.add_argument("column", choices=["id_cliente", "product", "fund"])
    migrate_parser.add_argument("rule", choices=TEXT_RULES)
    add_command("compact", _compact, "warehouse")
    add_command("trail", _trail, "warehouse")
    add_command("archive", _archive, "warehouse").add_argument(
        "--keep-months", type=int, default=1
    )
    add_command("unused", _unused, "warehouse")
    add_command("list", _list)

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE"
    )
    for command_parser in (
        query_parser,
        add_command("sql", _sql, "warehouse", "statement"),
    ):
        command_parser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        command_parser.add_argument(
            "--format", choices=OUTPUT_FORMATS, default="parquet"
        )
        command_parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser
