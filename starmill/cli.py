"""Command-line interface: ``python -m starmill <command> ...``. Exits with status 1 on any error or failed check."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame

from starmill import commands
from starmill.catalog import named_queries
from starmill.plans import compaction, feed, gold, silver, workflow
from starmill.quality.rules import QualityError, require_passed
from starmill.session import build_session
from starmill.sources import archive, batches, bronze
from starmill.sources.parquet import write_table
from starmill.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_SHOW_ROWS = 200

_LINE_ENDING_HELP = (
    "what ends a line, if not a line feed with or without a carriage return before it"
)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Argument names match job parameters, and omitted arguments use the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="starmill", description="Product-review analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output", help="store the result as Parquet here instead of showing it"
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help=f"rows of a result to show; {DEFAULT_SHOW_ROWS} for a report",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable,
        *paths: str,
        names: Iterable[str] = (),
        show_rows: int = DEFAULT_SHOW_ROWS,
    ) -> Callable:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(command=job, shown=show_rows)
        if names:
            subparser.add_argument(
                "name", choices=sorted(names), metavar="name", help="one of %(choices)s"
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser.add_argument

    _add_bronze_commands(partial(add_command, show_rows=0))
    _add_layer_commands(partial(add_command, show_rows=0))
    _add_check_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_bronze_commands(add_command: Callable) -> None:
    for name, job in (("land", bronze.land_raw), ("land-fields", bronze.land_fields)):
        add_argument = add_command(name, job, "source", "store")
        add_argument("--load-id", type=int, required=job is bronze.land_fields)
        add_argument("--line-ending", help=_LINE_ENDING_HELP)
    add_command("archive", archive.archive_delivery, "source", "store")(
        "--load-id", type=int, required=True
    )
    add_command(
        "verify-archive", archive.verify_archive, "store", show_rows=DEFAULT_SHOW_ROWS
    )
    add_command("restore", archive.restore_delivery, "store", "folder")(
        "--load-id", type=int, required=True
    )
    add_argument = add_command(
        "split-feed", feed.split_feed, "feed_path", "bronze_path"
    )
    add_argument("--batch-rows", type=int)
    add_argument("--first-batch", type=int)
    add_argument("--line-ending", help=_LINE_ENDING_HELP)
    map_options = {
        "dest": "maps",
        "action": "append",
        "metavar": "KEY",
        "help": "an object whose keys are data",
    }
    add_argument("--map", **map_options)
    add_command(
        "profile-feed",
        feed.profile_feed,
        "feed_path",
        "report_path",
        show_rows=DEFAULT_SHOW_ROWS,
    )("--map", **map_options)
    add_command("quarantine-feed", feed.quarantine_feed, "feed_path", "quarantine_path")
    add_argument = add_command(
        "cut-batches", commands.cut_batches, "table_path", "bronze_path"
    )
    add_argument("order_by", nargs="+")
    add_argument("--batch-rows", type=int)
    add_argument = add_command(
        "show-batches", batches.scan_batch_range, "path", show_rows=DEFAULT_SHOW_ROWS
    )
    add_argument("first", type=int)
    add_argument("last", type=int)


def _add_layer_commands(add_command: Callable) -> None:
    add_argument = add_command(
        "append-batches", feed.append_batches, "bronze_path", "silver_path"
    )
    add_argument("first", type=int, nargs="?", default=batches.FIRST_BATCH)
    add_argument("last", type=int, nargs="?", default=batches.LAST_BATCH)
    add_argument = add_command(
        "silver", silver.build_silver, "bronze_path", "silver_path"
    )
    add_argument(
        "--by-header",
        dest="schema",
        action="store_const",
        const=None,
        help="take the columns from the header",
    )
    add_argument("--quote", help="the quote character; empty if there is none")
    add_argument("--escape", help="the character that escapes a quote")
    add_argument("--line-ending", help=_LINE_ENDING_HELP)
    add_argument = add_command("silver-from-batches", silver.batches_to_silver)
    add_argument("batch_paths", nargs="+")
    add_argument("silver_path")
    add_command(
        "silver-from-both",
        silver.build_silver_from_both_routes,
        "bronze_path",
        "feed_path",
        "silver_path",
    )
    add_command("gold", gold.build_gold, "silver_path", "gold_root")
    add_command(
        "gold-from-batches", gold.build_gold_from_batches, "silver_path", "gold_root"
    )
    add_command(
        "release",
        commands.release_gold,
        "silver_path",
        "serving_root",
        show_rows=DEFAULT_SHOW_ROWS,
    )
    add_command(
        "rebuild", workflow.rebuild, "bronze_path", "root", show_rows=DEFAULT_SHOW_ROWS
    )
    add_command(
        "run", workflow.run_to_ranking, "source", "root", show_rows=DEFAULT_SHOW_ROWS
    )("--load-id", type=int)
    add_command("upsert", commands.upsert, "loads_path", "silver_path")
    add_command(
        "propagate", commands.propagate, "loads_path", "silver_path", "gold_root"
    )
    add_command("history", commands.record_history, "loads_path", "history_path")(
        "--start-from", metavar="SILVER"
    )
    add_command("as-of", commands.as_of, "history_path", show_rows=DEFAULT_SHOW_ROWS)(
        "instant", type=dt.datetime.fromisoformat
    )
    add_command(
        "refresh-products", commands.refresh_products, "loads_path", "gold_root"
    )
    add_command(
        "refresh-months",
        commands.refresh_months,
        "loads_path",
        "silver_path",
        "gold_root",
    )
    add_argument = add_command(
        "stream",
        commands.stream,
        "source",
        "target",
        "checkpoint",
        names=commands.STREAMS,
    )
    add_argument("--interval")
    add_argument("--max-files", type=int)
    add_argument = add_command("compact", compaction.compact_table, "source", "target")
    add_argument("--cluster-by")
    add_argument("--file-bytes", type=int)
    add_command("export", commands.export, "silver_path", "folder")
    add_command(
        "publish",
        commands.publish_titles,
        "silver_path",
        "url",
        "table",
        show_rows=DEFAULT_SHOW_ROWS,
    )


def _add_check_commands(add_command: Callable) -> None:
    add_command("describe", commands.describe, "path")
    add_command("check-loads", commands.check_loads, "loads_path")
    add_command("check-drift", commands.check_drift, "loads_path", "silver_path")
    add_command("check-silver", commands.check_silver, "silver_path")
    add_command("check-gold", commands.check_gold, "gold_root")
    add_command(
        "quarantine",
        commands.quarantine,
        "silver_path",
        "valid_path",
        "quarantine_path",
    )
    add_command(
        "trace",
        commands.trace,
        "bronze_path",
        "silver_path",
        "gold_root",
        "report_path",
    )
    add_command("volumes", commands.count_layers, "silver_path", "gold_root")
    add_command("reconcile", commands.reconcile, "silver_path", "gold_root")


def _add_query_commands(add_command: Callable) -> None:
    add_argument = add_command("dashboard", commands.opening_page, "gold_root")
    add_argument("--min-reviews", type=int)
    add_argument("--top-rejected", type=int)
    add_argument("--asin")
    add_command("trend", commands.trend, "gold_root", "asin")
    add_command("preview", commands.preview, "gold_root", "mart")("--page", type=int)
    for add_argument in (
        add_command("report", commands.report, "gold_root", names=commands.REPORTS),
        add_command(
            "analyze", commands.analyze, "silver_path", names=commands.ANALYSES
        ),
    ):
        add_argument(
            "--set",
            dest="parameters",
            action="append",
            type=_parse_parameter,
            metavar="PARAMETER=VALUE",
        )
    add_command("sql", commands.sql, "gold_root", "statement")("values", nargs="*")
    add_command("query", commands.query, "data_dir", names=named_queries())


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, trying the value as JSON, then as an ISO date, and falling back to a string."""
    name, raw_value = assignment.split("=", 1)
    for convert in (json.loads, dt.date.fromisoformat):
        with suppress(ValueError):
            return name, convert(raw_value)
    return name, raw_value


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its intermediate tables and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("command")
    default_show_rows = arguments.pop("shown")
    master, conf, output_path, show_rows = map(
        arguments.pop, ("master", "conf", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        spark = build_session(
            master=master, settings=dict(setting.split("=", 1) for setting in conf)
        )
        with scratch_scope(spark):
            result = job(spark, **arguments)
            if isinstance(result, DataFrame):
                _output_result(
                    result,
                    output_path,
                    default_show_rows if show_rows is None else show_rows,
                )
    except QualityError as error:
        log.error("%d checks failed", len(error.failures))
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def _output_result(result: DataFrame, output_path: str | None, show_rows: int) -> None:
    is_check = "passed" in result.columns
    if output_path:
        result = write_table(result, output_path)
    elif show_rows:
        # Check results are small and read twice, so materialize them to avoid a second scan.
        result = materialize(result, "report") if is_check else result
        result.show(show_rows, truncate=60)
    if is_check:
        require_passed(result)
