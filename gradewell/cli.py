"""CLI for running jobs, streams, built-in queries and SQL statements, and for inspecting published output."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gradewell.catalog import QUERIES
from gradewell.errors import GradewellError
from gradewell.plans import (
    clean_refresh,
    dashboard_model,
    exports,
    full_run,
    intake,
    monthly_summary,
    risk_model,
    sql_table,
    summary,
    updates,
)
from gradewell.plans.workbook import export_workbook
from gradewell.reports.runner import run_sql
from gradewell.session import build_session
from gradewell.sources.tables import (
    read_with_inferred_schema,
    read_evaluations,
    read_raw,
    read_updates,
    read_valid,
)
from gradewell.storage.releases import (
    Release,
    current_release,
    publish,
    superseded_folders,
)
from gradewell.storage.scratch import freeing_staged
from gradewell.streaming import daily, ingest, monitor, watchlist
from gradewell.streaming.runner import read_file_stream

Handler = Callable[[SparkSession, Namespace], Release | None]


def _read_unverified(spark: SparkSession, location: str) -> DataFrame:
    return read_with_inferred_schema(spark, location, "evaluations")


# Jobs that publish one release from one input, as command name -> (reader, job).
_SIMPLE_JOBS = {
    "quality": (read_raw, intake.report_quality),
    "gate": (read_raw, intake.gate_uploads),
    "clean": (read_raw, intake.publish_clean),
    "invalid-rows": (read_raw, intake.publish_invalid_rows),
    "summary": (read_raw, summary.export_summary),
    "executive": (read_raw, summary.report_to_executives),
    "workbook": (read_evaluations, export_workbook),
    "charts": (read_valid, exports.export_charts),
    "export-csv": (read_evaluations, exports.export_csv),
    "dashboard": (_read_unverified, dashboard_model.refresh_dashboard),
    "star-schema": (read_evaluations, dashboard_model.build_star_schema),
    "train-risk": (read_valid, risk_model.train_risk_model),
}

_UPDATE_JOBS = {"append": updates.append_new, "merge": updates.merge_changes}

_STREAMS = {
    "ingest": ("evaluations_raw", ingest.start_validated_ingest),
    "daily": ("evaluations_raw", daily.start_daily_kpis),
    "monitor": ("evaluations_raw", monitor.start_quality_monitor),
    "watchlist": ("evaluations", watchlist.start_agent_watchlist),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gradewell").setLevel(logging.INFO)
    spark = build_session()
    try:
        with freeing_staged(spark):
            release = args.handler(spark, args)
    except (GradewellError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if release:
        _print_release(release)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradewell", description="Quality analytics for contact centres."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Handler,
        *locations: str,
        help_source: Callable | None = None,
    ) -> argparse.ArgumentParser:
        help_text = _get_docstring_summary(help_source or handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return subparser

    add_command(
        "run", _handle_run, "input", "output", help_source=full_run.run_full_analysis
    )
    ingest_parser = add_command(
        "ingest", _handle_ingest, "input", "output", help_source=intake.ingest_exports
    )
    ingest_parser.add_argument(
        "--seq-offset",
        type=int,
        help="number the rows on from here instead of from the clock",
    )
    for name, (_, job) in _SIMPLE_JOBS.items():
        add_command(name, _handle_simple_job, "input", "output", help_source=job)
    for name, job in _UPDATE_JOBS.items():
        add_command(
            name, _handle_update_job, "input", "updates", "output", help_source=job
        )
    add_command(
        "monthly-summary",
        _handle_monthly_summary,
        "input",
        "updates",
        "output",
        help_source=monthly_summary.refresh_summary,
    )
    add_command("refresh-clean", _handle_refresh_clean, "input", "output")
    add_command(
        "compact", _handle_compact, "output", help_source=updates.compact_tables
    )
    add_command(
        "score-risk",
        _handle_score_risk,
        "input",
        "model",
        "output",
        help_source=risk_model.score_contacts,
    )

    load_parser = add_command(
        "load", _load, "input", "output", help_source=sql_table.load_table
    )
    reports_parser = add_command(
        "reports",
        _handle_reports,
        "input",
        "table-folder",
        "output",
        help_source=sql_table.run_report_pack,
    )
    reports_parser.add_argument(
        "--sql", nargs="+", type=Path, metavar="FILE", help="run these files instead"
    )
    sql_parser = add_command("sql", _handle_sql, "input", "table-folder")
    sql_parser.add_argument("statement")
    for subparser in (load_parser, reports_parser, sql_parser):
        subparser.add_argument(
            "--table", default=sql_table.DEFAULT_TABLE, help="name in the catalog"
        )
    history_parser = add_command(
        "history",
        _handle_history,
        "input",
        "raw",
        "output",
        help_source=sql_table.load_history,
    )
    history_parser.add_argument(
        "--table", default=sql_table.HISTORY_TABLE, help="name in the catalog"
    )

    stream_parser = add_command("stream", _handle_stream, "input", "output")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every so often: '5 minutes'",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="files per batch, to work off a backlog in steps"
    )

    query_parser = add_command("query", _handle_query, "input")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:32}{_get_docstring_summary(function)}"
        for name, function in QUERIES.items()
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    show_parser = add_command("show", _handle_show, "input")
    show_parser.add_argument("name", nargs="?")
    for subparser in (sql_parser, query_parser, show_parser):
        subparser.add_argument(
            "--order-by", nargs="+", default=[], metavar="COLUMN[:desc]"
        )
        subparser.add_argument("--rows", type=int, default=30, help="rows to print")
        subparser.add_argument(
            "--output",
            metavar="LOCATION",
            help="publish the whole result instead of printing it",
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    add_command("superseded", _handle_superseded, "input")
    return parser


def _handle_run(spark: SparkSession, args: Namespace) -> Release:
    return full_run.run_full_analysis(spark, args.input, args.output)


def _handle_ingest(spark: SparkSession, args: Namespace) -> Release:
    return intake.ingest_exports(spark, args.input, args.output, args.seq_offset)


def _handle_simple_job(spark: SparkSession, args: Namespace) -> Release:
    reader, job = _SIMPLE_JOBS[args.command]
    return job(reader(spark, args.input), args.output)


def _handle_update_job(spark: SparkSession, args: Namespace) -> Release:
    pending_updates = read_updates(spark, args.updates)
    updates.initialise_table(read_evaluations(spark, args.input), args.output)
    return _UPDATE_JOBS[args.command](pending_updates, args.output)


def _handle_monthly_summary(spark: SparkSession, args: Namespace) -> Release:
    evaluations = read_evaluations(spark, args.input)
    pending_updates = read_updates(spark, args.updates)
    return monthly_summary.refresh_summary(evaluations, pending_updates, args.output)


def _handle_refresh_clean(spark: SparkSession, args: Namespace) -> Release:
    """Initialise a clean table from raw evaluations, or incrementally refresh an existing one."""
    is_initialised = current_release(spark, args.output).number > 0
    job = (
        clean_refresh.refresh_clean_table
        if is_initialised
        else clean_refresh.start_clean_table
    )
    return job(read_raw(spark, args.input), args.output)


def _handle_compact(spark: SparkSession, args: Namespace) -> Release:
    return updates.compact_tables(spark, args.output)


def _handle_score_risk(spark: SparkSession, args: Namespace) -> Release:
    return risk_model.score_contacts(
        read_evaluations(spark, args.input), args.model, args.output
    )


def _load(spark: SparkSession, args: Namespace) -> Release:
    return sql_table.load_table(spark, args.input, args.output, args.table)


def _handle_history(spark: SparkSession, args: Namespace) -> Release:
    return sql_table.load_history(spark, args.input, args.raw, args.output, args.table)


def _handle_reports(spark: SparkSession, args: Namespace) -> Release:
    reports = (
        {path.stem: path.read_text(encoding="utf-8") for path in args.sql}
        if args.sql
        else None
    )
    table = sql_table.loaded_table(spark, args.input, args.table_folder, args.table)
    return sql_table.run_report_pack(table, args.output, reports)


def _handle_sql(spark: SparkSession, args: Namespace) -> Release | None:
    """Run one SQL query against the loaded table, loading it first if needed."""
    table = sql_table.loaded_table(spark, args.input, args.table_folder, args.table)
    return _output_result("result", run_sql(args.statement, table), args)


def _handle_stream(spark: SparkSession, args: Namespace) -> Release:
    """Run a streaming job that updates a table from Parquet files arriving in a directory."""
    table, start_stream = _STREAMS[args.job]
    start_stream(
        read_file_stream(spark, args.input, table, args.max_files),
        args.output,
        args.every,
    ).awaitTermination()
    return current_release(spark, args.output)


def _handle_query(spark: SparkSession, args: Namespace) -> Release | None:
    """Run a built-in query."""
    return _output_result(args.name, QUERIES[args.name](spark, args.input), args)


def _handle_show(spark: SparkSession, args: Namespace) -> Release | None:
    """List a job's published outputs, or show or export one of its tables or documents."""
    release = current_release(spark, args.input)
    if args.name in release.documents:
        print(release.read_document(args.name))
        return None
    return (
        _output_result(args.name, release.read(args.name), args)
        if args.name
        else release
    )


def _handle_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders in a job's output that its current release no longer uses."""
    for folder in superseded_folders(spark, args.input):
        print(folder)


def _output_result(name: str, result: DataFrame, args: Namespace) -> Release | None:
    if args.order_by:
        sort_columns = [
            desc(key.removesuffix(":desc")) if key.endswith(":desc") else key
            for key in args.order_by
        ]
        result = result.orderBy(*sort_columns)
    if not args.output:
        result.show(args.rows, truncate=60)
        return None
    with publish(result.sparkSession, args.output, amend=True) as draft:
        draft.write(name, result, file_format=args.format)
    return draft


def _print_release(release: Release) -> None:
    print(f"release {release.number} of {release.output}")
    for name, table in sorted(release.tables.items()):
        location = (
            next(iter(table.folders))
            if len(table.folders) == 1
            else f"({len(table.folders)} folders)"
        )
        print(f"  {name:32}{location}")
    for name, path in release.documents.items():
        print(f"  {name:32}{path}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
