"""Load payment extracts into a star schema, and report on the spend."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from outlay.errors import ConfigurationError, OutlayError, OutputFolderError
from outlay.functions.text import LATIN_1, UTF_8
from outlay.operators.cleaning import NameMask
from outlay.plans.blocklists import Blocklists
from outlay.plans.closing import close_month
from outlay.plans.corrections import (
    purge_warehouse,
    reinstate_suppliers,
    delete_file_records,
)
from outlay.plans.loose_files import collect_blocklists
from outlay.plans.maintenance import compact
from outlay.plans.publishing import (
    export_reports,
    load_and_report,
    refresh_dashboard,
    refresh_published_outputs,
)
from outlay.plans.warehouse import LOADED_FILES
from outlay.queries import inputs
from outlay.queries.catalog import get_default_settings, discover_queries
from outlay.session import build_session
from outlay.sources.csv_deliveries import read_delivered_files, stream_delivered_files
from outlay.sources.monthly_csv import scan_monthly_csv
from outlay.sources.output import OutputFolder, new_load
from outlay.sources.typed_lists import read_text_blocklist
from outlay.streaming.ingest import ingest_deliveries

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("outlay").setLevel(logging.INFO)
    try:
        args.command(args)
    except (OutlayError, AnalysisException) as error:
        print(f"outlay: {error}", file=sys.stderr)
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Build the warehouse from monthly CSV extracts, and export the five standard reports."""
    spark = _get_or_create_session()
    staged_df = scan_monthly_csv(
        spark, args.extracts, args.encoding, not args.single_line
    )
    blocklists = _build_blocklists(spark, args)
    mask = _build_name_mask(args)
    folder = load_and_report(
        staged_df, blocklists, args.output, mask, args.mode, args.max_failure_share
    )
    _print_tables(folder)


def _close(args: argparse.Namespace) -> None:
    """Purge, tidy, extend and correct a copy of a stored warehouse, and export the reports."""
    spark = _get_or_create_session()
    scan = partial(scan_monthly_csv, spark, encoding=args.encoding)
    staged_df = scan(args.extracts)
    warehouse = inputs.warehouse(spark, args.warehouse)
    corrected_df = scan(args.corrected) if args.corrected else staged_df.limit(0)
    blocklists = _build_blocklists(spark, args)
    folder = close_month(
        warehouse,
        staged_df,
        corrected_df,
        blocklists,
        args.output,
        _build_name_mask(args),
    )
    _print_tables(folder)
    for step, fact_counts in folder.notes["close"].items():
        print(
            f"{step}: {fact_counts['added']:,} facts added, {fact_counts['removed']:,} removed"
        )


def _report(args: argparse.Namespace) -> None:
    """Export the five standard reports on a warehouse, or on a range of its months."""
    warehouse = inputs.warehouse(_get_or_create_session(), args.warehouse)
    with new_load(_get_or_create_session(), args.output) as load:
        export_reports(
            load, warehouse.between(*args.months) if args.months else warehouse
        )
    _print_tables(load)


def _dashboard(args: argparse.Namespace) -> None:
    """Import a folder of delivered CSV files, and publish the dashboard's datasets."""
    spark = _get_or_create_session()
    files_df = read_delivered_files(spark, args.deliveries, args.encoding)
    _print_tables(
        refresh_dashboard(
            files_df,
            _build_blocklists(spark, args),
            args.output,
            _build_name_mask(args),
        )
    )


def _watch(args: argparse.Namespace) -> None:
    """Import the CSV files that have arrived in a folder since the last run, or keep doing so."""
    files_df = stream_delivered_files(
        _get_or_create_session(), args.deliveries, args.encoding
    )
    ingest_deliveries(files_df, args.output, args.every).awaitTermination()
    _print_tables(OutputFolder(files_df.sparkSession, args.output))


def _purge(args: argparse.Namespace) -> None:
    """Remove newly barred suppliers and their past payments, and bring the reports up to date."""
    spark = _get_or_create_session()
    with new_load(spark, args.output) as load:
        purge_warehouse(load, _build_blocklists(spark, args))
        refresh_published_outputs(load)
    _print_tables(load)


def _reinstate(args: argparse.Namespace) -> None:
    """Bring back the payments of all suppliers that the given lists no longer bar."""
    spark = _get_or_create_session()
    with new_load(spark, args.output) as load:
        reinstate_suppliers(
            load, _build_blocklists(spark, args), _build_name_mask(args)
        )
        refresh_published_outputs(load)
    _print_tables(load)


def _withdraw(args: argparse.Namespace) -> None:
    """Take wrongly loaded files out of the warehouse, and bring the reports up to date."""
    spark = _get_or_create_session()
    files_df = spark.createDataFrame(args.files, "string").toDF("source_file")
    with new_load(spark, args.output) as load:
        if unknown_file := files_df.join(
            load.table(LOADED_FILES), "source_file", "left_anti"
        ).first():
            raise OutputFolderError(
                f"{load.path} has no loaded file {unknown_file.source_file!r}"
            )
        delete_file_records(load, files_df)
        refresh_published_outputs(load)
    _print_tables(load)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables of an output folder."""
    spark = _get_or_create_session()
    OutputFolder(spark, args.output).create_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _show(args: argparse.Namespace) -> None:
    """List the tables of an output folder, or print the first rows of one."""
    folder = OutputFolder(_get_or_create_session(), args.output)
    if args.table:
        folder.table(args.table).show(args.rows, truncate=False)
    else:
        _print_tables(folder)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the tables of an output folder that many loads have appended to."""
    with new_load(_get_or_create_session(), args.output) as load:
        compact(load)
    _print_tables(load)


def _unused(args: argparse.Namespace) -> None:
    """List the folders that replaced or unfinished loads have left in an output folder."""
    for folder in OutputFolder(_get_or_create_session(), args.output).unused_folders():
        print(folder)


def _list(args: argparse.Namespace) -> None:
    """List the named queries, or describe one in full."""
    if args.name:
        query = discover_queries()[args.name]
        print(inspect.getdoc(query))
        for setting, value in get_default_settings(query).items():
            print(f"  --set {setting}={value}")
        return
    for name, query in sorted(discover_queries().items()):
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables, or on the output folder of a load."""
    query = discover_queries()[args.name]
    settings = dict(args.set)
    if unknown_settings := settings.keys() - get_default_settings(query):
        raise ConfigurationError(
            f"{args.name} has no setting {', '.join(sorted(unknown_settings))}"
        )
    run_query = partial(query, _get_or_create_session(), args.data_dir, **settings)
    if "output" in inspect.signature(query).parameters:
        result_df = run_query(args.output)
    elif args.output:
        with new_load(_get_or_create_session(), args.output) as load:
            result_df = load.replace(args.name, run_query())
    else:
        result_df = run_query()
    result_df.show(args.rows, truncate=False)


def _parse_setting(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    return name, int(value)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_blocklists(spark: SparkSession, args: argparse.Namespace) -> Blocklists:
    text_blocklists = [read_text_blocklist(spark, path) for path in args.typed_list]
    blocklists = collect_blocklists(spark, args.xml_list, text_blocklists, args.bar)
    return replace(
        blocklists,
        repair_xml=not args.valid_xml,
        fail_on_malformed=args.fail_on_malformed,
    )


def _build_name_mask(args: argparse.Namespace) -> NameMask:
    return NameMask(args.marker, args.token, args.lenient_mask)


def _print_tables(folder: OutputFolder) -> None:
    print(f"{folder.path}, version {folder.version}")
    for name, row_count in folder.row_counts().items():
        folders = folder.folders(name)
        print(
            f"{name:30}{row_count:>14,}  {folders[0] if len(folders) == 1 else ''}".rstrip()
        )


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument("--output", required=True, help="the folder to publish to")
    add_argument(
        "--encoding", choices=[UTF_8, LATIN_1], default=UTF_8, help="of the CSV files"
    )


def _add_mode_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_mutually_exclusive_group().add_argument
    mode_kwargs = {"dest": "mode", "action": "store_const", "default": "rebuild"}
    add_argument(
        "--merge",
        **mode_kwargs,
        const="merge",
        help="add new files to the warehouse in the output",
    )
    add_argument(
        "--restate",
        **mode_kwargs,
        const="restate",
        help="also replace files that it already holds",
    )


def _add_blocklist_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument_group("barred suppliers").add_argument
    repeatable = {"action": "append", "default": []}
    add_argument(
        "--xml-list",
        **repeatable,
        metavar="PATH",
        help="an XML list, or a folder of them",
    )
    add_argument(
        "--typed-list",
        **repeatable,
        metavar="PATH",
        help="a text file with a name per line",
    )
    add_argument(
        "--bar", **repeatable, metavar="NAME", help="one more name for the typed list"
    )
    add_argument("--valid-xml", action="store_true", help="do not repair the XML lists")
    add_argument(
        "--fail-on-malformed", action="store_true", help="stop at a malformed XML list"
    )


def _add_mask_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument_group("withheld names").add_argument
    add_argument(
        "--marker", default=NameMask.marker, help="what publishers write (%(default)s)"
    )
    add_argument(
        "--token", default=NameMask.token, help="what reports show (%(default)s)"
    )
    add_argument(
        "--lenient-mask",
        action="store_true",
        help="also mask a marker after leading spaces",
    )


def _add_folder_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output", help="an output folder")


def _add_rows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="outlay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_name_kwargs = {"choices": sorted(discover_queries()), "metavar": "name"}

    def add_command(name: str, handler: Command, *shared_options: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in shared_options:
            add_options(subparser)
        return subparser.add_argument

    add_argument = add_command(
        "load",
        _load,
        _add_file_options,
        _add_mode_options,
        _add_blocklist_options,
        _add_mask_options,
    )
    add_argument(
        "extracts",
        nargs="+",
        help="CSV files; a folder or pattern must hold one layout",
    )
    add_argument(
        "--single-line",
        action="store_true",
        help="faster, if no field holds a line break",
    )
    add_argument(
        "--max-failure-share",
        type=float,
        metavar="FRACTION",
        help="stop if more of a file's lines than this have a date or amount that does not convert",
    )

    add_argument = add_command(
        "close", _close, _add_file_options, _add_blocklist_options, _add_mask_options
    )
    add_argument(
        "warehouse",
        help="the warehouse that the first close into the output starts from",
    )
    add_argument("extracts", nargs="+", help="the month's CSV files")
    add_argument(
        "--corrected",
        action="append",
        metavar="PATH",
        help="new versions of earlier files",
    )

    add_argument = add_command("report", _report)
    add_argument(
        "warehouse", help="the output folder of a load, or a folder of Parquet tables"
    )
    add_argument("--output", required=True, help="the folder to publish the reports to")
    add_argument(
        "--months", type=int, nargs=2, metavar=("FIRST", "LAST"), help="each as yyyyMM"
    )

    add_argument = add_command(
        "dashboard",
        _dashboard,
        _add_file_options,
        _add_blocklist_options,
        _add_mask_options,
    )
    add_argument(
        "deliveries", help="a folder of CSV files; of equal names, the newest counts"
    )

    add_argument = add_command("watch", _watch, _add_file_options)
    add_argument(
        "deliveries",
        help="a folder of CSV files; a redelivery goes into a new subfolder",
    )
    add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look this often: '5 minutes'",
    )

    add_command("purge", _purge, _add_folder_argument, _add_blocklist_options)
    add_command(
        "reinstate",
        _reinstate,
        _add_folder_argument,
        _add_blocklist_options,
        _add_mask_options,
    )

    add_argument = add_command("withdraw", _withdraw, _add_folder_argument)
    add_argument("files", nargs="+", help="file names, as in the table loaded_files")

    add_argument = add_command("query", _query, _add_rows_option)
    add_argument("name", **query_name_kwargs, help="see 'outlay list'")
    add_argument("data_dir")
    add_argument("--output", help="the folder to publish the query's tables to")
    add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=N",
        help="as in k=10",
    )

    add_argument = add_command("list", _list)
    add_argument("name", nargs="?", **query_name_kwargs)

    add_argument = add_command("sql", _sql, _add_folder_argument, _add_rows_option)
    add_argument("statement")

    add_argument = add_command("show", _show, _add_folder_argument, _add_rows_option)
    add_argument("table", nargs="?")

    add_command("compact", _compact, _add_folder_argument)
    add_command("unused", _unused, _add_folder_argument)
    return parser
