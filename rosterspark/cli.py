"""Run roster queries, jobs and streams. Exits with 1 if a run fails and with 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rosterspark.catalog import QUERIES, STREAMS
from rosterspark.jobs import (
    audit,
    ingest,
    intake,
    monthly,
    publishing,
    redesign,
    review,
    site,
)
from rosterspark.operators.rendering import HTML, Layout
from rosterspark.session import build_session
from rosterspark.sources.folders import ScheduleFolder, read_schedule_folder
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables
from rosterspark.streaming.feed import Feed

log = logging.getLogger("rosterspark")

# Maximum number of files or findings a command prints. The store has the full results.
MAX_DISPLAY_ROWS = 200


def list_names(_: argparse.Namespace) -> None:
    """List the queries, jobs and streams available to 'run' and 'follow'."""
    for command, functions in (("run", QUERIES), ("follow", STREAMS)):
        for name, function in functions.items():
            print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a job or query over a folder of tables, store its output and show the first rows."""
    spark, query = build_session(), QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    if args.cutoff and "cutoff" not in query_params:
        raise ValueError(f"{args.name} takes no --cutoff")
    options = {"cutoff": args.cutoff} if args.cutoff else {}
    if "output" in query_params:
        options["output"] = args.output
    result = query(spark, args.input, **options)
    if args.output and "output" not in query_params:
        store = Store(spark, args.output)
        table = Table(args.name)
        if table in store and store.table(args.name).address:
            raise ValueError(
                f"{args.output} has a table {args.name} that a job or stream maintains"
            )
        store.commit(table.replace(result))
        result = store.read(table)
    result.show()


def _read_saves(
    spark: SparkSession, args: argparse.Namespace, message: str | None = None
) -> DataFrame:
    return read_schedule_folder(spark, args.input, args.team, message, args.ignore)


def _load_layout(args: argparse.Namespace) -> Layout | None:
    if not args.template:
        return None
    return replace(HTML, page=Path(args.template).read_text(encoding="utf-8"))


def _raise_if_withheld(withheld: DataFrame, *display_cols: str) -> None:
    if n_withheld := withheld.count():
        withheld.select(*display_cols).show(MAX_DISPLAY_ROWS, truncate=False)
        raise ValueError(f"{n_withheld} file(s) withheld")


def _raise_if_saves_withheld(
    saves: DataFrame, withheld: DataFrame, reason_col: str = "error_code"
) -> None:
    _raise_if_withheld(
        withheld.join(saves, "save_id", "left_semi"), "source_file", reason_col
    )


def load(args: argparse.Namespace) -> None:
    """Load new and changed JSON documents into a table. Fails at the end if any is invalid."""
    spark = build_session()
    folder = ScheduleFolder(spark, args.input, args.team, args.ignore)
    files = ingest.load_folder(folder, Store(spark, args.output))
    _raise_if_withheld(
        files.filter("error_code IS NOT NULL"), "source_file", "error_code"
    )


def locate(args: argparse.Namespace) -> None:
    """Print each JSON document error with its file and location. Fails if any is found."""
    spark = build_session()
    store = Store(spark, args.output)
    review.record_errors(_read_saves(spark, args), store)
    errors = store.read(review.SAVE_ERRORS)
    for error in errors.orderBy("source_file", "path").toLocalIterator():
        location = f"{error.line}:{error.col}" if error.line else error.path
        print(f"{error.source_file}:{location}: {error.code}: {error.detail}")
    if n_errors := errors.count():
        raise ValueError(f"{n_errors} error(s) found")


def check(args: argparse.Namespace) -> None:
    """Validate JSON documents and show the findings without publishing. Fails if any is blocked."""
    spark = build_session()
    store = Store(spark, args.output)
    rule_tables = Tables(spark, args.rules) if args.rules else None
    review.review_saves(_read_saves(spark, args), rule_tables, store)
    findings = store.read(review.REVIEW_FINDINGS).select(
        "source_file", "kind", "path", "line", "col", "code", "detail"
    )
    findings.orderBy(findings.columns).show(MAX_DISPLAY_ROWS, truncate=False)
    verdicts = store.read(review.REVIEW_VERDICTS).drop("save_id")
    verdicts.orderBy("verdict", "source_file").show(MAX_DISPLAY_ROWS, truncate=False)
    if n_blocked := verdicts.filter("verdict = 'blocked'").count():
        raise ValueError(f"{n_blocked} file(s) blocked")


def publish(args: argparse.Namespace) -> None:
    """Publish valid JSON documents as reports. Fails at the end if any document is invalid."""
    spark = build_session()
    saves = _read_saves(spark, args)
    store = Store(spark, args.output)
    publishing.publish(
        saves, store, layout=_load_layout(args) or HTML, rebuild=args.rebuild
    )
    if args.site:
        print(
            f"{publishing.export_site(store, args.site):,} pages written to {args.site}"
        )
    publishing.build_manifest(store).select("team_id", "title", "n_chars_text").show(
        truncate=False
    )
    _raise_if_saves_withheld(saves, store.read(intake.REJECTED_SAVES))


def status(args: argparse.Namespace) -> None:
    """Print the field-level changes that releasing the valid JSON documents would make to a site."""
    pending = site.pending_changes(_read_saves(build_session(), args), args.site)
    for month in (
        pending.filter("action != 'untouched'")
        .sort("team_id", "period")
        .toLocalIterator()
    ):
        print(f"{month.team_id} {month.period:%Y-%m}: {month.action}")
        for change in month.changes:
            print(f"  {change.path}: {change.old_value!r} -> {change.new_value!r}")


def release(args: argparse.Namespace) -> None:
    """Release JSON documents to a site with a message. Fails at the end if any is rejected."""
    if not args.message:
        raise ValueError("A release needs a message")
    spark = build_session()
    saves = _read_saves(spark, args, args.message)
    store = Store(spark, args.output)
    n_files = site.release_to_site(saves, store, args.site, layout=_load_layout(args))
    print(f"{n_files:,} files written to {args.site}")
    _raise_if_saves_withheld(saves, store.read(site.REFUSED_SAVES), "reason")


def release_design(args: argparse.Namespace) -> None:
    """Rebuild a site's pages with a new template. Fails at the end if any document is invalid."""
    store = Store(build_session(), args.output)
    template = _load_layout(args).page
    n_files = redesign.release_design(template, args.message, store, args.site)
    print(f"{n_files:,} files written to {args.site}")
    _raise_if_withheld(store.read(redesign.INVALID_DOCUMENTS), "path", "error_code")


def verify(args: argparse.Namespace) -> None:
    """Print each site file that differs from its released version. Fails if any is found."""
    store = Store(build_session(), args.output)
    audit.audit_site(store, args.site, layout=_load_layout(args))
    findings = store.read(audit.SITE_FINDINGS)
    for finding in findings.orderBy("path").toLocalIterator():
        print(f"{finding.path}: {finding.status}")
    if n_findings := findings.count():
        raise ValueError(f"{n_findings} file(s) not as released")


def follow(args: argparse.Namespace) -> None:
    """Run a streaming job on the files arriving in a folder of tables."""
    spark = build_session()
    feed = Feed(
        Tables(spark, args.input), args.every, args.files_per_batch, args.partitions
    )
    STREAMS[args.name](feed, Store(spark, args.output)).awaitTermination()


def export(args: argparse.Namespace) -> None:
    """Write 'reports' as HTML files, or 'flat_tables' or a table of documents as JSON files."""
    store = Store(build_session(), args.input)
    if args.table == publishing.REPORTS.name:
        n_files = publishing.export_site(store, args.output, everything=True)
    elif args.table == "flat_tables":
        n_files = monthly.export_documents(
            ingest.reassemble_documents(store), args.output
        )
    else:
        n_files = monthly.export_documents(
            store.read(store.table(args.table)), args.output
        )
    print(f"{n_files:,} files written to {args.output}")


def compact(args: argparse.Namespace) -> None:
    """Compact the store and print each table's folders, which any Parquet reader can then use."""
    store = Store(build_session(), args.store)
    store.compact()
    for table in map(store.table, store.table_names):
        print(table.name, *store.folders(table))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterspark", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="show the traceback of a failure"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    def add_document_command(
        name: str, handler: Callable, output_required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--input", required=True, help="a JSON document or a folder of them"
        )
        subparser.add_argument(
            "--output", required=output_required, help="store to write to"
        )
        subparser.add_argument(
            "--team", help="team of all files; default: their team_id= directory"
        )
        subparser.add_argument(
            "--ignore",
            action="append",
            default=[],
            help="files to leave out, such as '*.txt'",
        )
        return subparser

    add_command("list", list_names)

    command = add_command("run", run)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("--input", required=True, help="folder of input tables")
    command.add_argument(
        "--output", help="store to write to; without it nothing is kept"
    )
    command.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first date to predict, or of a job's second run",
    )

    add_document_command("load", load)
    add_document_command("locate", locate, output_required=False)

    command = add_document_command("check", check, output_required=False)
    command.add_argument(
        "--rules", help="folder of input tables to check the staffing against"
    )

    command = add_document_command("publish", publish)
    command.add_argument("--template", help="local file with a page template")
    command.add_argument(
        "--rebuild", action="store_true", help="render unchanged files again"
    )
    command.add_argument(
        "--site", help="folder in which to keep the pages as HTML files"
    )

    command = add_document_command("status", status, output_required=False)
    command.add_argument(
        "--site", required=True, help="folder of released documents and pages"
    )

    command = add_document_command("release", release)
    command.add_argument("--message", required=True, help="what this release changes")
    command.add_argument(
        "--site", required=True, help="folder of documents and pages to update"
    )
    command.add_argument(
        "--template", help="page template; default: that of the last redesign"
    )

    command = add_command("redesign", release_design)
    command.add_argument(
        "--site", required=True, help="folder of documents and pages to rebuild"
    )
    command.add_argument(
        "--template", required=True, help="local file with the new page template"
    )
    command.add_argument("--message", required=True, help="what this release changes")
    command.add_argument(
        "--output", required=True, help="store to record the release in"
    )

    command = add_command("verify", verify)
    command.add_argument(
        "--site", required=True, help="folder of released documents and pages"
    )
    command.add_argument(
        "--output", required=True, help="store that the site was released through"
    )
    command.add_argument(
        "--template", help="page template; default: that of the last redesign"
    )

    command = add_command("follow", follow)
    command.add_argument("name", choices=STREAMS, metavar="NAME")
    command.add_argument("--input", required=True, help="folder of input tables")
    command.add_argument("--output", required=True, help="store to write to")
    command.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )
    command.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    command.add_argument(
        "--partitions", type=int, help="state partitions; fixed at the first start"
    )

    command = add_command("export", export)
    command.add_argument("table", metavar="TABLE")
    command.add_argument("--input", required=True, help="store to read")
    command.add_argument(
        "--output", required=True, help="folder to write to; a new one for JSON"
    )

    add_command("compact", compact).add_argument("store", metavar="STORE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except Exception as exc:
        log.error("%s: %s", type(exc).__name__, exc, exc_info=args.verbose)
        return 1
    return 0
