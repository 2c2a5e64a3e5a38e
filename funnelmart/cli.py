"""Run jobs and reports from a shell or a scheduler. Exits with status 1 when a run needs attention."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.operators.checks import QualityError
from funnelmart.plans import (
    customer_totals,
    desk,
    ingest,
    lead_sheet,
    refresh,
    sheets,
    sync,
)
from funnelmart.plans.business_day import run_business_day
from funnelmart.plans.dashboard import MART_ORDER, export_marts
from funnelmart.plans.migration import migrate_legacy_export
from funnelmart.plans.refresh import Refresh
from funnelmart.plans.watchdog import check_job_health
from funnelmart.queries import (
    cleaning,
    customers,
    exports,
    funnel,
    jobs,
    outlook,
    quality,
    revisions,
)
from funnelmart.session import get_job_session
from funnelmart.settings import Settings
from funnelmart.sources.csv_files import WRITE_OPTIONS, format_for_export
from funnelmart.sources.drop_folder import read_drop_folder
from funnelmart.sources.store import Store
from funnelmart.sources.tables import Sources, read_table
from funnelmart.streaming import loads, summaries
from funnelmart.streaming.decision_feed import stream_decision_feed
from funnelmart.streaming.feeds import read_feed, watch_drop_folder

log = logging.getLogger("funnelmart")

QUERIES = {
    name: function
    for module in (
        cleaning,
        funnel,
        customers,
        quality,
        exports,
        revisions,
        jobs,
        outlook,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
FEEDS = {
    "invoice-exports": schemas.EXPORT_FILES,
    "contact-exports": schemas.EXPORT_FILES,
    "lead-revisions": schemas.SUBMISSIONS,
    "decision-feed": schemas.SUBMISSIONS,
    "lead-status": schemas.LEAD_EVENTS,
    "monthly-ledger": schemas.INVOICE_LINES,
    "daily-leads": schemas.LEADS,
}


class Commands:
    """CLI handlers, one public method per subcommand. A handler returns True if the run needs attention."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.settings = _settings(options)
        self.sources = Sources(spark, getattr(options, "input", None))

    def refresh(self) -> None:
        """Rebuild and validate the master table and marts, and publish them if no quality check fails."""
        self._show_run(
            refresh.run_daily_refresh(
                self.sources, self.options.output, self.settings, **self._gate()
            )
        )

    def day(self) -> None:
        """Ingest incoming invoice files, sync revisions, then run the daily refresh."""
        self._show_run(
            run_business_day(
                self.sources, self.options.output, self.settings, **self._gate()
            )
        )

    def check(self) -> None:
        """Write only the data quality report."""
        _show(
            refresh.check_quality(
                self.sources,
                self.options.output,
                self.settings,
                strict=self.options.strict,
            )
        )

    def release(self) -> None:
        """Publish the run that was blocked by a failed quality check."""
        log.info(
            "run %d is published",
            refresh.publish_blocked_run(self.spark, self.options.output),
        )

    def explain(self) -> None:
        """List the phone numbers whose records changed between the last two published runs."""
        _show(refresh.diff_latest_publication(self.spark, self.options.output))

    def watch(self) -> bool:
        """Alert if the daily job never ran, is overdue, reported failed checks or did not publish."""
        health = check_job_health(
            self.options.output,
            self.sources[schemas.INVOICE_LINES],
            self.settings,
            expect_marts=True,
        ).first()
        print(json.dumps(health.asDict(), default=str))
        return health.alert != "none"

    def export(self) -> None:
        """Export the marts published in the --input store as sorted CSV."""
        published_store = Store(self.spark, self.options.input)
        store = self._store()
        export_marts(store, {name: published_store.read(name) for name in MART_ORDER})
        print(json.dumps({name: store.paths(name)[0] for name in MART_ORDER}, indent=2))

    def ingest_invoices(self) -> None:
        """Load POS exports into the invoice store."""
        store = ingest.open_invoice_store(self.sources, self.options.output)
        self._ingest(ingest.ingest_invoice_files, store)

    def ingest_contacts(self) -> None:
        """Load chat-tool exports into the contact store."""
        store = ingest.open_contact_store(self.sources, self.options.output)
        self._ingest(ingest.ingest_contact_files, store)

    def sync(self) -> None:
        """Merge the sellers' ready submissions into the central lead table."""
        store = sync.open_lead_store(self.sources, self.options.output)
        sync.sync_submissions(
            store, self.sources[schemas.SUBMISSIONS], self.sources, self.settings
        )
        _show(store.read("acknowledgements").groupBy("action").count())

    def sweep(self) -> bool:
        """Sync the sellers' sheets, skipping unreadable ones, and record each seller's last sync and error."""
        store = sync.open_lead_store(self.sources, self.options.output)
        report = sheets.sync_sheets(
            store, self.options.sheets, self.sources, self.settings
        )
        _show(report)
        return not report.filter("outcome = 'failed'").isEmpty()

    def edit_leads(self) -> None:
        """Apply a manager's cell edits to the central lead table. Each edit file is applied only once."""
        edits = read_table(
            self.spark, self.options.edits, schemas.CELL_EDITS
        ).withColumnRenamed("lead_row", "row_seq")
        sync.edit_leads(
            sync.open_lead_store(self.sources, self.options.output),
            edits,
            self.options.edits,
        )

    def reload_leads(self) -> bool:
        """Reload the central lead table from a new export of the lead sheet, and log the changes."""
        result = lead_sheet.reload_lead_sheet(
            self._store(), self.options.sheet, self.settings
        )
        _show(result.changes.groupBy("change").count())
        return result.has_shrunk

    def enter(self) -> None:
        """Apply the sellers' newly saved edits, submit the drafts and sync them, in one pass."""
        _show(
            desk.run_entry_pass(self.sources, self.options.output, self.settings)
            .groupBy("status")
            .count()
        )

    def desk(self) -> None:
        """Reopen leads, resolve conflicts, submit drafts, sync and close leads, in one pass."""
        _show(
            desk.run_desk_cycle(self.sources, self.options.output, self.settings)
            .groupBy("status")
            .count()
        )

    def apply_saves(self) -> None:
        """Apply the sellers' newly saved edits to their tracking rows, and report rejected edits."""
        _show(desk.apply_saves(self._store(), self.sources).groupBy("status").count())

    def submit_drafts(self) -> None:
        """Validate the sellers' drafts and mark the valid ones as ready."""
        _show(
            desk.submit_drafts(self._store(), self.sources, self.settings)
            .groupBy("status")
            .count()
        )

    def resolve_conflicts(self) -> None:
        """Apply the managers' resolutions to conflicting leads."""
        _show(
            desk.resolve_conflicts(self._store(), self.sources)
            .groupBy("choice")
            .count()
        )

    def close_leads(self) -> None:
        """Close the imported leads that are flagged for closing."""
        _show(
            desk.close_leads(self._store(), self.sources, self.settings)
            .groupBy("status")
            .count()
        )

    def reopen_leads(self) -> None:
        """Reopen the given leads for their sellers, defaulting to the reopen requests in the event log."""
        request_rows = [
            (lead_id, self.settings.as_of.replace(tzinfo=None))
            for lead_id in self.options.lead_ids
        ]
        requests = (
            self.spark.createDataFrame(
                request_rows, "lead_id string, event_at timestamp_ntz"
            )
            if request_rows
            else None
        )
        leads = desk.reopen_leads(self._store(), self.sources, requests)
        _show(leads.filter("reopened").select("lead_id", "seller_id"))

    def extend_roster(self) -> None:
        """Register sellers who appear on leads but are missing from the roster."""
        _show(desk.extend_roster(self._store(), self.sources, self.settings))

    def rebuild_catalog(self) -> None:
        """Rebuild the catalog of allowed values, keeping a backup."""
        _show(
            desk.rebuild_catalog(self._store(), self.sources, self.settings)
            .groupBy("field")
            .count()
        )

    def customer_totals(self) -> None:
        """Merge pending quarterly loads of invoice lines into the customer totals."""
        customer_totals.merge_quarterly_loads(
            self._store(), self.sources[schemas.INVOICE_LINES], self.settings
        )

    def migrate(self) -> None:
        """Migrate the legacy lead export to the current schema."""
        migrate_legacy_export(self._store(), self.sources[schemas.LEGACY_LEADS])

    def stream(self) -> None:
        """Run a streaming query that updates a store as files arrive in a folder."""
        name = self.options.name
        output = self.options.output
        trigger_interval = self.options.every
        if self.options.feed:
            feed = read_feed(
                self.spark, self.options.feed, FEEDS[name], self.options.files_per_batch
            )
        elif FEEDS[name] is schemas.EXPORT_FILES:
            feed = watch_drop_folder(self.spark, self.options.drop_folder)
        else:
            raise SystemExit(f"the {name} stream reads a --feed, not a --drop-folder")
        stream_factories = {
            "invoice-exports": lambda: loads.stream_invoice_exports(
                feed, self.sources, output, self.settings, trigger_interval
            ),
            "contact-exports": lambda: loads.stream_contact_exports(
                feed, self.sources, output, self.settings, trigger_interval
            ),
            "lead-revisions": lambda: loads.stream_lead_revisions(
                feed, self.sources, output, self.settings, trigger_interval
            ),
            "decision-feed": lambda: stream_decision_feed(
                feed, self.sources, output, self.settings, trigger_interval
            ),
            "lead-status": lambda: summaries.stream_lead_status(
                feed, output, trigger_interval
            ),
            "monthly-ledger": lambda: summaries.stream_monthly_ledger(
                feed, output, trigger_interval
            ),
            "daily-leads": lambda: summaries.stream_daily_leads(
                feed, output, self.settings, trigger_interval
            ),
        }
        stream_factories[name]().awaitTermination()

    def unused(self) -> None:
        """List the folders that a store no longer needs."""
        print(*self._store().unused_paths(), sep="\n")

    def query(self) -> None:
        """Run a predefined query, and show its first rows or write the full result as CSV."""
        result = QUERIES[self.options.name](
            self.spark, self.options.input, self.settings
        )
        if self.options.output:
            format_for_export(result).write.options(**WRITE_OPTIONS).csv(
                self.options.output
            )
        else:
            _show(result)

    def _store(self) -> Store:
        return Store(self.spark, self.options.output)

    def _gate(self) -> dict[str, bool]:
        return {
            name: getattr(self.options, name)
            for name in ("backfill", "strict", "override")
        }

    def _ingest(
        self, ingest_fn: Callable[[Store, DataFrame, Settings], None], store: Store
    ) -> None:
        if self.options.drop_folder:
            files = read_drop_folder(self.spark, self.options.drop_folder)
        else:
            files = self.sources[schemas.EXPORT_FILES]
        ingest_fn(store, files, self.settings)
        _show(store.read("file_log").orderBy("file_id", ascending=False))

    def _show_run(self, run: Refresh) -> None:
        for table in (run.table("dq_status"), run.inventory(), run.table("kpi")):
            _show(table)


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return int(bool(options.run(Commands(get_job_session(), options))))
    except (QualityError, schemas.MissingColumnsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        command = commands[name] = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__
        )
        command.set_defaults(run=method)
        if name not in ("release", "reload_leads", "unused"):
            command.add_argument(
                "--input", required=name != "stream", help="folder of raw tables"
            )
        command.add_argument(
            "--output",
            required=name != "query",
            help="folder of the store that the job keeps",
        )
        command.add_argument(
            "--as-of",
            help="local time of the run, such as 2027-01-06T06:15 (default: now)",
        )
        command.add_argument(
            "--settings",
            type=Path,
            help="JSON file that changes dates, rules or thresholds",
        )
    for name in ("refresh", "day", "check"):
        commands[name].add_argument(
            "--strict", action="store_true", help="exit with 1 if a check fails"
        )
    for name in ("refresh", "day"):
        commands[name].add_argument(
            "--backfill",
            action="store_true",
            help="fill missing phones from chat contacts",
        )
        commands[name].add_argument(
            "--override", action="store_true", help="publish even if a check fails"
        )
    for name in ("ingest_invoices", "ingest_contacts"):
        commands[name].add_argument(
            "--drop-folder",
            help="read the files in this folder, not the export_files table",
        )
    commands["reopen_leads"].add_argument("lead_ids", nargs="*")
    commands["sweep"].add_argument(
        "--sheets", required=True, help="folder with one sheet per seller"
    )
    commands["reload_leads"].add_argument(
        "sheet", help="a CSV or XLSX export, or a folder of them with such a name"
    )
    commands["edit_leads"].add_argument(
        "edits", help="table with the columns lead_row, field and value"
    )
    commands["stream"].add_argument("name", choices=FEEDS)
    source_group = commands["stream"].add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", help="folder in which Parquet files of the table arrive"
    )
    source_group.add_argument(
        "--drop-folder", help="folder in which CSV and XLSX exports arrive"
    )
    commands["stream"].add_argument(
        "--every",
        help="such as '5 minutes' (default: handle what has arrived and stop)",
    )
    commands["stream"].add_argument(
        "--files-per-batch", type=int, help="the most files of a --feed in one batch"
    )
    commands["query"].add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    overrides = (
        json.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    as_of = (
        options.as_of
        or overrides.get("as_of")
        or datetime.now().isoformat(timespec="seconds")
    )
    return Settings.from_json(overrides | {"as_of": as_of})


def _show(df: DataFrame) -> None:
    df.show(40, truncate=100)
