"""The daily job: rebuild the master table and the marts, and publish them only if the data quality checks pass."""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelmart import schemas
from funnelmart.functions.dates import month_of
from funnelmart.functions.literals import literal
from funnelmart.functions.numbers import sum_or_zero
from funnelmart.operators.backfill import backfill_stats
from funnelmart.operators.checks import (
    QualityBaseline,
    QualityError,
    check_master,
    get_master_metrics,
)
from funnelmart.operators.frames import aggregate, derive, union_all
from funnelmart.operators.journeys import diff_master_tables
from funnelmart.operators.lead_findings import find_lead_date_issues
from funnelmart.plans.model import MARTS, FunnelModel
from funnelmart.session import run_concurrently
from funnelmart.settings import Settings
from funnelmart.sources.store import Alias, Replace, Store
from funnelmart.sources.tables import Sources

REPORT_TABLES = ("dq_status", "needs_fix")
GATED_TABLES = ("master", *MARTS)
_UNCHECKED_MASTER = "built_master"
_INPUT_TABLES = (
    schemas.LEADS,
    schemas.APPOINTMENTS,
    schemas.INVOICE_LINES,
    schemas.AD_COSTS,
    schemas.SOURCE_ALIASES,
)
_REVENUE_COLUMNS = {
    "master": "revenue",
    "customer_dim": "total_revenue",
    "daily_facts": "revenue",
    "channel_efficiency": "revenue",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """The result of one run. ``live_run`` is the run whose marts are visible to readers afterwards."""

    run_no: int
    failed: list[str]
    published: bool
    live_run: int | None
    store: Store

    def table(self, name: str) -> DataFrame:
        """Read a table written by this run, whether or not it was published."""
        return self.store.read(
            name
            if self.published or name not in GATED_TABLES
            else _blocked_table_name(name)
        )

    def inventory(self) -> DataFrame:
        """Return one row per output table with its row count, revenue (if applicable) and publication status."""
        return union_all(
            *(
                aggregate(
                    self.table(name),
                    table_name=literal(name),
                    row_count="count(*)",
                    revenue=(
                        sum_or_zero(_REVENUE_COLUMNS[name])
                        if name in _REVENUE_COLUMNS
                        else "bigint(NULL)"
                    ),
                    published=literal(self.published or name in REPORT_TABLES),
                )
                for name in (*GATED_TABLES, *REPORT_TABLES)
            )
        )


def run_daily_refresh(
    sources: Sources,
    output: str,
    settings: Settings,
    *,
    backfill: bool = False,
    strict: bool = False,
    override: bool = False,
) -> Refresh:
    """Write the quality report, the rows to fix, the master table and six marts to the store at ``output``.

    The report is always committed first, so that the watchdog sees a run even if it fails later. The other seven
    tables and the next run's baseline are published atomically, and only if no check failed or an operator has set
    ``override``. Otherwise publication is blocked and the tables are staged as ``held_<name>``. Bad data never becomes
    the baseline, so a rerun on it fails again. With ``strict``, a failed check raises :class:`QualityError`.

    The master table is partitioned by ``month``: the invoice month, or the lead month for rows without an invoice. It
    is computed once and written to a staging table, and the checks validate the written data.
    """
    store = _open_marts(sources.spark, output)
    baseline = read_baseline(store)
    run_no = store.state.get("last_run", 0) + 1
    sources.require(*_INPUT_TABLES)
    model = FunnelModel(sources, settings, backfill).share_work()

    def write_report() -> None:
        report = model.quality_report(
            baseline, lambda: _write_and_check_master(store, model)
        )
        tables = {
            "dq_status": report,
            "needs_fix": find_lead_date_issues(model.leads, settings),
        }
        if backfill:
            tables["backfill_stats"] = backfill_stats(model.name_matches)
        store.commit(
            *(Replace(name, df) for name, df in tables.items()),
            state={"last_run": run_no},
        )

    _, marts = run_concurrently(sources.spark, [write_report, model.marts])
    if backfill:
        log.info("phone backfill: %s", store.read("backfill_stats").first().asDict())

    report = {row.check_name: row for row in store.read("dq_status").collect()}
    failed_checks = sorted(name for name, row in report.items() if row.status == "FAIL")
    published = override or not failed_checks
    metrics = {name: report[name].value for name in ("lead_rows", "closed_revenue")}
    live_state = {
        "live_run": run_no,
        "baseline": metrics | {"cutoff": settings.open_month.isoformat()},
        "held": None,
    }
    live_state["live_as_of"] = settings.as_of.replace(tzinfo=None).isoformat()
    changes = [
        Alias("master", _UNCHECKED_MASTER),
        *(Replace(name, df) for name, df in marts.items()),
    ]
    if published:
        store.commit(*changes, *_alias_previous_master(store), state=live_state)
    else:
        store.commit(
            *(
                replace(change, table=_blocked_table_name(change.table))
                for change in changes
            ),
            state={"held": live_state},
        )
    outcome = "published" if published else "held back"
    log.info(
        "run %d %s; failed checks: %s",
        run_no,
        outcome,
        ", ".join(failed_checks) or "none",
    )
    if strict and failed_checks:
        raise QualityError(failed_checks)
    return Refresh(run_no, failed_checks, published, store.state.get("live_run"), store)


def check_quality(
    sources: Sources, output: str, settings: Settings, *, strict: bool = False
) -> DataFrame:
    """Write and return the quality report against the store's baseline, without changing the marts or baseline."""
    store = _open_marts(sources.spark, output)
    sources.require(*_INPUT_TABLES)
    model = FunnelModel(sources, settings).share_lines(details=False)
    store.commit(Replace("dq_status", model.quality_report(read_baseline(store))))
    report = store.read("dq_status")
    if strict and (
        failed_checks := sorted(
            row.check_name for row in report.filter("status = 'FAIL'").collect()
        )
    ):
        raise QualityError(failed_checks)
    return report


def publish_blocked_run(spark: SparkSession, output: str) -> int:
    """Publish the blocked run as is, once an operator has accepted its failed checks, and return its run number."""
    store = Store(spark, output)
    if not (live_state := store.state.get("held")):
        raise LookupError(f"no run is held back in {output}")
    store.commit(
        *(Alias(name, _blocked_table_name(name)) for name in GATED_TABLES),
        *_alias_previous_master(store),
        state=live_state,
    )
    return live_state["live_run"]


def diff_latest_publication(spark: SparkSession, output: str) -> DataFrame:
    """Return the phones whose data differs between the last two published master tables."""
    store = Store(spark, output)
    if "previous_master" not in store:
        raise LookupError(f"{output} has not been published twice")
    return diff_master_tables(store.read("previous_master"), store.read("master"))


def read_baseline(store: Store) -> QualityBaseline | None:
    """Return the last published baseline, or ``None`` if it is missing or invalid, which the report warns about."""
    try:
        saved = store.state["baseline"]
        return QualityBaseline(
            int(saved["lead_rows"]),
            int(saved["closed_revenue"]),
            date.fromisoformat(saved["cutoff"]),
        )
    except (KeyError, TypeError, ValueError):
        return None


def register_views(spark: SparkSession, output: str) -> list[str]:
    """Register the published tables of a single store version as temp views and return their names."""
    store = Store(spark, output)
    names = [name for name in (*GATED_TABLES, *REPORT_TABLES) if name in store]
    for name in names:
        store.read(name).createOrReplaceTempView(name)
    return names


def _open_marts(spark: SparkSession, output: str) -> Store:
    """Open the mart store, falling back to the last readable version if it is corrupt.

    Recovery clears the baseline and any blocked run, since they may be stale.
    """
    store = Store(spark, output, recover=True)
    if store.is_recovered:
        store.commit(state={"baseline": None, "held": None})
    return store


def _write_and_check_master(store: Store, model: FunnelModel) -> DataFrame:
    """Write the master table to staging and return its quality check results.

    It is the widest table, so the join tasks write it directly, each producing one file per month. The metrics are
    observed in those tasks, after the last shuffle, where Spark counts each task exactly once.
    """
    master = derive(
        model.labelled_master, month=month_of("coalesce(invoice_date, lead_date)")
    )
    observation = Observation()
    metrics = (F.expr(expr).alias(name) for name, expr in get_master_metrics().items())
    observed = master.observe(observation, *metrics)
    store.commit(Replace(_UNCHECKED_MASTER, observed, partition_by="month"))
    return check_master(
        store.read(_UNCHECKED_MASTER), model.lines, model.settings, observation.get
    )


def _alias_previous_master(store: Store) -> list[Alias]:
    return [Alias("previous_master", "master")] if "master" in store else []


def _blocked_table_name(table: str) -> str:
    return f"held_{table}"
