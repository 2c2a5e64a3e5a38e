"""End-to-end pipeline for one business day."""

from funnelmart import schemas
from funnelmart.plans.ingest import ingest_invoice_files, open_invoice_store
from funnelmart.plans.refresh import Refresh, run_daily_refresh
from funnelmart.plans.sync import open_lead_store, sync_submissions
from funnelmart.settings import Settings
from funnelmart.sources.tables import Sources


def run_business_day(
    sources: Sources,
    output: str,
    settings: Settings,
    *,
    backfill: bool = False,
    strict: bool = False,
    override: bool = False,
) -> Refresh:
    """Ingest the point-of-sale exports, sync the sellers' revisions, then refresh the marts from the two stores.

    The stores are ``invoices``, ``leads`` and ``marts`` under ``output``. Each load tracks what it has processed,
    so rerunning the same call after an interruption completes the day without loading anything twice.
    """
    invoice_store = open_invoice_store(sources, f"{output}/invoices")
    ingest_invoice_files(invoice_store, sources[schemas.EXPORT_FILES], settings)

    lead_store = open_lead_store(sources, f"{output}/leads")
    sync_submissions(lead_store, sources[schemas.SUBMISSIONS], sources, settings)

    updated = sources.replacing(
        invoice_lines=invoice_store.read("invoice_lines"),
        leads=lead_store.read("leads"),
    )
    return run_daily_refresh(
        updated,
        f"{output}/marts",
        settings,
        backfill=backfill,
        strict=strict,
        override=override,
    )
