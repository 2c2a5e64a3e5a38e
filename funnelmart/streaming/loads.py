"""Streaming versions of the three load jobs. Each is idempotent, skipping files or submissions already processed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from funnelmart.plans import ingest, sync
from funnelmart.settings import Settings
from funnelmart.sources.store import Store
from funnelmart.sources.tables import Sources
from funnelmart.streaming.feeds import start


def stream_invoice_exports(
    files: DataFrame,
    sources: Sources,
    output: str,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of export files into the invoice store at ``output``, updating its file log and ledger."""
    ingest.open_invoice_store(sources, output)
    return start(
        files,
        output,
        lambda store, batch, _: ingest.ingest_invoice_files(store, batch, settings),
        every,
    )


def stream_contact_exports(
    files: DataFrame,
    sources: Sources,
    output: str,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of export files into the contact store at ``output``."""
    ingest.open_contact_store(sources, output)
    return start(
        files,
        output,
        lambda store, batch, _: ingest.ingest_contact_files(store, batch, settings),
        every,
    )


def stream_lead_revisions(
    submissions: DataFrame,
    sources: Sources,
    output: str,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Sync a stream of seller submissions into the lead store at ``output``.

    The registry, catalog and aliases are reloaded for each batch, so that edits to them take effect. The duplicate
    check uses the stream's initial snapshot of the central table, so batch boundaries do not affect decisions.
    """
    sync.open_lead_store(sources, output)

    def sync_batch(store: Store, batch: DataFrame, _: int) -> None:
        sync.sync_submissions(store, batch, sources, settings, continuing=True)

    return start(submissions, output, sync_batch, every)
