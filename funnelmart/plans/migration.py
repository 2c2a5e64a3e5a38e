"""One-off migration of the legacy lead export."""

import logging

from pyspark.sql import DataFrame

from funnelmart.operators.migration import migrate_leads, reconcile_migration
from funnelmart.sources.store import Replace, Store

log = logging.getLogger(__name__)


def migrate_legacy_export(store: Store, legacy_leads: DataFrame) -> DataFrame:
    """Write ``migrated_leads`` as CSV and the before/after counts as ``reconciliation``; return the migrated leads.

    The central lead table is not modified, so that an operator can review the counts before loading the files.
    """
    migrated = migrate_leads(legacy_leads)
    store.commit(
        Replace("migrated_leads", migrated, "csv"),
        Replace("reconciliation", reconcile_migration(legacy_leads, migrated)),
    )
    for metric, before, after in sorted(store.read("reconciliation").collect()):
        log.info(
            "%s: %s before, %s after",
            metric,
            before,
            "none" if after is None else after,
        )
    return store.read("migrated_leads")
