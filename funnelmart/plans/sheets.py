"""Sync submissions from per-seller sheets, any of which may be missing, locked or corrupt.

A sheet is a folder of Parquet files holding the seller's rows and a control record with the expected row count. All
sheets are read in one scan that skips bad files, and a sheet is considered readable if its row count matches.
"""

from pyspark.sql import DataFrame

from funnelmart import schemas
from funnelmart.functions.literals import literal
from funnelmart.operators.frames import aggregate, project, union_all
from funnelmart.operators.sellers import get_current_registry
from funnelmart.operators.skew import semi_join
from funnelmart.plans import sync
from funnelmart.plans.intake import sync_registry
from funnelmart.session import checkpoint, save
from funnelmart.settings import Settings
from funnelmart.sources.store import Store
from funnelmart.sources.tables import Sources


def write_sheets(submissions: DataFrame, sellers: DataFrame, folder: str) -> None:
    """Write one sheet of submissions per seller to a new folder, including registered sellers with no submissions."""
    seller_rows = union_all(
        project(submissions, "seller_id", "row_seq"),
        project(get_current_registry(sellers), "seller_id"),
    )
    control_records = aggregate(seller_rows, ["seller_id"], sheet_rows="count(row_seq)")
    sheets = union_all(
        project(submissions, *schemas.SUBMISSIONS.columns), control_records
    )
    sheets.hint("rebalance", "seller_id").write.parquet(folder, partitionBy="seller_id")


def sync_sheets(
    store: Store, folder: str, sources: Sources, settings: Settings
) -> DataFrame:
    """Sync pending rows from active sellers' readable sheets and record each seller's sync status in the registry.

    An unreadable sheet adds an item to the error queue; a later sync catches the seller up and resolves the item.
    Returns one row per registered seller: ``outcome``, the ``handled`` and ``applied`` row counts, and the registry's
    updated ``last_sync`` and ``last_error``.
    """
    registry = sync_registry(store, sources.replacing())
    reader = store.spark.read.schema(f"{schemas.SUBMISSIONS.schema}, sheet_rows bigint")
    sheets = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True).parquet(
        folder
    )
    # Materialize the scan so that a sheet cannot pass the completeness check and then fail during the sync.
    active_rows = save(
        semi_join(sheets, get_current_registry(registry).filter("active"), "seller_id")
    )
    completeness = aggregate(
        active_rows, ["seller_id"], is_whole="count(row_seq) = sum(sheet_rows)"
    )
    outcome_expr = "CASE WHEN NOT active THEN 'inactive' WHEN is_whole THEN 'synced' ELSE 'failed' END"
    outcomes = checkpoint(
        project(
            get_current_registry(registry).join(completeness, "seller_id", "left"),
            "seller_id",
            outcome=outcome_expr,
        )
    )
    synced, failed = (
        outcomes.filter(f"outcome = '{name}'") for name in ("synced", "failed")
    )
    submissions = semi_join(
        active_rows.filter("row_seq IS NOT NULL").drop("sheet_rows"),
        synced,
        "seller_id",
    )
    sync.sync_submissions(store, submissions, sources, settings, unreadable=failed)

    acks = store.read("acknowledgements").filter(
        f"synced_at = {literal(settings.as_of)}"
    )
    counts = aggregate(
        acks,
        ["seller_id"],
        handled="count(*)",
        applied="count_if(action IN ('APPEND', 'UPDATE'))",
    )
    seller_status = outcomes.join(
        get_current_registry(store.read("sellers")), "seller_id"
    )
    report = seller_status.join(counts, "seller_id", "left").fillna(
        0, ["handled", "applied"]
    )
    return project(
        report, "seller_id", "outcome", "handled", "applied", "last_sync", "last_error"
    )
