"""The seller registry and the catalog of allowed values."""

from pyspark.sql import DataFrame

from funnelmart.functions.literals import array_of, literal, one_of
from funnelmart.functions.numbers import sum_or_zero
from funnelmart.functions.text import is_filled, label_key, slug, trimmed
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.ordering import add_row_numbers
from funnelmart.operators.skew import get_first_row_per_key, join_lookup
from funnelmart.schemas import SELLERS
from funnelmart.settings import Settings

# Values that managers enter for "yes" in the registry's active column.
TRUTHY_VALUES = ("TRUE", "1", "CÓ", "YES")
SHEET_FAILED = "FILE_INGEST_FAILED"
# Catalog lists that managers maintain by hand, and those that hold statuses.
MANAGED_LISTS = (
    "source",
    "group_raw",
    "no_phone_reason",
    "channel",
    "message_type",
    "chat_page",
)
STATUS_LISTS = ("contact_status", "process_status")


def get_current_registry(sellers: DataFrame) -> DataFrame:
    """Return each seller's latest registry row, with ``active`` as a boolean. ``unconfirmed`` rows rank last."""
    is_unconfirmed = (
        "unconfirmed <=> true" if "unconfirmed" in sellers.columns else "false"
    )
    registered = project(
        sellers.filter(is_filled("seller_id")), *SELLERS.columns, _yields=is_unconfirmed
    )
    latest = get_first_row_per_key(registered, ["seller_id"], "_yields, -row_seq").drop(
        "_yields"
    )
    return derive(latest, active=one_of(label_key("active"), TRUTHY_VALUES))


def update_registry_sync_status(
    sellers: DataFrame, settings: Settings, failed_sellers: DataFrame | None = None
) -> DataFrame:
    """Return the registry with ``last_sync`` updated and ``last_error`` cleared on each active seller's current row.

    A ``seller_id`` in ``failed_sellers`` keeps its ``last_sync`` and gets the ingest error. Other rows are unchanged.
    """
    active = project(
        get_current_registry(sellers).filter("active"),
        "row_seq",
        "seller_id",
        _synced="true",
    )
    if failed_sellers is not None:
        failed_ids = project(failed_sellers, "seller_id", _failed="true").distinct()
        active = derive(
            active.join(failed_ids, "seller_id", "left"), _synced="_failed IS NULL"
        )
    return derive(
        sellers.join(active.select("row_seq", "_synced"), "row_seq", "left"),
        last_sync=f"IF(_synced, {literal(settings.as_of)}, last_sync)",
        last_error=f"CASE WHEN _synced THEN NULL WHEN NOT _synced THEN '{SHEET_FAILED}' ELSE last_error END",
    ).drop("_synced")


def extract_seller_names(raw_leads: DataFrame, settings: Settings) -> DataFrame:
    """Return each distinct ``name`` from the leads' comma-separated ``seller`` column and the default sellers."""
    observed = project(raw_leads, name="explode(split(seller, ','))")
    defaults = _create_literal_df(
        raw_leads, f"explode({array_of(settings.default_sellers, 'string')}) AS name"
    )
    return (
        project(union_all(observed, defaults), name=trimmed("name"))
        .filter("name != ''")
        .distinct()
    )


def find_new_sellers(
    raw_leads: DataFrame, sellers: DataFrame, settings: Settings
) -> DataFrame:
    """Return observed sellers missing from the registry. They are inactive until a manager confirms them."""
    missing = extract_seller_names(raw_leads, settings).join(
        project(sellers, name=trimmed("name")), "name", "left_anti"
    )
    return project(missing, "name", seller_id=slug("name"), active="false")


def rebuild_catalog(
    catalog: DataFrame, raw_leads: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild the catalog, with each value's ``position`` in its list.

    Managed lists are kept, status lists are reset, the seller list is refreshed from the leads, and all other lists
    are dropped.
    """
    managed = catalog.filter(
        f"{one_of('field', MANAGED_LISTS)} AND {is_filled('value')}"
    )
    statuses = _create_literal_df(
        catalog,
        f"posexplode({array_of(settings.status_values, 'string')}) AS (place, value)",
    )
    values = union_all(
        project(managed, "field", place="row_seq", value=trimmed("value")),
        derive(statuses, field=f"explode({array_of(STATUS_LISTS, 'string')})"),
        project(
            extract_seller_names(raw_leads, settings), field="'seller'", value="name"
        ),
    )
    numbered, _ = add_row_numbers(values, ["field", "place", "value"], "row_seq")
    with_offsets = join_lookup(
        numbered, aggregate(numbered, ["field"], start="min(row_seq)"), "field"
    )
    return project(
        with_offsets,
        "row_seq",
        "field",
        position="int(row_seq - start + 1)",
        value="value",
    )


def summarise_seller_sync_status(sellers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarise active status, sync failures and revision outcomes per registered seller and in total."""
    outcomes = aggregate(
        decisions,
        ["seller_id"],
        handled="count(*)",
        applied="count_if(action IN ('APPEND', 'UPDATE'))",
        conflicts="count_if(action = 'CONFLICT')",
        rejected="count_if(action = 'REJECT')",
    )
    with_levels = derive(
        get_current_registry(sellers).join(outcomes, "seller_id", "left"),
        level="explode(array('seller', 'total'))",
    )
    # The extra row yields a total of zeros for an empty registry.
    return aggregate(
        union_all(with_levels, _create_literal_df(sellers, "'total' AS level")),
        ["level", "IF(level = 'total', 'TOTAL', seller_id) AS seller_id"],
        registered="count(row_seq)",
        active="count_if(active)",
        failing=f"count_if(active AND {is_filled('last_error')})",
        **{name: sum_or_zero(name) for name in outcomes.columns[1:]},
        **{
            name: f"max(IF(level = 'seller', {name}, NULL))"
            for name in ("last_sync", "last_error")
        },
    )


def _create_literal_df(df: DataFrame, expression: str) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).selectExpr(expression)
