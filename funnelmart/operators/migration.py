"""Migrate the legacy 23-column lead export to the current 17-field schema."""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import parse_booking_day, parse_day
from funnelmart.functions.phones import phone_key
from funnelmart.functions.text import merge_notes
from funnelmart.operators.cleaning import drop_empty_rows
from funnelmart.operators.frames import aggregate, derive_once, project, union_all
from funnelmart.schemas import (
    BUSINESS_FIELDS,
    LEGACY_DROPPED_COLUMNS,
    LEGACY_RETAINED_COLUMNS,
    LEGACY_NOTE_COLUMNS,
    LEGACY_COLUMN_RENAMES,
)


def migrate_leads(legacy: DataFrame) -> DataFrame:
    """Migrate legacy leads: convert dates to ISO, merge the sparse note columns into ``notes`` and drop empty rows.

    Unparseable chat dates keep their raw text for manual correction. Revenue is not migrated: the POS is its single
    source of truth, and a second figure on the lead could be summed by mistake.
    """
    field_exprs = {
        **{name: f"nullif({name}, '')" for name in LEGACY_RETAINED_COLUMNS},
        **{
            new_name: f"nullif({old_name}, '')"
            for old_name, new_name in LEGACY_COLUMN_RENAMES.items()
        },
        "date_raw": "coalesce(string(_day), nullif(date_raw, ''))",
        "no_phone_reason": "string(NULL)",
        "appt_date_raw": "string(_booking)",
        "notes": "_notes",
    }
    with_dates = derive_once(legacy, "_day", parse_day("date_raw"))
    with_dates = derive_once(
        with_dates, "_booking", parse_booking_day("appt_date_raw", "_day")
    )
    with_notes = derive_once(
        with_dates, "_notes", merge_notes({name: name for name in LEGACY_NOTE_COLUMNS})
    )
    return drop_empty_rows(
        project(
            with_notes,
            "row_seq",
            **{name: field_exprs[name] for name in BUSINESS_FIELDS},
        )
    )


def reconcile_migration(legacy: DataFrame, migrated: DataFrame) -> DataFrame:
    """Compare pre- and post-migration counts to detect data loss. Dropped and merged columns have no ``new_count``."""
    legacy_counts = _compute_migration_counts(
        legacy.withColumnsRenamed(LEGACY_COLUMN_RENAMES),
        "old_count",
        (*LEGACY_DROPPED_COLUMNS, *LEGACY_NOTE_COLUMNS),
    )
    combined = union_all(
        legacy_counts, _compute_migration_counts(migrated, "new_count")
    )
    return aggregate(
        combined, ["metric"], old_count="max(old_count)", new_count="max(new_count)"
    )


def _compute_migration_counts(
    leads: DataFrame, output_column: str, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    counts = aggregate(
        leads,
        rows="count(*)",
        usable_phones=f"count({phone_key('phone_raw')})",
        readable_appointments=f"count({parse_day('appt_date_raw')})",
        named_without_date="count_if(name != '' AND coalesce(date_raw, '') = '')",
        **{
            name: f"count_if({name} != '')"
            for name in ("contact_status", "customer_info", "seller", *extra_columns)
        },
    )
    return counts.unpivot([], counts.columns, "metric", output_column)
