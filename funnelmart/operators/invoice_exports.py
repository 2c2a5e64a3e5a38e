"""Load point-of-sale exports into the invoice store.

Staff are told to export wide, overlapping date ranges in order to backfill gaps. A line may therefore arrive many
times, and deduplication keeps only its first occurrence.
"""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import (
    missing_day_ranges,
    month_of,
    months_from,
    parse_day,
)
from funnelmart.functions.numbers import amount_or_zero
from funnelmart.functions.text import trimmed
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.ledger import is_volume_drop
from funnelmart.operators.skew import get_first_row_per_key, join_lookup, semi_join
from funnelmart.schemas import INVOICE_FIELDS
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources.drop_folder import read_exports
from funnelmart.sources.export_files import IS_CSV, IS_TEMPORARY

LINE_KEY = {
    "invoice_id": trimmed("invoice_id"),
    "sku": f"coalesce({trimmed('sku')}, '')",
}
_IS_LINE = "record_no > 0 AND invoice_id != ''"


def parse_invoice_files(files: DataFrame, settings: Settings) -> DataFrame:
    """Parse the files in the ``invoices`` folder into named columns, trimming the line key and adding ``day``.

    Record 0 holds the file metadata: name, drop time, content hash, and any ``missing`` required columns.
    """
    records = read_exports(
        files.filter("folder = 'invoices'"),
        f"IF({IS_CSV} AND NOT {IS_TEMPORARY}, 'csv', NULL)",
        INVOICE_FIELDS,
        settings.invoice_header_aliases,
    )
    parsed = project(
        records, "*", **{name: f"cells[{i}]" for i, name in enumerate(INVOICE_FIELDS)}
    )
    null_checks = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in INVOICE_FIELDS
    )
    missing_expr = (
        f"IF(record_no = 0 AND cells IS NOT NULL, concat_ws(',', {null_checks}), NULL)"
    )
    return derive(
        parsed, **LINE_KEY, day=parse_day("time_raw"), missing=missing_expr
    ).drop("cells")


def validate_invoice_files(
    records: DataFrame, file_log: DataFrame | None = None
) -> DataFrame:
    """Return one row per file with its ``verdict``, plus ``rows_read`` and the date range for accepted files.

    A file is a ``duplicate`` if identical content was accepted earlier in this batch or in ``file_log``. ``flaws``
    flags encoding or quoting problems that may have corrupted or dropped records.
    """
    files = aggregate(
        records,
        ["file_id"],
        **{
            name: f"max({name})"
            for name in ("file_name", "dropped_at", "content_md5", "missing", "flaws")
        },
        records="max(record_no)",
        rows_read=f"count_if({_IS_LINE})",
        first_day=f"min(IF({_IS_LINE}, day, NULL))",
        last_day=f"max(IF({_IS_LINE}, day, NULL))",
    )
    verdict_expr = f"""CASE
        WHEN {IS_TEMPORARY} THEN 'skipped'
        WHEN NOT {IS_CSV} THEN 'not_csv'
        WHEN records = 0 THEN 'empty'
        WHEN missing != '' THEN 'missing_columns'
        WHEN rows_read = 0 THEN 'no_invoice_ids'
        WHEN first_day IS NULL THEN 'no_dates'
        ELSE 'accepted'
    END"""
    files = checkpoint(derive(files, verdict=verdict_expr))
    file_hashes = project(files, "content_md5", "verdict", "file_id")
    if file_log is not None:
        file_hashes = union_all(
            file_hashes, project(file_log, "content_md5", "verdict")
        )
    # Logged files take precedence: their file_id is null here, and null sorts first inside a struct.
    originals = aggregate(
        file_hashes.filter("verdict = 'accepted'"),
        ["content_md5"],
        original="min(struct(file_id)).file_id",
    )
    validated_files = derive(
        join_lookup(files, originals, "content_md5", spread_by="file_id"),
        verdict="IF(verdict = 'accepted' AND NOT original <=> file_id, 'duplicate', verdict)",
    )
    return project(
        validated_files,
        "file_id",
        "file_name",
        "dropped_at",
        "content_md5",
        "verdict",
        "flaws",
        missing="IF(verdict = 'missing_columns', missing, NULL)",
        **{
            name: f"IF(verdict = 'accepted', {name}, NULL)"
            for name in ("rows_read", "first_day", "last_day")
        },
    )


def get_accepted_lines(records: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Return the records with an invoice ID from accepted files, adding the file's drop date as ``loaded_on``."""
    lines = project(
        records.filter(_IS_LINE), "file_id", "record_no", *INVOICE_FIELDS, "day"
    )
    accepted_files = project(
        validated_files.filter("verdict = 'accepted'"),
        "file_id",
        loaded_on="date(dropped_at)",
    )
    return join_lookup(lines, accepted_files, "file_id", "inner", spread_by="record_no")


def with_line_keys(raw_lines: DataFrame) -> DataFrame:
    """Add ``invoice_key`` and ``sku_key``, the composite key that identifies an invoice line."""
    return derive(
        raw_lines, invoice_key=LINE_KEY["invoice_id"], sku_key=LINE_KEY["sku"]
    )


def find_new_invoice_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first record per invoice and SKU that is not already in ``stored``, with empty strings as null.

    Later files never update a stored line: the store records what was first reported. Both ``stored`` and the
    result have the key columns from :func:`with_line_keys`.
    """
    deduplicated = get_first_row_per_key(
        lines.drop("day"), list(LINE_KEY), "file_id, record_no"
    )
    deduplicated = derive(deduplicated, invoice_key="invoice_id", sku_key="sku")
    join_keys = ["invoice_key", "sku_key"]
    new_lines = deduplicated.join(
        stored.select(join_keys).distinct(), join_keys, "left_anti"
    )
    return derive(new_lines, **{name: f"nullif({name}, '')" for name in INVOICE_FIELDS})


def reconcile_with_store(lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Compare the latest exported version of each invoice from :func:`get_accepted_lines` with the stored version.

    Loads are append-only, so a corrected total or date never reaches the store and only shows up in this comparison.
    ``state`` is the first match among ``missing``, ``total_differs``, ``day_differs``, ``lines_differ`` and ``same``.
    """
    total_expr = f"{amount_or_zero('total_raw')} AS total"
    stored_lines = semi_join(derive(raw_lines, **LINE_KEY), lines, "invoice_id")
    combined = union_all(
        project(
            lines,
            *LINE_KEY,
            "file_id",
            export=f"struct(-file_id AS age, record_no, day, {total_expr})",
        ),
        project(
            stored_lines,
            *LINE_KEY,
            stored=f"struct(row_seq, {parse_day('time_raw')} AS day, {total_expr})",
        ),
    )
    # A SKU is in its invoice's latest file if and only if its max file_id equals the invoice's max file_id.
    min_exprs = {"export": "min(export)", "stored": "min(stored)"}
    skus = aggregate(combined, list(LINE_KEY), file_id="max(file_id)", **min_exprs)
    invoice_files = aggregate(
        skus,
        ["invoice_id", "file_id"],
        skus="count(*)",
        kept="count(stored)",
        **min_exprs,
    )
    invoices = aggregate(
        invoice_files,
        ["invoice_id"],
        missing_skus="max_by(skus - kept, file_id)",
        extra_skus="sum(kept) - max_by(kept, file_id)",
        file_id="max(file_id)",
        **min_exprs,
    )
    return project(
        invoices,
        "invoice_id",
        "file_id",
        state="""CASE
            WHEN stored IS NULL THEN 'missing'
            WHEN export.total != stored.total THEN 'total_differs'
            WHEN NOT export.day <=> stored.day THEN 'day_differs'
            WHEN missing_skus + extra_skus > 0 THEN 'lines_differ'
            ELSE 'same'
        END""",
        **{
            f"{side}_{name}": f"{side}.{name}"
            for name in ("day", "total")
            for side in min_exprs
        },
        difference="export.total - coalesce(stored.total, 0)",
        missing_skus="missing_skus",
        extra_skus="extra_skus",
    )


def find_invoice_file_warnings(
    lines: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Check each file from :func:`get_accepted_lines` for staleness, date gaps and low volume relative to ``ledger``.

    The collected arrays hold distinct days or months, so their size is bounded by the date range.
    """
    file_months = aggregate(
        lines.filter("day IS NOT NULL"),
        ["file_id", "loaded_on", f"{month_of('day')} AS month"],
        days="collect_set(day)",
        invoices="count(DISTINCT invoice_id)",
    )
    files = aggregate(
        file_months,
        ["file_id", "loaded_on"],
        days="flatten(collect_list(days))",
        months="collect_list(month)",
        last_month="max(month)",
        last_invoices="max_by(invoices, month)",
    )
    limits = settings.limits
    history = aggregate(
        ledger, months="sort_array(collect_list(struct(month, invoices)), false)"
    ).scalar()
    files = derive(
        files.withColumn("history", history),
        recent=f"slice(filter(history, past -> past.month < last_month), 1, {limits.volume_months}).invoices",
    )
    recent_sum = "aggregate(recent, 0L, (sum, invoices) -> sum + invoices)"
    recent_mean = f"IF(size(recent) = {limits.volume_months}, {recent_sum} / {limits.volume_months}, NULL)"
    date_gaps = missing_day_ranges("days", settings.holidays, limits.empty_run_days)
    return project(
        files,
        "file_id",
        age_days="datediff(loaded_on, array_max(days))",
        stale=f"age_days > {limits.export_age_days}",
        missing_months=f"array_join(array_except({months_from('array_min(days)', 'array_max(days)')}, months), ',')",
        empty_days=f"aggregate({date_gaps}, 0, (sum, run) -> sum + run.days)",
        low_volume=is_volume_drop("last_invoices", recent_mean, settings),
    )
