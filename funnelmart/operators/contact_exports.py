"""Load chat tool exports into the contact store, which keeps the first record for each phone number."""

from pyspark.sql import DataFrame

from funnelmart.functions.phones import phone_key
from funnelmart.operators.frames import aggregate, derive, project
from funnelmart.operators.skew import get_first_row_per_key, join_lookup
from funnelmart.settings import Settings
from funnelmart.sources.drop_folder import read_exports
from funnelmart.sources.export_files import FORMAT_FROM_FILE_NAME, IS_TEMPORARY

CONTACT_DETAIL_COLUMNS = ("name", "page", "contact_date")


def parse_contact_files(files: DataFrame, settings: Settings) -> DataFrame:
    """Parse the files in the ``contacts`` folder, mapping headers to store columns via ``settings.contact_headers``.

    Record 0 holds the file metadata: name, drop time, and the ``readable`` and ``has_phones`` flags.
    """
    headers = {
        column: header.strip()
        for column, header in settings.contact_headers.items()
        if header and header.strip()
    }
    if "phone_raw" not in headers:
        raise ValueError(
            "contact_headers must name the export's phone column, under phone_raw"
        )
    records = read_exports(
        files.filter("folder = 'contacts'"),
        FORMAT_FROM_FILE_NAME,
        list(headers.values()),
    )
    cell_exprs = {column: f"cells[{i}]" for i, column in enumerate(headers)}
    return project(
        records,
        "file_id",
        "record_no",
        "file_name",
        "dropped_at",
        "flaws",
        readable="cells IS NOT NULL",
        has_phones=f"{cell_exprs['phone_raw']} IS NOT NULL",
        phone=f"IF(record_no > 0, {phone_key(cell_exprs['phone_raw'])}, NULL)",
        **{
            column: f"coalesce({cell_exprs.get(column, 'NULL')}, '')"
            for column in CONTACT_DETAIL_COLUMNS
        },
    )


def validate_contact_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict``, plus ``rows_read`` and ``rows_unusable`` for accepted files."""
    file_stats = aggregate(
        records,
        ["file_id"],
        **{
            name: f"min({name})"
            for name in ("file_name", "dropped_at", "flaws", "readable", "has_phones")
        },
        records="max(record_no)",
        phones="count(phone)",
    )
    return project(
        file_stats,
        "file_id",
        "file_name",
        "dropped_at",
        "flaws",
        verdict=f"""CASE
            WHEN {IS_TEMPORARY} THEN 'skipped'
            WHEN NOT readable THEN 'unreadable'
            WHEN records = 0 THEN 'empty'
            WHEN NOT has_phones THEN 'missing_columns'
            ELSE 'accepted'
        END""",
        rows_read="IF(verdict = 'accepted', bigint(records), NULL)",
        rows_unusable="rows_read - phones",
    )


def find_new_contacts(
    records: DataFrame, validated_files: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the first record per phone from accepted files, with ``loaded_on``, excluding phones in ``stored``."""
    contacts = project(
        records.filter("phone IS NOT NULL"),
        "phone",
        *CONTACT_DETAIL_COLUMNS,
        "file_id",
        "record_no",
    )
    accepted_files = project(
        validated_files.filter("verdict = 'accepted'"),
        "file_id",
        loaded_on="date(dropped_at)",
    )
    deduplicated = get_first_row_per_key(
        join_lookup(
            contacts, accepted_files, "file_id", "inner", spread_by="record_no"
        ),
        ["phone"],
        "file_id, record_no",
    )
    return derive(
        deduplicated.join(stored.select("phone").distinct(), "phone", "left_anti"),
        phone_raw="phone",
    )
