"""DuckDB SQL for the cleaning queries, over views named after the raw tables, plus shared SQL fragments."""

from funnelmart.schemas import BUSINESS_FIELDS, LEADS

_WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def filled(text: str) -> str:
    return f"(NOT regexp_full_match(coalesce({text}, ''), '{_WHITESPACE_PATTERN}*'))"


def label(text: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({text}, ''), '{_WHITESPACE_PATTERN}+', ' ', 'g')))"


def name(text: str) -> str:
    return f"nullif(lower(trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))), '')"


def contains_any(text: str, keywords: str) -> str:
    """Build a predicate that checks whether the upper-cased text contains any of the ``|``-separated keywords."""
    return f"coalesce(regexp_matches(upper({text}), '{keywords}'), false)"


def phone(text: str) -> str:
    digits = f"regexp_replace(regexp_replace(split_part({text}, '.', 1), '[^0-9]', '', 'g'), '^00', '')"
    return f"""list_transform([{digits}], lambda d: coalesce(
        list_filter(
            [IF(d LIKE '84%' AND length(d) = 11, '0' || d[3:], NULL), d, IF(length(d) = 9, '0' || d, NULL)],
            lambda candidate: regexp_full_match(candidate, '0[35789][0-9]{{8}}|02[0-9]{{8,9}}'))[1],
        IF(length(d) BETWEEN 10 AND 15, '+' || d, NULL)))[1]"""


def classify_phone(text: str, key: str) -> str:
    has_digits = f"regexp_matches(split_part({text}, '.', 1), '[0-9]')"
    return f"""CASE WHEN {key} LIKE '0%' THEN 'vn' WHEN {key} LIKE '+%' THEN 'intl'
        WHEN {has_digits} THEN 'invalid' ELSE 'empty' END"""


def day(text: str) -> str:
    return rf"""list_transform([regexp_extract({trim(text)}, '^[^ T]*')], lambda t: TRY_CAST(CASE
        WHEN contains(t, '0000') THEN NULL
        WHEN regexp_full_match(t, '\d{{4}}-\d\d?-\d\d?') THEN t
        WHEN regexp_full_match(t, '\d\d?[/.-]\d\d?[/.-]\d{{4}}')
            THEN regexp_replace(t, '(\d+)\D(\d+)\D(\d+)', '\3-\2-\1')
        WHEN regexp_full_match(t, '\d\d?[/.-]\d\d?[/.-]\d\d')
            THEN regexp_replace(t, '(\d+)\D(\d+)\D(\d+)', '20\3-\2-\1')
    END AS DATE))[1]"""


def is_yearless_date(text: str) -> str:
    return rf"coalesce(regexp_full_match({trim(text)}, '\d\d?{_WHITESPACE_PATTERN}*[/-]{_WHITESPACE_PATTERN}*\d\d?'), false)"


def parse_booking_date(text: str, anchor_date: str) -> str:
    day_no, month_no = (
        rf"TRY_CAST(regexp_extract_all({text}, '\d+')[{index}] AS INTEGER)"
        for index in (1, 2)
    )
    same_year, next_year = (
        f"TRY(make_date(year({anchor_date}) + {offset}, {month_no}, {day_no}))"
        for offset in (0, 1)
    )
    return f"""CASE WHEN NOT {is_yearless_date(text)} THEN {day(text)}
        WHEN {same_year} >= {anchor_date} THEN {same_year} WHEN {same_year} < {anchor_date} THEN {next_year} END"""


def month(text: str) -> str:
    return rf"""list_transform([{trim(text)}], lambda m: strftime(CASE
        WHEN regexp_full_match(m, '\d{{4}}[/-]\d\d?')
            THEN TRY_CAST(regexp_replace(m, '(\d+)\D(\d+)', '\1-\2-1') AS DATE)
        WHEN regexp_full_match(m, '\d\d?[/-]\d{{4}}')
            THEN TRY_CAST(regexp_replace(m, '(\d+)\D(\d+)', '\2-\1-1') AS DATE)
        ELSE {day("m")}
    END, '%Y-%m'))[1]"""


def parse_integer(text: str) -> str:
    stripped = trim(f"regexp_replace({text}, '[.,]', '', 'g')")
    return (
        f"TRY_CAST(nullif(regexp_extract({stripped}, '^[+-]?[0-9]+$'), '') AS BIGINT)"
    )


def classify_channel(source: str = "source") -> str:
    rules = {
        "Tiktok": "TIKTOK",
        "Facebook": "FANPAGE|FACEBOOK",
        "Instagram": "INSTGRAM|INSTAGRAM",
        "Hotline/Zalo": "HOTLINE|ZALO",
        "returning": "KHÁCH CŨ|DATA CŨ|FILE CŨ",
        "referral": "GIỚI THIỆU",
    }
    branches = (
        f"WHEN {contains_any('chat_page', keywords)} OR {contains_any(source, keywords)} THEN '{channel}'"
        for channel, keywords in rules.items()
    )
    return f"CASE {' '.join(branches)} ELSE 'other' END"


def clean_lines(raw_table: str) -> str:
    return f"""
    SELECT *, IF(is_first_line, coalesce({parse_integer("total_raw")}, 0), 0) AS revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY sku NULLS LAST, row_seq) = 1 AS is_first_line
        FROM (SELECT *, {day("time_raw")} AS invoice_date, {phone("phone_raw")} AS phone FROM {raw_table})
        WHERE invoice_date >= DATE '2025-11-01'
    )"""


def build_cleaning_ctes(
    leads: str = "leads", invoice_lines: str = "invoice_lines", backfill: bool = False
) -> str:
    """Build the CTEs for the cleaned tables, mainly ``chats``, ``lines`` and ``costs``."""
    return f"""
    typed_chats AS (
        SELECT *, {phone("phone_raw")} AS phone, {classify_channel()} AS channel,
            IF({filled("date_raw")}, {day("date_raw")}, DATE '2026-01-01') AS lead_date
        FROM {leads} WHERE {" OR ".join(f"{column} IS NOT NULL" for column in list(LEADS.columns)[1:])}
    ),
    known_contacts AS (
        SELECT phone, row_seq, name, {name("name")} AS name_key, page
        FROM (SELECT *, {phone("phone_raw")} AS phone FROM contacts) WHERE phone IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY phone ORDER BY row_seq) = 1
    ),
    name_matches AS (
        SELECT row_seq, found, CASE
            WHEN name_key IS NULL THEN 'not_found'
            WHEN count(*) OVER (PARTITION BY name_key) > 1 THEN 'repeated_in_leads'
            WHEN namesakes > 1 THEN 'repeated_in_contacts'
            WHEN namesakes IS NULL THEN 'not_found'
            ELSE 'filled' END AS outcome
        FROM (SELECT row_seq, {name("name")} AS name_key FROM typed_chats WHERE phone IS NULL)
        LEFT JOIN (SELECT name_key, count(*) AS namesakes, min(phone) AS found FROM known_contacts GROUP BY 1)
            USING (name_key)
    ),
    filled_chats AS (
        SELECT t.* REPLACE (coalesce(t.phone, m.found) AS phone), m.found IS NOT NULL AS filled
        FROM typed_chats t LEFT JOIN name_matches m ON m.row_seq = t.row_seq AND m.outcome = 'filled'
    ),
    chats AS (SELECT * FROM {"filled_chats" if backfill else "typed_chats"}),
    lines AS ({clean_lines(invoice_lines)}),
    costs AS (
        SELECT * FROM (
            SELECT row_seq, {month("a.month")} AS month, {trim("a.channel")} AS channel, coalesce(a.ad_id, '') AS ad_id,
                {parse_integer("a.cost")} AS cost
            FROM ad_costs a
        ) WHERE month IS NOT NULL AND channel != '' AND cost > 0
    ),
    aliases AS (
        SELECT {label('"alias"')} AS alias_key, arg_max({trim("canonical")}, row_seq) AS canonical
        FROM source_aliases WHERE {filled('"alias"')} AND {filled("canonical")} GROUP BY 1
    )"""


def _cells(**columns: str) -> str:
    selects = (
        f"SELECT '{table}' AS table_name, row_seq, {column} AS cell FROM {table}"
        for table, column in columns.items()
    )
    return f"({' UNION ALL '.join(selects)})"


_WITH_CLEANED = f"WITH {build_cleaning_ctes()}"

CLEAN_LEADS = f"""{_WITH_CLEANED}
SELECT row_seq, phone, {classify_phone("phone_raw", "phone")} AS phone_kind, lead_date,
    NOT {filled("date_raw")} AS date_defaulted,
    coalesce(year(lead_date) NOT IN (2025, 2026, 2027), false) AS out_of_range, name, source
FROM chats"""

CLEAN_INVOICE_LINES = f"""{_WITH_CLEANED}
SELECT row_seq, invoice_id, invoice_date, phone, customer_code, sku, item_name, is_first_line, revenue FROM lines"""

CLEAN_AD_COSTS = f"{_WITH_CLEANED} SELECT * FROM costs"

CLEAN_CONTACTS = f"{_WITH_CLEANED} SELECT * FROM known_contacts"

PHONE_KEYS = f"""
SELECT table_name, row_seq, phone, {classify_phone("cell", "phone")} AS phone_kind
FROM (
    SELECT *, {phone("cell")} AS phone
    FROM {_cells(leads="phone_raw", appointments="phone_raw", invoice_lines="phone_raw", contacts="phone_raw")}
)"""

PARSED_DAYS = f"""
SELECT table_name, row_seq, {day("cell")} AS day
FROM {_cells(leads="date_raw", appointments="appt_date_raw", invoice_lines="time_raw")}"""

PARSED_MONTHS = f"SELECT row_seq, cell AS typed, {month('cell')} AS month FROM {_cells(ad_costs='month')}"

PARSED_AMOUNTS = f"""
SELECT table_name, row_seq, coalesce({parse_integer("cell")}, 0) AS amount, {parse_integer("cell")} IS NOT NULL AS readable
FROM {_cells(invoice_lines="total_raw", ad_costs="cost")}"""

BOOKING_DAYS = f"""{_WITH_CLEANED}
SELECT row_seq, lead_date, {is_yearless_date("appt_date_raw")} AS yearless, {parse_booking_date("appt_date_raw", "lead_date")} AS appt_date
FROM chats WHERE {filled("appt_date_raw")}"""

CORRECTED_SOURCES = f"""{_WITH_CLEANED}
SELECT row_seq, {label("l.source")} AS source_key, coalesce(canonical, l.source) AS source,
    canonical IS NOT NULL AS matched
FROM leads l LEFT JOIN aliases ON alias_key = {label("l.source")}"""

LEAD_CHANNELS = f"{_WITH_CLEANED} SELECT row_seq, channel FROM chats"

BACKFILLED_PHONES = f"""{_WITH_CLEANED}
SELECT row_seq, phone, {classify_phone("phone_raw", "phone")} AS phone_kind, filled FROM filled_chats"""

BACKFILL_COUNTS = f"""{_WITH_CLEANED}
SELECT (SELECT count(*) FROM known_contacts) AS contacts, count(*) AS phoneless,
    count(*) FILTER (outcome = 'filled') AS filled,
    count(*) FILTER (outcome = 'repeated_in_leads') AS repeated_in_leads,
    count(*) FILTER (outcome = 'repeated_in_contacts') AS repeated_in_contacts,
    count(*) FILTER (outcome = 'not_found') AS not_found,
    coalesce(round_even(1000 * filled / nullif(phoneless, 0), 0) / 10, 0) AS fill_pct
FROM name_matches"""

_REMARK_COLUMNS = ("detail_note", "outcome", "purchased", "specialist")
_NOTES = ", ".join(
    f"IF({filled(remark)}, '{remark}: ' || {trim(remark)}, NULL)"
    for remark in _REMARK_COLUMNS
)
_MIGRATED_FIELDS = {field: f"o.{field}" for field in BUSINESS_FIELDS} | {
    "date_raw": "coalesce(chat_day::VARCHAR, o.date_raw)",
    "no_phone_reason": "NULL::VARCHAR",
    "process_status": "status_2",
    "seller": "status_3",
    "appt_date_raw": f"({parse_booking_date('o.appt_date_raw', 'chat_day')})::VARCHAR",
    "notes": f"concat_ws(' | ', {_NOTES})",
}

MIGRATED_LEADS = f"""
SELECT * FROM (
    SELECT row_seq, {", ".join(f"nullif({value}, '') AS {field}" for field, value in _MIGRATED_FIELDS.items())}
    FROM (SELECT *, {day("date_raw")} AS chat_day FROM legacy_leads) o
) WHERE coalesce({", ".join(BUSINESS_FIELDS)}) IS NOT NULL"""

_SHARED_METRIC_CONDITIONS = {
    "rows": "true",
    "usable_phones": f"{phone('phone_raw')} IS NOT NULL",
    "readable_appointments": f"{day('appt_date_raw')} IS NOT NULL",
    "named_without_date": "name != '' AND coalesce(date_raw, '') = ''",
    **{
        column: f"{column} != ''"
        for column in ("contact_status", "customer_info", "seller")
    },
}
_METRICS = [
    *(
        f"('{metric}', (SELECT count(*) FROM before WHERE {condition}), (SELECT count(*) FROM migrated WHERE {condition}))"
        for metric, condition in _SHARED_METRIC_CONDITIONS.items()
    ),
    *(
        f"('{column}', (SELECT count(*) FROM before WHERE {column} != ''), NULL)"
        for column in (
            "marker",
            "status_1",
            "loss_reason",
            "revenue_raw",
            *_REMARK_COLUMNS,
        )
    ),
]

MIGRATION_COUNTS = f"""
WITH before AS (SELECT *, status_3 AS seller FROM legacy_leads), migrated AS ({MIGRATED_LEADS})
SELECT * FROM (VALUES {", ".join(_METRICS)}) counts(metric, old_count, new_count)"""
