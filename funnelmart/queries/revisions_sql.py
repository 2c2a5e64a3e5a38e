"""DuckDB SQL versions of the submission queries. Order-dependent rules use recursive CTEs, one step per iteration."""

from funnelmart.queries.cleaning_sql import (
    build_cleaning_ctes,
    day,
    filled,
    contains_any,
    label,
    phone,
    trim,
)
from funnelmart.schemas import BUSINESS_FIELDS

_FIELDS = ", ".join(BUSINESS_FIELDS)
_BOOKED_STATUS_PATTERN = "ĐẶT HẸN|ĐÃ LÀM DV|DỜI LỊCH"
_ROW_IMAGE = (
    "json_object("
    + ", ".join(f"'{field}', coalesce({field}, '')" for field in BUSINESS_FIELDS)
    + ")::VARCHAR"
)
_EMPTY_ROW_IMAGE = (
    "json_object("
    + ", ".join(f"'{field}', ''" for field in BUSINESS_FIELDS)
    + ")::VARCHAR"
)


def _parse_iso_date(column: str) -> str:
    return rf"TRY_CAST(regexp_extract({trim(column)}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def _changed_fields(left: str, right: str) -> str:
    exprs = (
        f"IF(({left} ->> '{field}') != ({right} ->> '{field}'), '{field}', NULL)"
        for field in BUSINESS_FIELDS
    )
    return f"concat_ws(', ', {', '.join(exprs)})"


_REQUIRED_FIELD_ERRORS = ", ".join(
    f"IF({filled(field)}, NULL, 'REQUIRED:{field}')"
    for field in ("name", "source", "group_raw", "message_type", "chat_page")
)
_CATALOG_MISMATCH_ERRORS = ", ".join(
    f"""IF({filled(field)}
        AND {label(field)} NOT IN (SELECT {label("value")} FROM value_catalog WHERE field = '{field}'),
        'CATALOG_MISMATCH:{field}', NULL)"""
    for field in (
        "source",
        "group_raw",
        "message_type",
        "chat_page",
        "contact_status",
        "process_status",
        "no_phone_reason",
    )
)

# CTEs for the sync. They must come after the cleaning CTEs.
SYNC_CTES = f"""
corrected AS (
    SELECT s.* REPLACE (coalesce(canonical, s.source) AS source), {phone("phone_raw")} AS phone,
        {day("date_raw")} AS lead_date,
        {filled("appt_date_raw")} OR {filled("appt_time")} OR {contains_any(label("contact_status"), _BOOKED_STATUS_PATTERN)}
            OR {contains_any(label("process_status"), _BOOKED_STATUS_PATTERN)} AS booked
    FROM submissions s LEFT JOIN aliases ON alias_key = {label("s.source")}
),
validated AS (
    SELECT *, concat_ws(',', {_REQUIRED_FIELD_ERRORS},
        CASE WHEN {filled("phone_raw")} AND phone IS NULL THEN 'PHONE_INVALID'
            WHEN {filled("phone_raw")} AND {filled("no_phone_reason")} THEN 'PHONE_REASON_CONFLICT'
            WHEN NOT {filled("phone_raw")} AND NOT {filled("no_phone_reason")} THEN 'PHONE_OR_REASON_REQUIRED' END,
        {_CATALOG_MISMATCH_ERRORS},
        IF({_parse_iso_date("date_raw")} IS NULL, 'LEAD_DATE_INVALID', NULL),
        IF(booked AND phone IS NULL, 'PHONE_REQUIRED_FOR_APPOINTMENT', NULL),
        CASE WHEN booked AND {_parse_iso_date("appt_date_raw")} IS NULL THEN 'APPOINTMENT_DATE_REQUIRED'
            WHEN {_parse_iso_date("appt_date_raw")} < {_parse_iso_date("date_raw")} THEN 'APPOINTMENT_BEFORE_LEAD' END,
        IF(booked AND NOT regexp_full_match(coalesce({trim("appt_time")}, ''), '([01][0-9]|2[0-3]):[0-5][0-9]'),
            'APPOINTMENT_TIME_REQUIRED', NULL)) AS errors
    FROM corrected
),
registry AS (
    SELECT *, {label("active")} IN ('TRUE', '1', 'CÓ', 'YES') AS is_active FROM sellers WHERE {filled("seller_id")}
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY seller_id)
),
central AS (
    SELECT *, {_ROW_IMAGE} AS image FROM leads WHERE lead_id IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY lead_id)
),
central_days AS (SELECT row_seq, lead_id, {phone("phone_raw")} AS phone, {day("date_raw")} AS lead_date FROM leads),
current_rows AS (
    SELECT *, {_ROW_IMAGE} AS image FROM submissions QUALIFY row_seq = max(row_seq) OVER (PARTITION BY lead_id)
),
prepared AS (
    SELECT *, {_ROW_IMAGE} AS image, row_number() OVER (PARTITION BY lead_id ORDER BY row_seq) AS turn FROM (
        SELECT v.* REPLACE (r.name AS seller, coalesce(phone, phone_raw) AS phone_raw,
            coalesce(revision, 0) AS revision)
        FROM validated v JOIN registry r USING (seller_id) WHERE is_active AND status = 'READY'
    )
),
duplicates AS (
    SELECT *, NOT {filled("duplicate_reason")} AS blocked FROM (
        SELECT row_seq, lead_id, phone, lead_date, duplicate_reason,
            (SELECT min(c.row_seq) FROM central_days c
                WHERE c.phone = p.phone AND c.lead_date = p.lead_date AND c.lead_id IS DISTINCT FROM p.lead_id)
                    AS central_seq,
            (SELECT min(e.row_seq) FROM prepared e
                WHERE e.errors = '' AND e.phone = p.phone AND e.lead_date = p.lead_date
                AND e.lead_id != p.lead_id AND e.row_seq < p.row_seq) AS earlier_seq
        FROM prepared p WHERE errors = ''
    ) WHERE central_seq IS NOT NULL OR earlier_seq IS NOT NULL
),
screened AS MATERIALIZED (
    SELECT p.* REPLACE (IF(blocked, 'DUPLICATE_REASON_REQUIRED', errors) AS errors)
    FROM prepared p LEFT JOIN duplicates USING (row_seq)
),
turns(lead_id, turn, action, image_before, image_after, central_revision) AS (
    SELECT lead_id, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, image, IF(image IS NULL, NULL, coalesce(revision, 0))
    FROM (SELECT DISTINCT lead_id FROM screened) LEFT JOIN central USING (lead_id)
    UNION ALL
    SELECT s.lead_id, s.turn,
        CASE WHEN errors != '' THEN 'REJECT' WHEN t.image_after IS NULL THEN 'APPEND'
            WHEN {filled("base_checksum")} AND base_checksum != md5(t.image_after) THEN 'CONFLICT'
            WHEN revision <= t.central_revision THEN 'IGNORE' ELSE 'UPDATE' END AS taken,
        t.image_after, IF(taken IN ('APPEND', 'UPDATE'), image, t.image_after),
        IF(taken IN ('APPEND', 'UPDATE'), revision, t.central_revision)
    FROM turns t JOIN screened s ON s.lead_id = t.lead_id AND s.turn = t.turn + 1
),
decisions AS (SELECT * FROM screened JOIN turns USING (lead_id, turn)),
final_versions AS (
    SELECT *, min(row_seq) OVER (PARTITION BY lead_id) AS first_seq FROM decisions WHERE action IN ('APPEND', 'UPDATE')
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY lead_id)
),
synced_leads AS (
    SELECT row_seq, 'leads' AS origin, row_seq AS origin_seq, {_FIELDS}, lead_id, revision, batch_id, submitted_at,
        seller_id
    FROM leads WHERE row_seq NOT IN (SELECT c.row_seq FROM central c JOIN final_versions USING (lead_id))
    UNION ALL
    SELECT coalesce(c.row_seq, first_seq + (SELECT coalesce(max(row_seq), 0) FROM leads)), 'submissions', f.row_seq,
        {", ".join(f"coalesce(f.{field}, '')" for field in BUSINESS_FIELDS)},
        lead_id, f.revision, coalesce(f.batch_id, ''), coalesce(f.submitted_at, f.updated_at), f.seller_id
    FROM final_versions f LEFT JOIN central c USING (lead_id)
),
conflicts AS (
    SELECT s.*, c.image AS central_image, coalesce(c.revision, 0) AS central_revision,
        (SELECT last(event_type ORDER BY event_at, event_id) FROM lead_events e
            WHERE e.lead_id = s.lead_id AND event_type IN ('use_seller', 'keep_central') AND event_at >= updated_at)
                AS choice
    FROM current_rows s JOIN central c USING (lead_id) WHERE status = 'CONFLICT'
),
observed_sellers AS (
    SELECT name FROM (SELECT {trim("unnest(string_split(seller, ','))")} AS name FROM leads) WHERE name != ''
    UNION SELECT 'Lễ Tân' UNION SELECT 'CSKH'
)"""

WITH_SYNC = f"WITH RECURSIVE {build_cleaning_ctes()}, {SYNC_CTES}"

VALIDATION_ERRORS = f"{WITH_SYNC} SELECT row_seq, errors = '' AS ok, errors, phone, source FROM validated"

SAME_DAY_DUPLICATES = f"{WITH_SYNC} SELECT * EXCLUDE (duplicate_reason) FROM duplicates"

CENTRAL_EDITS = f"""{WITH_SYNC}
SELECT lead_id, md5(c.image) AS central_checksum, {filled("base_checksum")} AND base_checksum != md5(c.image) AS edited,
    {_changed_fields("c.image", "s.image")} AS changed_fields
FROM central c
JOIN (SELECT *, {_ROW_IMAGE} AS image FROM submissions QUALIFY row_seq = min(row_seq) OVER (PARTITION BY lead_id)) s
    USING (lead_id)"""

DECISIONS = f"""{WITH_SYNC}
SELECT row_seq, lead_id, action, central_revision, md5(image_after) AS central_checksum FROM decisions"""

SYNCED_LEADS = f"{WITH_SYNC} SELECT * EXCLUDE (row_seq) FROM synced_leads"

AUDIT_LOG = f"""{WITH_SYNC}
SELECT row_seq, lead_id, seller_id, action, central_revision AS revision,
    {_changed_fields("before_json", "image_after")} AS changed_fields, before_json, image_after AS after_json,
    coalesce(md5(image_before), '') AS checksum_before, md5(image_after) AS checksum_after
FROM (SELECT *, coalesce(image_before, {_EMPTY_ROW_IMAGE}) AS before_json FROM decisions
    WHERE action IN ('APPEND', 'UPDATE', 'IGNORE'))"""

SELLER_HISTORY = f"""{WITH_SYNC}
SELECT seller_id, lead_id, row_seq, revision, coalesce(batch_id, '') AS batch_id, action,
    {_changed_fields("before_json", "image_after")} AS changed_fields,
    CASE action WHEN 'REJECT' THEN 'ERROR' WHEN 'CONFLICT' THEN 'CONFLICT' ELSE 'IMPORTED' END AS status,
    coalesce(submitted_at, updated_at) AS happened_at
FROM (SELECT *, coalesce(image_before, {_EMPTY_ROW_IMAGE}) AS before_json FROM decisions)"""

ERROR_QUEUE = f"""{WITH_SYNC}
SELECT row_seq, unnest(string_split(IF(action = 'CONFLICT', action, errors), ',')) AS error, lead_id, seller_id,
    IF(resolved_by IS NOT NULL OR lead_id IN (SELECT lead_id FROM conflicts WHERE choice = 'keep_central'), 'RESOLVED',
        'OPEN')
        AS status,
    resolved_by
FROM (
    SELECT *, min(IF(action IN ('APPEND', 'UPDATE', 'IGNORE'), row_seq, NULL))
        OVER (PARTITION BY lead_id ORDER BY row_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS resolved_by
    FROM decisions
) WHERE action IN ('REJECT', 'CONFLICT')"""

SELLER_STATUS = f"""{WITH_SYNC},
per_seller AS (
    SELECT 'seller' AS level, seller_id, 1::BIGINT AS registered, is_active::BIGINT AS active,
        (is_active AND {filled("last_error")})::BIGINT AS failing, count(action) AS handled,
        count(*) FILTER (action IN ('APPEND', 'UPDATE')) AS applied, count(*) FILTER (action = 'CONFLICT') AS conflicts,
        count(*) FILTER (action = 'REJECT') AS rejected, last_sync, last_error
    FROM registry LEFT JOIN decisions USING (seller_id) GROUP BY seller_id, is_active, last_sync, last_error
)
FROM per_seller UNION ALL
SELECT 'total', 'TOTAL', coalesce(sum(COLUMNS(* EXCLUDE (level, seller_id, last_sync, last_error))), 0)::BIGINT, NULL,
    NULL
FROM per_seller"""

# The submitted drafts, excluding their new batch IDs, which are non-deterministic.
SUBMITTED_DRAFTS = f"""{WITH_SYNC}
SELECT lead_id, seller_id, IF(found = '', 'READY', 'ERROR') AS status,
    IF(found = '', greatest(coalesce(revision, 0), coalesce(synced_revision, 0)) + 1, revision) AS revision,
    IF(found = '', coalesce(phone, phone_raw), phone_raw) AS phone_raw, source, found AS errors
FROM (
    SELECT *, IF(errors = '' AND NOT {filled("duplicate_reason")} AND EXISTS (
        FROM central_days c WHERE c.phone = v.phone AND c.lead_date = v.lead_date AND c.lead_id IS DISTINCT
        FROM v.lead_id
    ), 'DUPLICATE_REASON_REQUIRED', errors) AS found
    FROM validated v WHERE status IN ('DRAFT', 'ERROR') AND row_seq IN (SELECT row_seq FROM current_rows)
)"""

_RESOLVED_FIELDS = ", ".join(
    f"IF(choice = 'keep_central', central_image ->> '{field}', {field}) AS {field}"
    for field in BUSINESS_FIELDS
)

RESOLVED_CONFLICTS = f"""{WITH_SYNC}
SELECT lead_id, choice,
    CASE choice WHEN 'use_seller' THEN 'READY' WHEN 'keep_central' THEN 'IMPORTED' ELSE status END AS status,
    CASE choice WHEN 'use_seller' THEN greatest(coalesce(revision, 0), central_revision + 1)
        WHEN 'keep_central' THEN central_revision ELSE revision END AS revision,
    IF(choice = 'keep_central', central_revision, synced_revision) AS synced_revision,
    IF(choice IS NULL, base_checksum, md5(central_image)) AS base_checksum,
    {_changed_fields("image", "central_image")} AS changed_fields,
    {_RESOLVED_FIELDS}
FROM conflicts"""

CLOSED_LEADS = f"""{WITH_SYNC}
SELECT lead_id, seller_id, IF(c.status = 'IMPORTED', 'CLOSED', c.status) AS status,
    IF(c.status IN ('IMPORTED', 'CLOSED'), '', 'CLOSE_BEFORE_IMPORT') AS error, false AS close_action,
    IF(c.status = 'IMPORTED', TIMESTAMP '2027-01-06 06:15:00', updated_at) AS updated_at
FROM current_rows c WHERE c.close_action"""

ACKNOWLEDGED_ROWS = f"""{WITH_SYNC},
answers AS (SELECT *, action IN ('APPEND', 'UPDATE') AS applied, applied OR action = 'IGNORE' AS taken FROM decisions)
SELECT row_seq, s.lead_id, s.seller_id, action,
    CASE WHEN taken THEN 'IMPORTED' WHEN action = 'REJECT' THEN 'ERROR' ELSE coalesce(action, s.status) END AS status,
    IF(action = 'CONFLICT', action, coalesce(errors, s.error)) AS error,
    IF(action = 'IGNORE', central_revision, s.revision) AS revision,
    IF(taken, central_revision, s.synced_revision) AS synced_revision,
    IF(taken, md5(image_after), s.base_checksum) AS base_checksum,
    IF(applied, TIMESTAMP '2027-01-06 06:00:00', s.imported_at) AS imported_at,
    {", ".join(f"IF(applied, a.{field}, s.{field}) AS {field}" for field in ("seller", "source", "phone_raw"))}
FROM submissions s LEFT JOIN answers a USING (row_seq)"""

REOPENED_LEADS = f"""{WITH_SYNC}
SELECT lead_id, seller_id, asked IS NOT NULL AS reopened, c.status AS status_before,
    IF(reopened, 'IMPORTED', c.status) AS status, IF(reopened, '', c.error) AS error,
    revision, synced_revision, base_checksum, coalesce(asked, c.updated_at) AS updated_at
FROM (
    SELECT *, (SELECT max(event_at) FROM lead_events e
        WHERE e.lead_id = s.lead_id AND event_type = 'reopen' AND event_at >= updated_at) AS asked
    FROM current_rows s
) c"""

WORKLIST = f"""{WITH_SYNC}
SELECT lead_id, seller_id, status, error, name, phone_raw, process_status, appt_date_raw, appt_time, updated_at
FROM current_rows
WHERE created_at::DATE = DATE '2027-01-06' OR updated_at::DATE = DATE '2027-01-06'
    OR status IN ('DRAFT', 'READY', 'ERROR', 'CONFLICT')"""

LEAD_STATUSES = """
WITH RECURSIVE log AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY event_at, event_id) AS turn
    FROM (SELECT DISTINCT lead_id, event_id, event_at, event_type AS kind FROM lead_events)
),
turns(lead_id, events, moved, status, revision, refused) AS (
    SELECT DISTINCT lead_id, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, 0, 0::BIGINT FROM log
    UNION ALL
    SELECT t.lead_id, turn,
        CASE WHEN t.status IS NULL THEN IF(kind = 'create', 'DRAFT', NULL)
            WHEN kind = 'reopen' THEN 'IMPORTED'
            WHEN t.status = 'CLOSED' THEN NULL
            WHEN kind = 'edit' THEN 'DRAFT'
            WHEN t.status IN ('DRAFT', 'ERROR') THEN CASE kind WHEN 'submit_ok' THEN 'READY'
                WHEN 'submit_error' THEN 'ERROR' END
            WHEN t.status = 'READY' THEN CASE kind
                WHEN 'ingest_ok' THEN 'IMPORTED' WHEN 'ingest_error' THEN 'ERROR'
                    WHEN 'ingest_conflict' THEN 'CONFLICT' END
            WHEN t.status = 'CONFLICT' THEN CASE kind WHEN 'use_seller' THEN 'READY'
                WHEN 'keep_central' THEN 'IMPORTED' END
            WHEN kind = 'close' THEN 'CLOSED' END AS target,
        coalesce(target, t.status), t.revision + IF(kind = 'submit_ok' AND target = 'READY', 1, 0),
        t.refused + IF(target IS NULL, 1, 0)
    FROM turns t JOIN log ON log.lead_id = t.lead_id AND turn = t.events + 1
)
SELECT lead_id, status, revision, events, refused FROM turns QUALIFY events = max(events) OVER (PARTITION BY lead_id)"""

NEW_SELLERS = f"""{WITH_SYNC}
SELECT name, trim(regexp_replace(replace(lower(strip_accents(name)), 'đ', 'd'), '[^a-z0-9]+', '_', 'g'), '_')
    AS seller_id,
    false AS active
FROM observed_sellers o WHERE NOT EXISTS (FROM sellers s WHERE {trim("s.name")} = o.name)"""

REBUILT_CATALOG = f"""{WITH_SYNC},
statuses AS (
    SELECT * FROM unnest(['Nhắn Qua Zalo', 'CẦN GỌI LẠI', 'KHÁCH CHỈ NT', 'CHỜ TRẢ LỜI', 'KHÔNG TƯƠNG TÁC',
        'BẤM QC TỰ ĐỘNG',
        'GẤP', 'Ứng tuyển', 'ĐẶT HẸN', 'ĐÃ LÀM DV', 'DỜI LỊCH']) WITH ORDINALITY listed(value, place)
)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY row_seq)::INTEGER AS position, {trim("value")} AS value
FROM value_catalog
WHERE field IN ('source', 'group_raw', 'no_phone_reason', 'channel', 'message_type', 'chat_page') AND {filled("value")}
UNION ALL SELECT unnest(['contact_status', 'process_status']), place::INTEGER, value FROM statuses
UNION ALL SELECT 'seller', row_number() OVER (ORDER BY name)::INTEGER, name FROM observed_sellers"""
