"""Data-quality queries in DuckDB SQL."""

from funnelmart.queries.cleaning_sql import (
    clean_lines,
    day,
    filled,
    contains_any,
    classify_phone,
    label,
    parse_integer,
    trim,
)
from funnelmart.queries.funnel_sql import (
    WINDOW_START,
    WITH_MODEL,
    safe_divide,
    sum_or_zero,
)

# CTEs for the data-quality checks. They must follow the model CTEs.
CHECK_CTES = f"""
lead_months AS (
    SELECT strftime(lead_date, '%Y-%m') AS month, count(*) AS leads, max(day(lead_date))::INTEGER AS max_day,
        count(*) >= 5 AND max_day <= 12 AND month != '2027-01' AS suspect
    FROM chats WHERE lead_date IS NOT NULL GROUP BY 1
),
typed_sources AS (
    SELECT source, {label("source")} IN (SELECT {label('"alias"')} FROM source_aliases) AS is_known
    FROM chats WHERE {filled("source")}
),
needs_fix AS (
    SELECT row_seq, 'suspect_date' AS reason, date_raw, name, phone_raw FROM chats
    WHERE lead_date IS NULL OR year(lead_date) NOT IN (2026, 2027)
    UNION ALL SELECT row_seq, 'appt_before_lead', date_raw, name, phone_raw FROM chats
        WHERE {day("appt_date_raw")} < lead_date
),
lead_checks(check_name, status, value, out_of) AS (
    SELECT 'leads_not_empty', IF(count(*) = 0, 'FAIL', 'OK'), count(*), NULL::BIGINT FROM chats
    UNION ALL SELECT 'leads_before_window', 'WARN', count(*), NULL FROM chats WHERE lead_date < {WINDOW_START}
        HAVING count(*) > 0
    UNION ALL SELECT 'dates_out_of_range', IF(count(*) > 0, 'WARN', 'OK'), count(*), NULL
        FROM chats WHERE year(lead_date) NOT IN (2025, 2026, 2027)
    UNION ALL SELECT 'dates_unreadable', IF(count(*) > 0, 'WARN', 'OK'), count(*), NULL FROM chats
        WHERE lead_date IS NULL
    UNION ALL SELECT 'phones_invalid', IF(count(*) > 0, 'WARN', 'OK'), count(*), NULL
        FROM chats WHERE {classify_phone("phone_raw", "phone")} = 'invalid'
    UNION ALL SELECT 'phones_usable', 'OK', count(phone), count(*) FROM chats
    UNION ALL SELECT 'appt_before_lead', CASE WHEN n = 0 THEN 'OK' WHEN n * 20 >= whole THEN 'FAIL' ELSE 'WARN' END, n,
        whole
        FROM (SELECT count(*) FILTER (early) AS n, count(early) AS whole
            FROM (SELECT {day("appt_date_raw")} < lead_date AS early FROM chats))
    UNION ALL SELECT 'day_month_swap', IF(count(*) >= 2, 'FAIL', 'OK'), count(*), NULL FROM lead_months WHERE suspect
    UNION ALL SELECT 'sources_in_catalog', IF(count(*) FILTER (is_known) * 50 < count(*) * 49, 'WARN', 'OK'),
        count(*) FILTER (is_known), count(*) FROM typed_sources HAVING count(*) > 0
),
invoice_months AS (
    SELECT month, count(row_seq) AS lines,
        CASE WHEN count(row_seq) > 0 THEN 'present' WHEN month = '2025-12' THEN 'known_gap' ELSE 'missing' END AS state
    FROM (
        SELECT DISTINCT strftime(each_day, '%Y-%m') AS month
        FROM (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY)) AS each_day
            FROM lines)
    ) LEFT JOIN lines ON strftime(invoice_date, '%Y-%m') = month GROUP BY month
),
invoice_checks(check_name, status, value, out_of) AS (
    SELECT 'invoices_not_empty', IF(count(*) = 0, 'FAIL', 'OK'), count(*), NULL::BIGINT FROM lines
    UNION ALL SELECT 'invoice_months', IF(bool_and(state != 'missing'), 'OK', 'FAIL'),
        count(*) FILTER (state = 'missing'),
        count(*) FROM invoice_months
    UNION ALL SELECT 'invoice_freshness', IF(max(invoice_date) < DATE '2027-01-03', 'WARN', 'OK'),
        DATE '2027-01-06' - max(invoice_date), NULL FROM lines HAVING count(*) > 0
),
master_checks AS (
    SELECT check_name, IF(value != out_of OR value > most, 'FAIL', 'OK') AS status, value::BIGINT AS value, out_of
    FROM (VALUES
        ('invoices_conserved', (SELECT count(DISTINCT invoice_id) FROM master),
            (SELECT count(DISTINCT invoice_id) FROM window_lines), NULL),
        ('revenue_conserved', (SELECT {sum_or_zero("revenue")} FROM master), (SELECT {sum_or_zero("revenue")} FROM window_lines),
            NULL),
        ('funnel_unique', (
            SELECT coalesce(max(n), 0) FROM (
                SELECT greatest(sum(f_inbox), sum(f_phone), sum(f_booked), sum(f_ordered)) AS n
                FROM master WHERE phone IS NOT NULL GROUP BY phone)), NULL, 1),
        ('funnel_narrows', (
            SELECT IF(sum(f_phone) > sum(f_inbox), 1, 0) + IF(sum(f_booked) > sum(f_phone), 1, 0)
                + IF(sum(f_ordered) > sum(f_booked), 1, 0) FROM master), NULL, 0),
        ('segments_known', (SELECT count(*) FROM master WHERE segment IS NULL), NULL, 0)
    ) measured(check_name, value, out_of, most)
),
cost_findings(problem, subject, amount) AS (
    SELECT 'unknown_channel', channel, {sum_or_zero("cost")} FROM costs
        WHERE {label("channel")} NOT IN (SELECT upper(channel) FROM master) GROUP BY channel
    UNION ALL SELECT 'month_without_cost', month, {sum_or_zero("leads")} FROM lead_cohorts
        WHERE month NOT IN (SELECT month FROM costs) AND EXISTS (FROM costs) GROUP BY month
    UNION ALL SELECT 'no_costs', '', 0 WHERE NOT EXISTS (FROM costs)
),
dq_status AS (
    FROM lead_checks UNION ALL FROM invoice_checks UNION ALL FROM master_checks
    UNION ALL SELECT 'heartbeat', 'OK', NULL, NULL
    UNION ALL SELECT 'baseline', 'WARN', NULL, NULL
    UNION ALL SELECT 'lead_rows', 'OK', count(*), NULL FROM chats
    UNION ALL SELECT 'closed_revenue', 'OK', {sum_or_zero("revenue")}, NULL FROM lines WHERE invoice_date < DATE '2027-01-01'
    UNION ALL SELECT 'ad_costs', 'WARN', NULL, NULL WHERE NOT EXISTS (FROM costs)
    UNION ALL SELECT 'cost_channels', IF(count(*) > 0, 'WARN', 'OK'), count(*), NULL
        FROM cost_findings WHERE problem = 'unknown_channel' HAVING EXISTS (FROM costs)
    UNION ALL SELECT 'cost_months', IF(count(*) > 0, 'WARN', 'OK'), count(*), NULL
        FROM cost_findings WHERE problem = 'month_without_cost' HAVING EXISTS (FROM costs)
)"""

WITH_CHECKS = f"{WITH_MODEL}, {CHECK_CTES}"

# The quality report, excluding the free-text note column.
REPORT_VALUES = f"{WITH_CHECKS} SELECT * FROM dq_status"

LEAD_CHECKS = f"{WITH_CHECKS} SELECT * FROM lead_checks"

INVOICE_CHECKS = f"{WITH_CHECKS} SELECT * FROM invoice_checks"

MASTER_CHECKS = f"{WITH_CHECKS} SELECT * FROM master_checks"

COST_FINDINGS = f"{WITH_CHECKS} SELECT * FROM cost_findings"

ROWS_TO_FIX = f"{WITH_CHECKS} SELECT * FROM needs_fix"

LEAD_MONTHS = f"{WITH_CHECKS} SELECT * FROM lead_months"

INVOICE_MONTHS = f"{WITH_CHECKS} SELECT * FROM invoice_months"

REVENUE_DRIFT = f"""{WITH_MODEL}
SELECT *, {safe_divide("100 * abs(current_revenue - baseline_revenue)", "baseline_revenue")} AS drift_pct,
    IF(drift_pct > 1, 'FAIL', 'OK') AS status
FROM (
    SELECT cutoff + 4 AS baseline_day, cutoff,
        (SELECT {sum_or_zero("revenue")} FROM ({clean_lines("(FROM invoice_lines WHERE loaded_on <= cutoff + 4)")})
            WHERE invoice_date < cutoff) AS baseline_revenue,
        (SELECT {sum_or_zero("revenue")} FROM lines WHERE invoice_date < cutoff) AS current_revenue
    FROM (SELECT unnest(generate_series(DATE '2026-02-01', DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS cutoff)
)"""

BOOKED_WITHOUT_PHONE = f"""
SELECT row_seq, name, seller, {filled("appt_date_raw")} AS by_date,
    {contains_any("process_status", "ĐẶT HẸN|ĐÃ LÀM DV|DỜI LỊCH")} AS by_status
FROM leads WHERE NOT {filled("phone_raw")} AND (by_date OR by_status)"""

TOP_EARLY_DATES = f"""{WITH_MODEL}
SELECT row_number() OVER (ORDER BY count(*) DESC, lead_date)::INTEGER AS rank, lead_date, count(*) AS leads,
    (sum(count(*)) OVER ())::BIGINT AS early_leads
FROM chats WHERE lead_date < {WINDOW_START} GROUP BY lead_date QUALIFY rank <= 3"""

UNKNOWN_SOURCES = f"""{WITH_CHECKS}
SELECT row_number() OVER (ORDER BY source)::INTEGER AS rank, source, count(*) AS leads,
    (sum(count(*)) OVER ())::BIGINT AS unknown_leads
FROM typed_sources WHERE NOT is_known GROUP BY source QUALIFY rank <= 5"""

LEDGER_TOTALS = f"""
SELECT month, count(*) FILTER (nth = 1) AS invoices, {sum_or_zero(parse_integer("total_raw"), "nth = 1")} AS revenue,
    count(*) AS lines,
    max(loaded_on) AS last_loaded_on
FROM (
    SELECT *, row_number() OVER (PARTITION BY month, {trim("invoice_id")} ORDER BY row_seq) AS nth
    FROM (SELECT *, strftime({day("time_raw")}, '%Y-%m') AS month FROM invoice_lines WHERE {filled("invoice_id")})
    WHERE month IS NOT NULL
) GROUP BY month"""

MONTHLY_LEDGER = f"""
SELECT * EXCLUDE (lines),
    (lag(invoices, 1) OVER w + lag(invoices, 2) OVER w + lag(invoices, 3) OVER w) / 3 AS recent_mean,
    coalesce(invoices < recent_mean / 2, false) AS volume_drop
FROM ({LEDGER_TOTALS}) WINDOW w AS (ORDER BY month)"""

EMPTY_DAY_RUNS = f"""{WITH_MODEL}
SELECT min(quiet) AS first_day, max(quiet) AS last_day, count(*)::INTEGER AS days
FROM (
    SELECT quiet, quiet - row_number() OVER (ORDER BY quiet)::INTEGER AS run
    FROM (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS quiet
        FROM lines)
    WHERE quiet NOT IN (SELECT invoice_date FROM lines) AND quiet NOT BETWEEN DATE '2026-02-17' AND DATE '2026-02-20'
) GROUP BY run HAVING count(*) >= 3"""
