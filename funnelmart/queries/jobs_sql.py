"""Expected outputs of the end-to-end jobs, in DuckDB SQL."""

from funnelmart.queries.cleaning_sql import build_cleaning_ctes
from funnelmart.queries.funnel_sql import MODEL_CTES, WITH_MODEL, sum_or_zero
from funnelmart.queries.quality_sql import WITH_CHECKS

WRITTEN_TABLES = f"""{WITH_CHECKS}
SELECT *, table_name IN ('dq_status', 'needs_fix') OR NOT EXISTS (FROM dq_status WHERE status = 'FAIL') AS published
FROM (
    SELECT 'master' AS table_name, count(*) AS row_count, {sum_or_zero("revenue")} AS revenue FROM master
    UNION ALL SELECT 'customer_dim', count(*), {sum_or_zero("total_revenue")} FROM customer_dim
    UNION ALL SELECT 'entry_offer_funnel', count(*), NULL FROM entry_offer_funnel
    UNION ALL SELECT 'daily_facts', count(*), {sum_or_zero("revenue")} FROM daily_facts
    UNION ALL SELECT 'funnel_daily', count(*), NULL FROM funnel_daily
    UNION ALL SELECT 'channel_efficiency', count(*), {sum_or_zero("revenue")} FROM channel_efficiency
    UNION ALL SELECT 'kpi', count(*), NULL FROM kpi
    UNION ALL SELECT 'dq_status', count(*), NULL FROM dq_status
    UNION ALL SELECT 'needs_fix', count(*), NULL FROM needs_fix
)"""

BACKFILLED_SCORECARD = (
    f"WITH {build_cleaning_ctes(backfill=True)}, {MODEL_CTES} SELECT * FROM kpi"
)

CUSTOMER_EXPORT = f"""{WITH_MODEL}
SELECT phone, row_number() OVER (ORDER BY d.total_revenue DESC, phone) AS position,
    d.total_revenue::VARCHAR AS total_revenue,
    invoices::VARCHAR AS invoices, first_purchase::VARCHAR AS first_purchase, last_purchase::VARCHAR AS last_purchase,
    IF(is_repeat, 'TRUE', 'FALSE') AS is_repeat, coalesce(first_item, '') AS first_item,
        coalesce(channel, '') AS channel,
    coalesce(source, '') AS source, value_tier
FROM customer_dim d"""

WATCHDOG_ALERTS = f"""{WITH_CHECKS}
SELECT look_day,
    CASE WHEN age_hours IS NULL THEN 'no_heartbeat' WHEN age_hours > 26 THEN 'overdue'
        WHEN failures != '' THEN 'failed_checks' ELSE 'none' END AS alert,
    age_hours, IF(age_hours IS NULL, NULL, failures) AS failed,
    (SELECT max(loaded_on) FROM invoice_lines WHERE loaded_on <= look_day) AS last_load
FROM (
    SELECT look::DATE AS look_day,
        IF(look > TIMESTAMP '2027-01-06 06:15:00', epoch(look - TIMESTAMP '2027-01-06 06:15:00') / 3600, NULL)
            AS age_hours,
        (SELECT coalesce(string_agg(check_name, ',' ORDER BY check_name), '') FROM dq_status WHERE status = 'FAIL')
            AS failures
    FROM generate_series(TIMESTAMP '2027-01-05 09:00:00', TIMESTAMP '2027-01-07 09:00:00', INTERVAL 1 DAY) looks(look)
)"""

CUSTOMER_TOTALS = f"{WITH_MODEL} SELECT * FROM customer_totals"
