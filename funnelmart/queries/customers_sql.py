"""DuckDB SQL for the customer and entry-offer queries."""

from funnelmart.queries.funnel_sql import WITH_MODEL, safe_divide, sum_or_zero

_MAX_INVOICE_DATE = "(SELECT max(invoice_date) FROM lines)"

CUSTOMERS = f"{WITH_MODEL} SELECT * FROM customer_dim"

FIRST_PURCHASES = f"{WITH_MODEL} SELECT phone, invoice_date, invoice_id, item_name FROM purchases WHERE nth = 1"

VALUE_BY_CHANNEL = f"""{WITH_MODEL}
SELECT channel, count(*) AS customers, {sum_or_zero("d.total_revenue")} AS total_revenue, avg(d.total_revenue) AS avg_clv
FROM customer_dim d WHERE channel IS NOT NULL GROUP BY 1"""

VALUE_BY_COHORT = f"""{WITH_MODEL}
SELECT cohort_month, count(*) AS customers, {sum_or_zero("d.total_revenue")} AS total_revenue,
    avg(d.total_revenue) AS avg_clv,
    100 * avg(is_repeat::INTEGER) AS repeat_pct
FROM customer_dim d GROUP BY 1"""

RETENTION_TRIANGLE = f"""{WITH_MODEL},
grid AS (
    SELECT *, unnest(range(1 + datediff('month', start, (SELECT max(invoice_date) FROM purchases))))::INTEGER
        AS months_since
    FROM (SELECT cohort_month, min(first_purchase) AS start, count(*) AS cohort_size FROM customer_dim GROUP BY 1)
),
activity AS (
    SELECT cohort_month, datediff('month', first_purchase, invoice_date) AS months_since, phone, revenue
    FROM purchases JOIN customer_dim USING (phone)
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, count(DISTINCT phone) AS active,
    {sum_or_zero("revenue")} AS revenue,
    IF(active = 0 AND datediff('month', start, DATE '2025-12-01') = months_since, NULL, 100 * active / cohort_size)
        AS retention_pct
FROM grid LEFT JOIN activity USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size, start"""

OFFER_BUYERS = f"{WITH_MODEL} SELECT * FROM entry_offer_funnel"

OFFER_PERFORMANCE = f"""{WITH_MODEL}
SELECT offer_item, count(*) AS buyers, count(*) FILTER (cross_sell) AS cross_sells,
    count(*) FILTER (upsell_90d) AS upsells_90d, 100 * upsells_90d / buyers AS upsell_90d_pct,
    avg(days_to_upsell) AS avg_days_to_upsell, buyers < 20 AS small_sample
FROM entry_offer_funnel GROUP BY 1"""

OFFER_COHORTS = f"""{WITH_MODEL}
SELECT strftime(offer_date, '%Y-%m') AS offer_month, count(*) AS buyers, count(*) FILTER (upsell_90d) AS upsells_90d,
    100 * upsells_90d / buyers AS upsell_90d_pct, (data_end - max(offer_date))::INTEGER AS observed_days,
    observed_days >= 90 AS mature, count(*) FILTER (offer_date <= data_end - 90) AS mature_buyers
FROM (SELECT *, {_MAX_INVOICE_DATE} AS data_end FROM entry_offer_funnel) GROUP BY offer_month, data_end"""

UPSELL_CURVE = f"""{WITH_MODEL},
followed AS (SELECT days_to_upsell, coalesce(days_to_upsell, {_MAX_INVOICE_DATE} - offer_date) AS days FROM entry_offer_funnel)
SELECT *, 1 - product(1 - coalesce({safe_divide("upsells", "at_risk")}, 0)) OVER (ORDER BY day_no) AS upsell_share
FROM (
    SELECT n::INTEGER AS day_no, (SELECT count(*) FROM followed WHERE days >= n) AS at_risk,
        (SELECT count(*) FROM followed WHERE days_to_upsell = n) AS upsells
    FROM range(1, 91) calendar(n)
)"""
