"""Funnel queries in DuckDB SQL. In this implementation, every mart is computed from the line-level master table."""

from funnelmart.queries.cleaning_sql import (
    parse_booking_date,
    build_cleaning_ctes,
    day,
    filled,
    contains_any,
    label,
    phone,
)

WINDOW_START = "DATE '2026-01-01'"
LINE_ORDER_BY = "invoice_date, invoice_id, sku NULLS LAST, row_seq"
IS_OFFER = contains_any("item_name", "GÓI TIẾT KIỆM|XÓA LẦN 01|CO2 FRACTIONAL")
PRODUCT = "coalesce(item_name, interest, '')"
CATEGORY = f"""CASE
    WHEN upper({PRODUCT}) IN ('', 'NAN') THEN 'unknown'
    WHEN {contains_any(PRODUCT, "XOÁ|XÓA")} THEN 'laser_removal'
    WHEN {contains_any(PRODUCT, "MÀY|TẠO SỢI|ĐIÊU KHẮC")} THEN 'brows'
    WHEN {contains_any(PRODUCT, "MÔI")} THEN 'lips'
    WHEN {contains_any(PRODUCT, "CO2|BÓC TÁCH")} THEN 'scar_treatment'
    WHEN {contains_any(PRODUCT, "MÍ|EYELINER")} THEN 'eyelids'
    WHEN {contains_any(PRODUCT, "PLASMA")} AND {contains_any(PRODUCT, "KHÓA")} THEN 'course'
    ELSE 'other' END"""


def sum_or_zero(value: str, where: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"IF({denominator} > 0, ({numerator})::DOUBLE / {denominator}, NULL)"


def divide_to_integer(numerator: str, denominator: str) -> str:
    return f"round_even({safe_divide(numerator, denominator)}, 0)::BIGINT"


def divide_to_two_decimals(numerator: str, denominator: str) -> str:
    return f"round_even({safe_divide(f'100 * {numerator}', denominator)}, 0) / 100"


_STAGE_AGGREGATES = f"""{sum_or_zero("f_inbox")} AS leads, {sum_or_zero("f_phone")} AS with_phone, {sum_or_zero("f_booked")} AS booked,
    {sum_or_zero("f_ordered")} AS buyers"""
_UNIT_COSTS = f"{divide_to_integer('nullif(cost, 0)', 'leads')} AS cpl, {divide_to_integer('nullif(cost, 0)', 'buyers')} AS cac"

# CTEs for the funnel model. They must follow the cleaning CTEs.
MODEL_CTES = f"""
touches AS (
    SELECT *, count(*) OVER (PARTITION BY phone) AS chats FROM chats WHERE phone IS NOT NULL AND lead_date >= {WINDOW_START}
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY lead_date, row_seq) = 1
),
first_bookings AS (
    SELECT phone, min(booked_for) AS appt_date, count(*) AS bookings FROM (
        SELECT phone, {parse_booking_date("appt_date_raw", "lead_date")} AS booked_for FROM chats WHERE {filled("appt_date_raw")}
        UNION ALL SELECT {phone("phone_raw")}, {day("appt_date_raw")} FROM appointments
    ) WHERE phone IS NOT NULL GROUP BY phone
),
window_lines AS (SELECT * FROM lines WHERE invoice_date >= {WINDOW_START}),
journeys AS (
    SELECT phone,
        CASE WHEN lead_date IS NULL THEN IF(bookings IS NULL, 'walk_in', 'orphan_appointment')
            WHEN bookings IS NULL THEN IF(bills IS NULL, 'not_booked', 'direct_purchase')
            ELSE IF(bills IS NULL, 'booked_lost', 'full_journey') END AS segment,
        coalesce(touches.channel, IF(bookings IS NULL, 'walk_in', 'other')) AS channel,
        coalesce(phone IN (SELECT phone FROM lines WHERE invoice_date < {WINDOW_START}), false) AS prior_buyer,
        coalesce(paid, 0)::BIGINT AS revenue, coalesce(bills, 0) AS invoices
    FROM touches FULL JOIN first_bookings USING (phone) FULL JOIN (
        SELECT phone, sum(revenue) AS paid, count(DISTINCT invoice_id) AS bills
        FROM window_lines WHERE phone IS NOT NULL GROUP BY phone
    ) USING (phone)
),
linked AS (
    SELECT j.phone, l.row_seq AS line_seq, t.row_seq AS lead_seq, lead_date, appt_date, invoice_date, invoice_id,
        segment, j.channel, l.revenue, prior_buyer, item_name, interest, group_raw, ad_id, t.seller, chat_page, source,
        IF(invoice_date - lead_date < 0, 0, invoice_date - lead_date)::INTEGER AS days_to_order, bookings,
        (row_number() OVER (PARTITION BY j.phone ORDER BY invoice_date, invoice_id, sku NULLS LAST,
            l.row_seq) = 1)::INTEGER
            AS lead_weight
    FROM journeys j LEFT JOIN touches t USING (phone) LEFT JOIN first_bookings USING (phone)
    LEFT JOIN window_lines l USING (phone)
),
master AS (
    SELECT *, IF(lead_seq IS NULL, 0, lead_weight) AS f_inbox, f_inbox AS f_phone,
        IF(bookings IS NULL, 0, f_inbox) AS f_booked, IF(line_seq IS NULL, 0, f_inbox) AS f_ordered,
        IF(line_seq IS NULL, 0, lead_weight - f_inbox) AS f_walkin_order
    FROM linked
    UNION ALL BY NAME
    SELECT row_seq AS lead_seq, lead_date, 'no_phone' AS segment, channel, 0 AS revenue, false AS prior_buyer,
        interest, group_raw, ad_id, seller, chat_page, source,
        1 AS lead_weight, 1 AS f_inbox, 0 AS f_phone, 0 AS f_booked, 0 AS f_ordered, 0 AS f_walkin_order
    FROM chats WHERE phone IS NULL AND lead_date >= {WINDOW_START}
    UNION ALL BY NAME
    SELECT row_seq AS line_seq, invoice_date, invoice_id, 'walk_in' AS segment, 'walk_in' AS channel, revenue,
        item_name,
        false AS prior_buyer, 0 AS lead_weight, 0 AS f_inbox, 0 AS f_phone, 0 AS f_booked, 0 AS f_ordered,
        (row_number() OVER (PARTITION BY invoice_id ORDER BY sku NULLS LAST, row_seq) = 1)::INTEGER AS f_walkin_order
    FROM window_lines WHERE phone IS NULL
),
purchases AS (
    SELECT *, {IS_OFFER} AS is_offer, row_number() OVER (PARTITION BY phone ORDER BY {LINE_ORDER_BY}) AS nth
    FROM lines WHERE phone IS NOT NULL AND revenue > 0
),
customer_totals AS (
    SELECT phone, {sum_or_zero("revenue")} AS total_revenue, count(*) AS invoices, min(invoice_date) AS first_purchase,
        max(invoice_date) AS last_purchase
    FROM purchases GROUP BY phone
),
customer_dim AS (
    SELECT c.*, (last_purchase - first_purchase)::INTEGER AS tenure_days, c.invoices > 1 AS is_repeat,
        first_purchase < {WINDOW_START} AS bought_before_window, strftime(first_purchase, '%Y-%m') AS cohort_month,
        {divide_to_integer("total_revenue", "c.invoices")} AS avg_order_value, p.item_name AS first_item,
            is_offer AS entered_by_offer,
        j.channel, j.segment, t.source,
        ['low', 'mid', 'high'][ceil(3 * row_number() OVER (ORDER BY total_revenue, c.phone) / count(*)
            OVER ())::INTEGER]
            AS value_tier
    FROM customer_totals c JOIN purchases p ON p.phone = c.phone AND nth = 1
    LEFT JOIN journeys j ON j.phone = c.phone LEFT JOIN touches t ON t.phone = c.phone
),
entry_offer_funnel AS (
    SELECT phone, offer_date, offer_item, offer_revenue, same_day > 0 AS cross_sell, cross_sell_revenue,
        coalesce(days_to_upsell <= 30, false) AS upsell_30d, coalesce(days_to_upsell <= 60, false) AS upsell_60d,
        coalesce(days_to_upsell <= 90, false) AS upsell_90d, upsell_revenue, days_to_upsell, first_upsell_item
    FROM (
        SELECT o.phone, o.invoice_date AS offer_date, o.item_name AS offer_item, o.revenue AS offer_revenue,
            count(*) FILTER (p.invoice_date = o.invoice_date) AS same_day,
            {sum_or_zero("p.revenue", "p.invoice_date = o.invoice_date")} AS cross_sell_revenue,
            {sum_or_zero("p.revenue", "p.invoice_date > o.invoice_date")} AS upsell_revenue,
            (min(p.invoice_date - o.invoice_date) FILTER (p.invoice_date > o.invoice_date))::INTEGER AS days_to_upsell,
            first(p.item_name ORDER BY p.nth) FILTER (p.invoice_date > o.invoice_date) AS first_upsell_item
        FROM (SELECT * FROM purchases WHERE is_offer QUALIFY nth = min(nth) OVER (PARTITION BY phone)) o
        LEFT JOIN purchases p ON p.phone = o.phone AND NOT p.is_offer
        GROUP BY 1, 2, 3, 4
    )
),
daily_facts AS (
    SELECT day, channel, coalesce(leads, 0) AS leads, coalesce(with_phone, 0) AS with_phone,
        coalesce(booked, 0) AS booked,
        coalesce(buyers, 0) AS buyers, coalesce(revenue, 0) AS revenue, coalesce(invoices, 0) AS invoices
    FROM (SELECT lead_date AS day, channel, {_STAGE_AGGREGATES} FROM master WHERE lead_date IS NOT NULL GROUP BY 1, 2)
    FULL JOIN (
        SELECT invoice_date AS day, channel, {sum_or_zero("revenue")} AS revenue, count(DISTINCT invoice_id) AS invoices
        FROM master WHERE invoice_date IS NOT NULL GROUP BY 1, 2
    ) USING (day, channel)
),
funnel_daily AS (
    SELECT day, channel, unnest(['inbox', 'phone', 'booked', 'ordered']) AS stage, unnest([1, 2, 3, 4]) AS stage_order,
        unnest([leads, with_phone, booked, buyers]) AS customers
    FROM daily_facts
),
lead_cohorts AS (
    SELECT strftime(lead_date, '%Y-%m') AS month, channel, {_STAGE_AGGREGATES}, {sum_or_zero("revenue")} AS revenue
    FROM master WHERE lead_date IS NOT NULL GROUP BY 1, 2
),
channel_efficiency AS (
    SELECT * EXCLUDE (channel_clv), {_UNIT_COSTS}, {divide_to_two_decimals("revenue", "cost")} AS roas,
        {divide_to_two_decimals("100 * buyers", "leads")} AS close_pct, channel_clv,
            {divide_to_two_decimals("channel_clv", "cac")} AS clv_to_cac
    FROM (
        SELECT *,
            (SELECT {sum_or_zero("cost")} FROM costs c WHERE c.month = l.month AND {label("c.channel")} = upper(l.channel))
                AS cost,
            (SELECT {divide_to_integer("sum(total_revenue)", "count(*)")} FROM customer_dim d WHERE d.channel = l.channel)
                AS channel_clv
        FROM lead_cohorts l
    )
),
scopes AS (
    SELECT channel AS scope, {_STAGE_AGGREGATES}, {sum_or_zero("revenue")} AS attributed_revenue
    FROM master WHERE lead_date IS NOT NULL GROUP BY 1
    UNION ALL BY NAME
    SELECT 'TOTAL' AS scope, {_STAGE_AGGREGATES}, {sum_or_zero("revenue", "lead_date IS NOT NULL")} AS attributed_revenue,
        {sum_or_zero("revenue")} AS all_revenue, (SELECT nullif(count(*), 0) FROM entry_offer_funnel) AS offer_buyers,
        (SELECT count(*) FROM entry_offer_funnel WHERE cross_sell) AS cross_sells,
        (SELECT count(*) FROM entry_offer_funnel WHERE upsell_90d) AS upsells
    FROM master HAVING count(*) > 0
),
kpi AS (
    SELECT scope, leads, with_phone, booked, buyers, {divide_to_two_decimals("100 * with_phone", "leads")} AS phone_pct,
        {divide_to_two_decimals("100 * booked", "leads")} AS booked_pct, {divide_to_two_decimals("100 * buyers", "leads")} AS close_pct,
        attributed_revenue, all_revenue, cost, {_UNIT_COSTS}, {divide_to_two_decimals("attributed_revenue", "cost")} AS roas,
        (SELECT {divide_to_integer("sum(total_revenue)", "count(*)")} FROM customer_dim WHERE scope IN ('TOTAL', channel))
            AS avg_clv,
        (SELECT {divide_to_two_decimals("100 * count_if(is_repeat)", "count(*)")} FROM customer_dim
            WHERE scope IN ('TOTAL', channel))
            AS repeat_pct,
        offer_buyers, {divide_to_two_decimals("100 * cross_sells", "offer_buyers")} AS cross_sell_pct,
        {divide_to_two_decimals("100 * upsells", "offer_buyers")} AS upsell_90d_pct
    FROM (SELECT *, (SELECT {sum_or_zero("cost")} FROM costs WHERE upper(scope) IN ('TOTAL', {label("channel")})) AS cost
        FROM scopes)
)"""

WITH_MODEL = f"WITH RECURSIVE {build_cleaning_ctes()}, {MODEL_CTES}"

FIRST_TOUCHES = f"""{WITH_MODEL}
SELECT phone, row_seq, lead_date, name, chat_page, source, ad_id, interest, seller, chats FROM touches"""

PHONELESS_LEADS = f"""{WITH_MODEL}
SELECT row_seq AS lead_seq, lead_date, channel,
    IF(regexp_matches(split_part(phone_raw, '.', 1), '[0-9]'), 'invalid', 'empty') AS phone_kind, name, seller
FROM chats WHERE phone IS NULL AND lead_date >= {WINDOW_START}"""

FIRST_APPOINTMENTS = f"{WITH_MODEL} SELECT * FROM first_bookings"

JOURNEYS = f"{WITH_MODEL} SELECT * FROM journeys"

MASTER = f"""{WITH_MODEL}
SELECT phone, line_seq, lead_seq, lead_date, appt_date, invoice_date, invoice_id, segment, channel, revenue,
    days_to_order, prior_buyer, lead_weight, f_inbox, f_phone, f_booked, f_ordered, f_walkin_order
FROM master"""

PRODUCT_LABELS = f"""{WITH_MODEL}
SELECT phone, line_seq, lead_seq, {CATEGORY} AS product_category,
    CASE WHEN {filled("group_raw")} THEN {label("group_raw")}
        WHEN {contains_any("item_name", "KHÓA HỌC|ĐÀO TẠO|PLASMA ONLINE")} THEN 'ĐÀO TẠO' ELSE 'DỊCH VỤ' END AS product_group,
    {IS_OFFER} AS is_entry_offer
FROM master"""

PRODUCT_DEMAND = f"""{WITH_MODEL}
SELECT {CATEGORY} AS product_category, {sum_or_zero("f_inbox")} AS leads, {sum_or_zero("revenue")} AS revenue,
    count(line_seq) AS lines
FROM master GROUP BY 1"""

DAILY_FACTS = f"{WITH_MODEL} SELECT * FROM daily_facts"

FUNNEL_DAILY = f"{WITH_MODEL} SELECT * FROM funnel_daily"

FUNNEL_CONVERSION = f"""{WITH_MODEL}
SELECT stage, stage_order, customers,
    {safe_divide("100 * customers", "lag(customers) OVER (ORDER BY stage_order)")} AS pct_of_previous,
    {safe_divide("100 * customers", "leads")} AS pct_of_inbox
FROM (
    SELECT leads, unnest(['inbox', 'phone', 'booked', 'ordered']) AS stage, unnest([1, 2, 3, 4]) AS stage_order,
        unnest([leads, with_phone, booked, buyers]) AS customers
    FROM (SELECT {_STAGE_AGGREGATES} FROM master)
)"""

SELLER_PRODUCTIVITY = f"""{WITH_MODEL}
SELECT seller_key, strftime(lead_date, '%Y-%m') AS month, {_STAGE_AGGREGATES}, {sum_or_zero("revenue")} AS revenue,
    {safe_divide("100 * sum(f_ordered)", "sum(f_inbox)")} AS close_pct,
    median(days_to_order::DOUBLE) FILTER (f_ordered = 1) AS median_days_to_order
FROM (
    SELECT *, unnest(IF(len(named) > 0, named, ['UNASSIGNED'])) AS seller_key
    FROM (
        SELECT *, list_distinct([nullif({label("piece")}, '') FOR piece IN string_split(seller, ',')]) AS named
        FROM master WHERE lead_date IS NOT NULL
    )
) GROUP BY 1, 2"""

RUN_SUMMARY = f"""{WITH_MODEL}
SELECT {sum_or_zero("revenue")} AS revenue, count(DISTINCT invoice_id) AS invoices,
    {safe_divide("100 * sum(f_ordered)", "sum(f_inbox)")} AS close_pct,
    (SELECT count(*) FROM customer_dim) AS customers,
    (SELECT avg(total_revenue) FROM customer_dim) AS avg_clv,
    (SELECT 100 * avg(is_repeat::INTEGER) FROM customer_dim) AS repeat_pct,
    (SELECT count(*) FROM entry_offer_funnel) AS offer_buyers,
    (SELECT 100 * avg(cross_sell::INTEGER) FROM entry_offer_funnel) AS cross_sell_pct,
    (SELECT 100 * avg(upsell_90d::INTEGER) FROM entry_offer_funnel) AS upsell_90d_pct
FROM master"""

CHANNEL_EFFICIENCY = f"{WITH_MODEL} SELECT * FROM channel_efficiency"

SCORECARD = f"{WITH_MODEL} SELECT * FROM kpi"

AD_EFFICIENCY = f"""{WITH_MODEL}
SELECT *, {_UNIT_COSTS}, {divide_to_two_decimals("revenue", "cost")} AS roas FROM (
    SELECT {label("ad_id")} AS ad_key, {sum_or_zero("f_inbox")} AS leads, {sum_or_zero("f_ordered")} AS buyers,
        {sum_or_zero("revenue")} AS revenue, {sum_or_zero("cost")} AS cost
    FROM (SELECT ad_id, f_inbox, f_ordered, revenue FROM master UNION ALL BY NAME SELECT ad_id, cost FROM costs)
    GROUP BY 1
) WHERE ad_key != ''"""

PAID_LEADS = f"""{WITH_MODEL}
SELECT month, channel, leads, revenue FROM lead_cohorts WHERE channel IN ('Facebook', 'Tiktok', 'Instagram')"""

SPEND_SCENARIOS = f"""
SELECT scenario, month, channel, leads, revenue,
    upper('SIM-' || scenario || '-' || channel[:3] || '-' || replace(month, '-', '')) AS ad_id,
    1000 * {divide_to_integer("leads * price * pct", "100000")} AS cost, {divide_to_two_decimals("revenue", "cost")} AS roas
FROM (
    SELECT *, CASE channel WHEN 'Facebook' THEN 70000 WHEN 'Tiktok' THEN 55000 ELSE 90000 END AS price,
        unnest(['baseline', 'efficiency', 'growth']) AS scenario, unnest([100, 85, 125]) AS pct
    FROM ({PAID_LEADS})
)"""

REVENUE_SHARE = f"""{WITH_MODEL}
SELECT *, {safe_divide("100 * revenue", "(SELECT sum(revenue) FROM master)")} AS share_pct FROM (
    SELECT 'channel' AS dimension, channel AS label, {sum_or_zero("revenue")} AS revenue FROM master GROUP BY channel
    UNION ALL SELECT 'segment', segment, {sum_or_zero("revenue")} FROM master GROUP BY segment
)"""

REVENUE_SCOPES = f"""{WITH_MODEL}
SELECT 'in_window' AS scope, {sum_or_zero("revenue")} AS revenue FROM window_lines
UNION ALL SELECT 'attributed', {sum_or_zero("revenue")} FROM window_lines WHERE phone IN (SELECT phone FROM touches)
UNION ALL SELECT 'lifetime', {sum_or_zero("revenue")} FROM purchases
UNION ALL SELECT 'closed_months', {sum_or_zero("revenue")} FROM lines WHERE invoice_date < DATE '2027-01-01'"""

ATTRIBUTION_MODELS = f"""{WITH_MODEL},
credits AS (
    SELECT l.row_seq, l.revenue,
        first(c.channel ORDER BY lead_date, c.row_seq) FILTER (lead_date <= invoice_date) AS first_touch,
        last(c.channel ORDER BY lead_date, c.row_seq) FILTER (lead_date <= invoice_date) AS last_touch,
        first(c.channel ORDER BY lead_date, c.row_seq) AS cohort
    FROM window_lines l LEFT JOIN chats c ON c.phone = l.phone AND lead_date >= {WINDOW_START}
    WHERE is_first_line GROUP BY 1, 2
)
SELECT model, coalesce(credited, 'unattributed') AS channel, count(*) AS invoices, {sum_or_zero("revenue")} AS revenue
FROM credits UNPIVOT INCLUDE NULLS (credited FOR model IN (first_touch, last_touch, cohort)) GROUP BY 1, 2"""
