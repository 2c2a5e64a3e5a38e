"""Restatement queries in DuckDB SQL. Scores and forecasts have no exact expected output and use holdout tests."""

from funnelmart.queries.cleaning_sql import (
    classify_channel,
    filled,
    contains_any,
    label,
)
from funnelmart.queries.funnel_sql import (
    CATEGORY,
    IS_OFFER,
    PRODUCT,
    WITH_MODEL,
    sum_or_zero,
)

_IS_OFFLINE = f"({contains_any('chat_page', 'TỜ RƠI|BIỂN HIỆU')} OR {contains_any('spelled', 'TỜ RƠI|BIỂN HIỆU')})"
_IS_ONGOING_OFFER = contains_any("item_name", "GÓI TIẾT KIỆM|XÓA LẦN 01")


def _rule_version_as_of(date_expr: str) -> str:
    return f"CASE WHEN {date_expr} >= DATE '2026-09-01' THEN 3 WHEN {date_expr} >= DATE '2026-05-01' THEN 2 ELSE 1 END"


RESTATED_MARTS = f"""{WITH_MODEL},
respelled AS (
    SELECT *, IF(lead_date IS NULL, channel, {classify_channel("spelled")}) AS corrected
    FROM (SELECT *, coalesce(canonical, source) AS spelled FROM master
        LEFT JOIN aliases ON alias_key = {label("source")})
),
labelled(dimension, labels, in_force, f_inbox, f_ordered, revenue) AS (
    SELECT 'channel', [channel, corrected, IF(corrected = 'other' AND {_IS_OFFLINE}, 'offline', corrected)],
        {_rule_version_as_of("lead_date")}, f_inbox, f_ordered, revenue FROM respelled
    UNION ALL
    SELECT 'product_category', [{CATEGORY}, {CATEGORY}, IF({contains_any(PRODUCT, "KEM DƯỠNG|MẶT NẠ")}, 'retail', {CATEGORY})],
        {_rule_version_as_of("coalesce(invoice_date, lead_date)")}, f_inbox, f_ordered, revenue FROM master
    UNION ALL
    SELECT 'entry_offer',
        [IF(is_offer, 'entry_offer', 'other')
            FOR is_offer IN [{IS_OFFER}, {IS_OFFER}, {_IS_ONGOING_OFFER}]],
        {_rule_version_as_of("coalesce(invoice_date, lead_date)")}, f_inbox, f_ordered, revenue FROM master
),
tagged AS (
    SELECT *, IF(IF(view_no = 4, {_rule_version_as_of("invoice_date")}, view_no) = 3, {_IS_ONGOING_OFFER}, is_offer) AS lures,
        min(invoice_date) FILTER (lures) OVER buyer AS since, min(nth) FILTER (lures) OVER buyer AS first_offer
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS view_no FROM purchases) WINDOW buyer AS (PARTITION BY view_no, phone)
),
restated AS (
    SELECT view_no, 'offer_funnel' AS dimension,
        CASE WHEN lures THEN 'offer' WHEN invoice_date = since THEN 'cross_sell' ELSE 'upsell' END AS label,
        0 AS f_inbox, count(DISTINCT phone) AS f_ordered, sum(revenue) AS revenue
    FROM tagged WHERE nth = first_offer OR NOT lures AND invoice_date >= since GROUP BY 1, 2, 3
    UNION ALL
    SELECT view_no, dimension, labels[IF(view_no = 4, in_force, view_no)] AS label, f_inbox, f_ordered, revenue
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS view_no FROM labelled)
),
sums AS (
    SELECT view_no, dimension, label, {sum_or_zero("f_inbox")} AS leads, {sum_or_zero("f_ordered")} AS buyers,
        {sum_or_zero("revenue")} AS revenue
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS view_no FROM (SELECT DISTINCT dimension, label FROM restated))
    LEFT JOIN restated USING (view_no, dimension, label) GROUP BY 1, 2, 3
)
SELECT ['current', 'corrected_sources', 'offline_and_retail', 'as_dated'][s.view_no] AS rule_version,
    [DATE '2026-01-01', DATE '2026-05-01', DATE '2026-09-01'][s.view_no] AS effective_from, s.dimension, s.label,
    s.leads, s.buyers, s.revenue,
    s.leads - b.leads AS leads_change, s.buyers - b.buyers AS buyers_change, s.revenue - b.revenue AS revenue_change
FROM sums s JOIN sums b ON b.dimension = s.dimension AND b.label = s.label AND b.view_no = [1, 1, 2, 1][s.view_no]"""


def _first_matching_rule_label(kind: str, text_expr: str, date_expr: str) -> str:
    return f"""(
        SELECT first(label ORDER BY row_seq) FROM newest
        WHERE kind = '{kind}' AND {text_expr} IS NOT NULL
            AND len(list_filter(keywords, lambda k: NOT contains(upper({text_expr}), upper(k)))) = 0
            AND (valid_from IS NULL OR {date_expr} >= valid_from) AND (valid_to IS NULL OR {date_expr} <= valid_to))"""


LATEST_RULE_VERSION_LABELS = f"""{WITH_MODEL},
newest AS (
    FROM rule_versions WHERE version = (SELECT max(version) FROM rule_versions) AND {filled("label")}
        AND len(keywords) > 0 AND len(list_filter(keywords, lambda k: NOT {filled("k")})) = 0
),
sourced AS (
    SELECT *, coalesce(item_name, interest) AS wanted, coalesce(invoice_date, lead_date) AS sale_day,
        concat_ws('|', chat_page, coalesce({_first_matching_rule_label("source", "source", "lead_date")}, source)) AS origin
    FROM master
)
SELECT phone, line_seq, lead_seq,
    IF(lead_date IS NULL, channel, coalesce({_first_matching_rule_label("channel", "origin", "lead_date")}, 'other')) AS channel,
    IF(coalesce(upper(wanted), '') IN ('', 'NAN'), 'unknown',
        coalesce({_first_matching_rule_label("product", "wanted", "sale_day")}, 'other')) AS product_category,
    CASE WHEN {filled("group_raw")} THEN {label("group_raw")}
        WHEN {contains_any("item_name", "KHÓA HỌC|ĐÀO TẠO|PLASMA ONLINE")} THEN 'ĐÀO TẠO' ELSE 'DỊCH VỤ' END AS product_group,
    {_first_matching_rule_label("offer", "item_name", "sale_day")} AS entry_offer
FROM sourced"""
