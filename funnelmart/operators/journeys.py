"""Join leads, bookings and invoices on phone number.

``people`` has one row per person and is the base table for nearly every mart. ``master`` has one row for each of a
person's invoice lines, for reports that need line-level detail.
"""

from pyspark.sql import DataFrame

from funnelmart.functions.dates import parse_day
from funnelmart.functions.numbers import sum_or_zero
from funnelmart.functions.phones import phone_key, phone_kind
from funnelmart.functions.text import is_filled
from funnelmart.operators.classify import classify_channels
from funnelmart.operators.cleaning import in_window
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.skew import join_lookup, get_salt_columns
from funnelmart.settings import Settings

SEGMENTS = (
    "no_phone",
    "walk_in",
    "not_booked",
    "direct_purchase",
    "booked_lost",
    "full_journey",
    "orphan_appointment",
)
FUNNEL_FLAGS = ("f_inbox", "f_phone", "f_booked", "f_ordered")
LINE_DETAIL_COLUMNS = ("customer_code", "item_name")
LEAD_DETAIL_COLUMNS = (
    "name",
    "message_type",
    "group_raw",
    "chat_page",
    "source",
    "ad_id",
    "interest",
    "contact_status",
    "process_status",
    "seller",
    "customer_info",
)

# Use one aggregate per column so that Spark can prune unused columns from the scan and the shuffle.
_CHAT_ORDER = "IF(lead_date IS NULL, NULL, struct(lead_date, row_seq))"
_FIRST_TOUCH_AGGS = {
    "lead_date": "min(lead_date)",
    **{
        name: f"min_by({name}, {_CHAT_ORDER})"
        for name in ("row_seq", "channel", *LEAD_DETAIL_COLUMNS)
    },
    "chats": "count(lead_date)",
}
# Each aggregate buffers its own copy of the sort key, so columns used only by the master table share one aggregate.
_MASTER_DETAIL_COLUMNS = [
    name
    for name in LEAD_DETAIL_COLUMNS
    if name not in ("source", "ad_id", "interest", "seller")
]
_FIRST_CONTACT_AGGS = _FIRST_TOUCH_AGGS | {
    name: f"min_by(struct({', '.join(_MASTER_DETAIL_COLUMNS)}), {_CHAT_ORDER}).{name}"
    for name in _MASTER_DETAIL_COLUMNS
}
_FIRST_BOOKING_AGGS = {
    "appt_date": "min(booking_date)",
    "bookings": "count_if(is_booking)",
}


def get_first_touch_leads(leads: DataFrame, settings: Settings) -> DataFrame:
    """Return the earliest chat per phone in the analysis window, with its ``channel`` and the ``chats`` count.

    Repeat contacts count as a single lead, attributed to the first-touch channel.
    """
    chats = leads.filter(f"phone IS NOT NULL AND {in_window('lead_date', settings)}")
    return aggregate(
        classify_channels(chats, settings.rules), ["phone"], **_FIRST_TOUCH_AGGS
    )


def get_first_appointments(leads: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return the earliest ``appt_date`` and the ``bookings`` count per booked phone, across leads and appointments.

    Bookings with unparseable dates are still counted, and the analysis window is not applied.
    """
    return aggregate(
        _union_with_appointments(leads, appointments).filter("is_booking"),
        ["phone"],
        **_FIRST_BOOKING_AGGS,
    )


def _union_with_appointments(
    leads: DataFrame, appointments: DataFrame, *lead_columns: str
) -> DataFrame:
    combined = union_all(
        project(
            leads,
            "phone",
            "booking_date",
            *lead_columns,
            is_booking=is_filled("appt_date_raw"),
        ),
        project(
            appointments,
            phone=phone_key("phone_raw"),
            booking_date=parse_day("appt_date_raw"),
            is_booking="true",
        ),
    )
    return combined.filter("phone IS NOT NULL")


def get_leads_without_phone(leads: DataFrame, settings: Settings) -> DataFrame:
    """Return in-window chats without a valid phone. With no join key, each is a separate lead at the inbox stage."""
    chats = leads.filter(
        f"has_content AND phone IS NULL AND {in_window('lead_date', settings)}"
    )
    return project(
        classify_channels(chats, settings.rules),
        "row_seq AS lead_seq",
        "lead_date",
        "channel",
        "phone_kind",
        *LEAD_DETAIL_COLUMNS,
        segment="'no_phone'",
        revenue="0L",
        prior_buyer="false",
        lead_weight="1",
        f_inbox="1",
        **dict.fromkeys([*FUNNEL_FLAGS[1:], "f_walkin_order"], "0"),
    )


def contact_history(
    leads: DataFrame, appointments: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the columns of :func:`get_first_touch_leads` and :func:`get_first_appointments` in a single pass.

    The first-touch ``row_seq`` is renamed to ``lead_seq``. Phones with only a booking get the channel ``other``.
    """
    lead_date_expr = (
        f"IF({in_window('lead_date', settings)}, lead_date, NULL) AS lead_date"
    )
    chats = classify_channels(leads, settings.rules)
    contacts = _union_with_appointments(
        chats, appointments, lead_date_expr, "row_seq", "channel", *LEAD_DETAIL_COLUMNS
    )
    by_phone = aggregate(
        contacts, ["phone"], **_FIRST_CONTACT_AGGS, **_FIRST_BOOKING_AGGS
    ).withColumnRenamed("row_seq", "lead_seq")
    return derive(
        by_phone.filter("lead_date IS NOT NULL OR bookings > 0"),
        channel="coalesce(channel, 'other')",
    )


def build_people(
    contacts: DataFrame, purchases: DataFrame, phoneless: DataFrame
) -> DataFrame:
    """Build the people table: one row per phone, one per phoneless lead, and one for all phoneless sales.

    The inputs come from :func:`contact_history`, a history function in :mod:`funnelmart.operators.purchases`, and
    :func:`get_leads_without_phone`; all their columns are kept. Phones seen only in purchases before the analysis
    window have a null ``segment`` and ``channel``. ``is_linked`` is false for phoneless leads; filtering on it lets
    Spark prune either branch of the union.
    """
    is_lead = "lead_date IS NOT NULL"
    has_booking = "coalesce(bookings, 0) > 0"
    has_order = "first_order_date IS NOT NULL"
    people = derive(
        contacts.join(purchases, "phone", "full"),
        segment=f"""CASE
            WHEN {is_lead} AND {has_booking} THEN IF({has_order}, 'full_journey', 'booked_lost')
            WHEN {is_lead} THEN IF({has_order}, 'direct_purchase', 'not_booked')
            WHEN {has_booking} THEN 'orphan_appointment'
            WHEN {has_order} THEN 'walk_in'
        END""",
        channel=f"coalesce(channel, IF({has_order}, 'walk_in', NULL))",
        revenue="coalesce(revenue, 0L)",
        prior_buyer="coalesce(prior_buyer, false)",
        lead_weight=f"int(phone IS NOT NULL AND ({is_lead} OR {has_booking} OR {has_order}))",
        f_inbox=f"int({is_lead})",
        f_phone=f"int({is_lead})",
        f_booked=f"int({is_lead} AND {has_booking})",
        f_ordered=f"int({is_lead} AND {has_order})",
        f_walkin_order=f"int(phone IS NOT NULL AND {has_order} AND NOT {is_lead})",
        is_linked="true",
    )
    return union_all(people, derive(phoneless, is_linked="false"))


def build_customer_journeys(people: DataFrame) -> DataFrame:
    """Return every phone with a lead, a booking or an invoice in the analysis window, each in exactly one segment."""
    return project(
        people.filter("is_linked AND lead_weight = 1"),
        "phone",
        "segment",
        "channel",
        "prior_buyer",
        "revenue",
        invoices="coalesce(window_invoices, 0L)",
    )


def attribute_sales_to_channels(
    lines: DataFrame, contacts: DataFrame, settings: Settings
) -> DataFrame:
    """Return in-window invoice lines with the buyer's ``channel``, without the cost of the full master table."""
    sales = project(
        lines.filter(in_window("invoice_date", settings)),
        "row_seq",
        "phone",
        "invoice_date",
        "invoice_id",
        "revenue",
        *get_salt_columns(lines),
    )
    attributed = join_lookup(
        sales,
        project(contacts, "phone", "channel", *get_salt_columns(contacts)),
        "phone",
    )
    return derive(attributed, channel="coalesce(channel, 'walk_in')")


def days_to_order(order_date: str) -> str:
    """Return SQL for the days from chat to order: 0 if the order came first, null if either date is missing."""
    return f"IF({order_date} < lead_date, 0, datediff({order_date}, lead_date))"


def build_master(people: DataFrame, lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the master table: one row per in-window invoice line, plus one per person with no such line.

    Flags and weights are set on only one row per person, so summing them counts people. Revenue is spread across
    multiple rows, so never filter on a flag when summing it.
    """
    sales = project(
        lines.filter(in_window("invoice_date", settings)),
        "row_seq AS line_seq",
        "phone",
        "invoice_date",
        "invoice_id",
        "revenue",
        "is_first_phoneless",
        *LINE_DETAIL_COLUMNS,
        *get_salt_columns(lines),
    )
    count_columns = ("lead_weight", *FUNNEL_FLAGS)
    person_columns = (
        "lead_seq",
        "lead_date",
        "segment",
        "channel",
        "prior_buyer",
        "f_walkin_order",
        *count_columns,
        *LEAD_DETAIL_COLUMNS,
    )
    linked_people = project(
        people.filter("is_linked AND lead_weight = 1"),
        "phone",
        "appt_date",
        *person_columns,
        *get_salt_columns(people),
        first_seq="first_line.row_seq",
    )
    is_first_row = "lead_weight = 1 AND line_seq <=> first_seq"
    master = project(
        join_lookup(sales, linked_people, "phone", "full", spread_by="line_seq"),
        "phone",
        "line_seq",
        "lead_seq",
        "lead_date",
        "appt_date",
        "invoice_date",
        "invoice_id",
        segment="coalesce(segment, 'walk_in')",
        channel="coalesce(channel, 'walk_in')",
        revenue="revenue",
        days_to_order=days_to_order("invoice_date"),
        prior_buyer="coalesce(prior_buyer, false)",
        **{name: f"IF({is_first_row}, {name}, 0)" for name in count_columns},
        f_walkin_order=f"CASE WHEN {is_first_row} THEN f_walkin_order WHEN is_first_phoneless THEN 1 ELSE 0 END",
        phone_kind=phone_kind("phone", "phone"),
        **{name: name for name in (*LEAD_DETAIL_COLUMNS, *LINE_DETAIL_COLUMNS)},
    )
    return union_all(
        master,
        project(
            people.filter("NOT is_linked"), *person_columns, "revenue", "phone_kind"
        ),
    )


def diff_master_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the phones whose segment, channel, lead count or revenue differs between two master tables.

    ``change`` is ``added``, ``removed`` or ``changed``. All phoneless rows are grouped under the phone ``NONE``.
    """
    measures = {
        "segment": "max(IF({} AND phone IS NOT NULL, segment, NULL))",
        "channel": "max(IF({} AND phone IS NOT NULL, channel, NULL))",
        "leads": sum_or_zero("f_inbox", "{}"),
        "revenue": sum_or_zero("revenue", "{}"),
    }
    side_filters = {"before": "NOT is_after", "after": "is_after"}
    aggs = {
        f"{name}_{side}": template.format(condition)
        for name, template in measures.items()
        for side, condition in side_filters.items()
    }
    by_phone = aggregate(
        union_all(derive(before, is_after="false"), derive(after, is_after="true")),
        ["phone"],
        change="CASE WHEN min(is_after) THEN 'added' WHEN max(is_after) THEN 'changed' ELSE 'removed' END",
        **aggs,
    )
    changed = by_phone.filter(
        " OR ".join(f"NOT {name}_before <=> {name}_after" for name in measures)
    )
    return derive(changed, phone="coalesce(phone, 'NONE')")
