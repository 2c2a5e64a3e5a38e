"""Backfill missing lead phone numbers from the chat tool's contacts.

Name is the only join key, and a false match would attribute another customer's revenue to the lead. A phone number
is therefore backfilled only when the name occurs exactly once on each side.
"""

from pyspark.sql import DataFrame

from funnelmart.functions.numbers import percent, sum_or_zero
from funnelmart.functions.phones import phone_kind
from funnelmart.functions.text import name_key
from funnelmart.operators.frames import aggregate, derive, project, union_all

OUTCOMES = ("filled", "repeated_in_leads", "repeated_in_contacts", "not_found")


def match_names(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Match leads without a phone to contacts, returning one row per name with its ``outcome``.

    Both inputs are counted rather than joined, so common names cause no fan-out.
    """
    combined = union_all(
        project(
            leads.filter("has_content AND phone IS NULL"),
            "row_seq",
            name_key=name_key("name"),
        ),
        project(contacts, "phone", "name_key"),
    )
    name_counts = aggregate(
        combined,
        ["name_key"],
        leads="count(row_seq)",
        contacts="count(phone)",
        row_seq="min(row_seq)",
        phone="min(phone)",
    )
    return derive(
        name_counts,
        outcome="""CASE
            WHEN name_key IS NULL THEN 'not_found'
            WHEN leads > 1 THEN 'repeated_in_leads'
            WHEN contacts > 1 THEN 'repeated_in_contacts'
            WHEN leads = 1 AND contacts = 1 THEN 'filled'
            ELSE 'not_found'
        END""",
    )


def backfill_phones(leads: DataFrame, matches: DataFrame) -> DataFrame:
    """Fill null phones from matched contacts and flag those leads as ``filled``. Existing phones are never changed."""
    matched_phones = project(
        matches.filter("outcome = 'filled'"), "row_seq", _found="phone"
    )
    leads_without_phone = leads.filter("phone IS NULL").join(
        matched_phones, "row_seq", "left"
    )
    return derive(
        union_all(leads_without_phone, leads.filter("phone IS NOT NULL")),
        phone="coalesce(phone, _found)",
        phone_kind=phone_kind("phone_raw", "coalesce(phone, _found)"),
        filled="_found IS NOT NULL",
    ).drop("_found")


def backfill_stats(matches: DataFrame) -> DataFrame:
    """Return a one-row summary with the fill rate and the number of leads per match outcome."""
    counts = aggregate(
        matches,
        contacts=sum_or_zero("contacts"),
        phoneless=sum_or_zero("leads"),
        **{
            outcome: sum_or_zero("leads", f"outcome = '{outcome}'")
            for outcome in OUTCOMES
        },
    )
    return derive(counts, fill_pct=f"coalesce({percent('filled', 'phoneless', 1)}, 0D)")
