"""Tests for the master table and marts on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from funnelmart.operators import attribution, customers, funnel, journeys, offers
from funnelmart.operators.backfill import backfill_stats
from funnelmart.plans.model import FunnelModel
from funnelmart.queries.defaults import SETTINGS
from tests.comparing import rows
from tests.samples import (
    JOURNEY_TABLES,
    A,
    B,
    C,
    D,
    E,
    make_df,
    make_lead,
    make_invoice_line,
    model,
    sources,
)

OFFER = "Gói tiết kiệm"


@pytest.fixture(scope="module")
def journey(spark):
    return model(spark, **JOURNEY_TABLES).share_work()


def test_master_preserves_revenue_and_counts_each_person_once(journey):
    sum_exprs = (
        f"sum({name})" for name in ("revenue", *journeys.FUNNEL_FLAGS, "f_walkin_order")
    )
    assert rows(
        journey.master, "count(*)", "count(DISTINCT invoice_id)", *sum_exprs
    ) == [(8, 4, 20_900_000, 5, 4, 2, 2, 1)]
    assert set(rows(journey.master, "phone", "segment")) == {
        (A, "full_journey"),
        (B, "direct_purchase"),
        (C, "booked_lost"),
        (D, "not_booked"),
        (None, "no_phone"),
        (None, "walk_in"),
    }


def test_customer_value(journey):
    assert rows(
        journey.customer_dim,
        "phone",
        "total_revenue",
        "invoices",
        "is_repeat",
        "entered_by_offer",
        "value_tier",
    ) == [
        (A, 5_000_000, 1, False, False, "mid"),
        (B, 8_900_000, 2, True, True, "high"),
    ]


def test_revenue_is_attributed_to_lead_month(journey):
    assert rows(journey.channel_efficiency) == [
        (
            "2026-01",
            "Facebook",
            5,
            4,
            2,
            2,
            13_900_000,
            1_000_000,
            200_000,
            500_000,
            13.9,
            40.0,
            6_950_000,
            13.9,
        )
    ]


def test_spend_scenario_can_replace_actual_costs(journey):
    scenarios_df = attribution.spend_scenarios(
        attribution.paid_leads_by_month(journey.people, SETTINGS), SETTINGS
    )
    assert rows(scenarios_df, "ad_id", "cost") == [
        ("SIM-BASELINE-FAC-202601", 350_000),
        ("SIM-EFFICIENCY-FAC-202601", 298_000),
        ("SIM-GROWTH-FAC-202601", 438_000),
    ]
    assert rows(
        attribution.channel_efficiency(
            journey.people, scenarios_df.filter("scenario = 'baseline'")
        ),
        "cpl",
    ) == [(70_000,)]


def test_total_rates_are_ratios_of_sums(spark):
    leads = [
        row | {"source": "Tiktok"} if row["phone_raw"] in (A, B) else row
        for row in JOURNEY_TABLES["leads"]
    ]
    costs = [
        {"month": "2026-01", "channel": channel, "cost": "2000000"}
        for channel in ("Facebook", " TIKTOK")
    ]
    scorecard_df = model(
        spark, **JOURNEY_TABLES | {"leads": leads, "ad_costs": costs}
    ).kpi
    assert rows(
        scorecard_df,
        "scope",
        "close_pct",
        "cpl",
        "cac",
        "roas",
        "all_revenue",
        "upsell_90d_pct",
    ) == [
        ("Facebook", 0.0, 666_667, None, 0.0, None, None),
        ("TOTAL", 40.0, 800_000, 2_000_000, 3.48, 20_900_000, 100.0),
        ("Tiktok", 100.0, 1_000_000, 1_000_000, 6.95, None, None),
    ]


def test_scorecard_is_empty_only_when_master_is_empty(spark):
    old_sale = [make_invoice_line("I1", "05/11/2025", A, 100)]
    assert (
        rows(
            model(
                spark, invoice_lines=old_sale, ad_costs=JOURNEY_TABLES["ad_costs"]
            ).kpi
        )
        == []
    )
    walk_in_kpi_df = model(
        spark, invoice_lines=[*old_sale, make_invoice_line("I2", "05/01/2026", None, 7)]
    ).kpi
    assert rows(
        walk_in_kpi_df,
        "scope",
        "leads",
        "close_pct",
        "cpl",
        "all_revenue",
        "avg_clv",
        "offer_buyers",
    ) == [("TOTAL", 0, None, None, 7, 100, None)]


def test_customer_journey_edge_cases(spark):
    funnel_model = model(
        spark,
        leads=[
            make_lead("01/12/2025", A, "Zalo"),
            make_lead("09/03/2026", A, "Zalo"),
            make_lead("02/03/2026", "+84 900 000 001", "Tiktok"),
            make_lead("02/03/2026", A, "Fanpage"),
            make_lead("01/12/2025", B, appt_date_raw="next week"),
            make_lead("junk", E),
            {},
        ],
        invoice_lines=[
            make_invoice_line("I0", "05/11/2025", A, 10),
            make_invoice_line("I1", "01/03/2026", A, 20),
            make_invoice_line("I2", "04/03/2026", B, 30),
            make_invoice_line("I3", "04/03/2026", C, -40),
            make_invoice_line("I4", "06/11/2025", D, 50),
        ],
    )
    assert rows(journeys.build_customer_journeys(funnel_model.people)) == [
        (A, "direct_purchase", "Tiktok", True, 20, 1),
        (B, "orphan_appointment", "other", False, 30, 1),
        (C, "walk_in", "walk_in", False, -40, 1),
    ]
    assert rows(
        funnel_model.master,
        "phone",
        "lead_seq",
        "days_to_order",
        "f_ordered",
        "f_walkin_order",
    ) == [
        (A, 3, 0, 1, 0),
        (B, None, None, 0, 1),
        (C, None, None, 0, 1),
    ]


def test_invoice_total_is_assigned_to_dated_line_with_lowest_sku(spark):
    lines = [
        make_invoice_line("I1", "01/03/2026", None, 1, sku=None),
        make_invoice_line("I1", "01/03/2026", None, 2, sku="b"),
        make_invoice_line("I1", "02/03/2026", A, 3, sku="B"),
        make_invoice_line("I1", "02/03/2026", A, 3, sku="B"),
        make_invoice_line("I1", None, A, 4, sku="A"),
        make_invoice_line("I1 ", "01/03/2026", A, "gift"),
    ]
    assert rows(
        model(spark, invoice_lines=lines).lines,
        "row_seq",
        "is_first_line",
        "revenue",
        "is_first_phoneless",
    ) == [
        (1, False, 0, False),
        (2, False, 0, True),
        (3, True, 3, False),
        (4, False, 0, False),
        (6, True, 0, False),
    ]


def test_same_day_purchase_is_cross_sell_and_later_purchase_is_upsell(spark):
    funnel_model = model(
        spark,
        invoice_lines=[
            make_invoice_line("I1", "28/02/2026", A, 1),
            make_invoice_line("I3", "01/03/2026 15:00", A, 10, OFFER),
            make_invoice_line("I2", "01/03/2026 09:00", A, 100),
            make_invoice_line("I4", "02/03/2026", A, 1000, OFFER),
            make_invoice_line("I5", "01/04/2026", A, 10_000, None),
            make_invoice_line("I6", "01/12/2026", A, 100_000),
            make_invoice_line("I7", "26/11/2026", B, 5, OFFER),
            make_invoice_line("I8", "27/11/2026", B, 0),
        ],
    )
    assert rows(funnel_model.entry_offer_funnel) == [
        (
            A,
            date(2026, 3, 1),
            OFFER,
            10,
            True,
            100,
            False,
            True,
            True,
            110_000,
            31,
            None,
        ),
        (B, date(2026, 11, 26), OFFER, 5, False, 0, False, False, False, 0, None, None),
    ]
    curve = rows(
        offers.compute_upsell_curve(
            funnel_model.entry_offer_funnel, funnel_model.dated_lines
        )
    )
    assert [curve[day - 1] for day in (5, 6, 31, 90)] == [
        (5, 2, 0, 0.0),
        (6, 1, 0, 0.0),
        (31, 1, 1, 1.0),
        (90, 0, 0, 1.0),
    ]


@pytest.mark.parametrize(
    "tiers",
    [["high"], ["low", "mid", "high", "high"], ["low", "mid", "mid", "high", "high"]],
)
def test_uneven_split_assigns_remainder_to_higher_tiers(spark, tiers):
    tied_df = make_df(
        spark,
        phone=[f"09{n}" for n in range(len(tiers))],
        total_revenue=[5] * len(tiers),
    )
    assert [
        tier
        for _, tier in rows(
            customers.assign_value_tiers(tied_df), "phone", "value_tier"
        )
    ] == tiers


def test_attribution_models_credit_different_touchpoints(spark):
    funnel_model = model(
        spark,
        leads=[
            make_lead("10/03/2026", A, "Tiktok"),
            make_lead("20/03/2026", A, "Zalo"),
            make_lead("20/03/2026", A, "Fanpage"),
        ],
        invoice_lines=[
            make_invoice_line("I1", "01/03/2026", A, 1),
            make_invoice_line("I2", "20/03/2026", A, 10),
            make_invoice_line("I3", "21/03/2026", None, 100),
        ],
    )
    assert rows(
        attribution.attribution_compare(
            funnel_model.leads, funnel_model.lines, SETTINGS
        ),
        "model",
        "channel",
        "revenue",
    ) == [
        ("cohort", "Tiktok", 11),
        ("cohort", "unattributed", 100),
        ("first_touch", "Tiktok", 10),
        ("first_touch", "unattributed", 101),
        ("last_touch", "Facebook", 10),
        ("last_touch", "unattributed", 101),
    ]


def test_shared_lead_is_counted_for_each_seller(spark):
    funnel_model = model(
        spark,
        leads=[
            make_lead("01/03/2026", A, seller="An , ,bình,\xa0an"),
            make_lead("01/03/2026", B, seller="AN"),
            make_lead("01/03/2026", C, seller=" , "),
        ],
        invoice_lines=[
            make_invoice_line("I1", "02/03/2026", A, 1),
            make_invoice_line("I2", "05/03/2026", B, 10),
            make_invoice_line("I3", "30/03/2026", B, 100),
        ],
    )
    assert rows(
        funnel.compute_seller_productivity(funnel_model.people),
        "seller_key",
        "leads",
        "revenue",
        "median_days_to_order",
    ) == [
        ("AN", 2, 111, 2.5),
        ("BÌNH", 1, 1, 1.0),
        ("UNASSIGNED", 1, 0, None),
    ]


def test_backfill_uses_only_one_to_one_name_matches(spark):
    names = ["Only  Once", "Twice", "twice", "Shared", "Unknown", "Only Once (2)", " "]
    leads = [
        make_lead("01/03/2026", "123", name=name, appt_date_raw="5/3") for name in names
    ] + [make_lead("01/03/2026", E, name="Only Once")]
    contacts = [
        ("only once", A),
        ("Renamed", A),
        ("Twice", B),
        ("Shared", C),
        ("Shared", D),
        ("Unknown", "0"),
        (None, E),
    ]
    backfilled_model = FunnelModel(
        sources(
            spark,
            leads=leads,
            contacts=[{"name": n, "phone_raw": p} for n, p in contacts],
        ),
        SETTINGS,
        True,
    )
    assert rows(
        backfilled_model.leads.filter("phone IS NOT NULL"),
        "row_seq",
        "phone",
        "phone_kind",
        "filled",
    ) == [
        (1, A, "vn", True),
        (8, E, "vn", False),
    ]
    assert rows(backfill_stats(backfilled_model.name_matches)) == [
        (5, 7, 1, 2, 1, 3, 14.3)
    ]
    assert rows(
        journeys.build_customer_journeys(backfilled_model.people), "phone", "segment"
    ) == [(A, "booked_lost"), (E, "not_booked")]
