"""Test each data quality check at its threshold using injected faults."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from funnelmart.operators import checks, lead_findings, ledger
from funnelmart.operators.checks import QualityBaseline
from funnelmart.operators.cleaning import (
    clean_ad_costs,
    clean_invoice_lines,
    dated_lines,
    parse_leads,
)
from funnelmart.operators.frames import derive
from funnelmart.queries.defaults import SETTINGS
from funnelmart.session import checkpoint
from tests.comparing import rows
from tests.samples import (
    JOURNEY_TABLES,
    LOOKUP_TABLES,
    A,
    make_lead,
    make_invoice_line,
    model,
    table,
)


def get_check_statuses(report) -> dict[str, str]:
    return dict(rows(report, "check_name", "status"))


def get_non_ok_checks(report) -> dict[str, str]:
    return {
        name: status
        for name, status in get_check_statuses(report).items()
        if status != "OK"
    }


@pytest.fixture(scope="module")
def journey(spark):
    return model(spark, **JOURNEY_TABLES).share_work()


VALID_LEAD = make_lead("20/03/2026", A, appt_date_raw="21/03/2026")
REVERSED_DATES_LEAD = VALID_LEAD | {"appt_date_raw": "19/03/2026"}


def make_swapped_date_leads(*months: str) -> list[dict]:
    return [
        make_lead(f"{day}/{month}", A) for month in months for day in (1, 2, 3, 4, 12)
    ]


@pytest.mark.parametrize(
    ("leads", "expected"),
    [
        ([{}], {"leads_not_empty": "FAIL"}),
        (
            [
                VALID_LEAD,
                make_lead(" ", None),
                make_lead("20/03/2026", A, appt_date_raw="1/3"),
            ],
            {},
        ),
        ([VALID_LEAD] * 19 + [REVERSED_DATES_LEAD], {"appt_before_lead": "FAIL"}),
        ([VALID_LEAD] * 20 + [REVERSED_DATES_LEAD], {"appt_before_lead": "WARN"}),
        (make_swapped_date_leads("3/2026", "1/2027"), {}),
        (make_swapped_date_leads("3/2026", "4/2026")[1:], {}),
        (make_swapped_date_leads("3/2026", "5/2027"), {"day_month_swap": "FAIL"}),
        (
            [VALID_LEAD] * 48
            + [VALID_LEAD | {"source": " FANPGE"}, VALID_LEAD | {"source": "New"}],
            {},
        ),
        (
            [VALID_LEAD] * 48 + [VALID_LEAD | {"source": "New"}],
            {"sources_in_catalog": "WARN"},
        ),
        (
            [make_lead("31/12/2024", "123"), make_lead("soon", A)],
            dict.fromkeys(
                [
                    "leads_before_window",
                    "dates_out_of_range",
                    "dates_unreadable",
                    "phones_invalid",
                ],
                "WARN",
            ),
        ),
    ],
)
def test_lead_checks(spark, leads, expected):
    aliases = table(spark, "source_aliases", LOOKUP_TABLES["source_aliases"])
    assert (
        get_non_ok_checks(
            checks.check_leads(
                parse_leads(table(spark, "leads", leads), SETTINGS), aliases, SETTINGS
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([], {"invoices_not_empty": "FAIL", "invoice_months": "FAIL"}),
        (["31/12/2026", "03/01/2027"], {}),
        (["02/01/2027"], {"invoice_freshness": "WARN"}),
        (["30/11/2025", "01/01/2026"], {"invoice_freshness": "WARN"}),
        (["30/11/2026", "09/01/2027"], {"invoice_months": "FAIL"}),
    ],
)
def test_invoice_checks(spark, days, expected):
    lines = dated_lines(
        table(
            spark, "invoice_lines", [make_invoice_line(day, day, A, 1) for day in days]
        ),
        SETTINGS,
    )
    assert get_non_ok_checks(checks.check_invoices(lines, SETTINGS)) == expected


@pytest.mark.parametrize(
    ("fault", "failed"),
    [
        ({}, []),
        ({"revenue": "revenue + 1"}, ["revenue_conserved"]),
        ({"invoice_id": "nullif(invoice_id, 'I1')"}, ["invoices_conserved"]),
        ({"f_inbox": "1"}, ["funnel_unique"]),
        ({"f_booked": "0"}, ["funnel_narrows"]),
        ({"segment": "nullif(segment, 'walk_in')"}, ["segments_known"]),
    ],
)
def test_master_checks_detect_broken_join(journey, fault, failed):
    report = checks.check_master(
        checkpoint(derive(journey.master, **fault)), journey.lines, SETTINGS
    )
    assert get_non_ok_checks(report) == dict.fromkeys(failed, "FAIL")


def test_finds_ad_cost_issues(spark, journey):
    assert rows(checks.find_ad_cost_issues(journey.people, journey.costs)) == []
    costs_with_typos = [
        {"month": "2026-02", "channel": channel, "cost": "5"}
        for channel in ("Facebok", "facebok", "Facebok", "WALK_IN")
    ]
    assert rows(
        checks.find_ad_cost_issues(
            journey.people, clean_ad_costs(table(spark, "ad_costs", costs_with_typos))
        )
    ) == [
        ("month_without_cost", "2026-01", 5),
        ("unknown_channel", "Facebok", 10),
        ("unknown_channel", "facebok", 5),
    ]
    zero_costs = clean_ad_costs(
        table(
            spark, "ad_costs", [{"month": "2026-02", "channel": "Tiktok", "cost": "0"}]
        )
    )
    assert rows(checks.find_ad_cost_issues(journey.people, zero_costs)) == [
        ("no_costs", "", 0)
    ]
    assert get_check_statuses(checks.check_ad_costs(journey.people, zero_costs)) == {
        "ad_costs": "WARN"
    }


@pytest.mark.parametrize(
    ("baseline", "expected"),
    [
        (None, ("WARN", "OK", "OK")),
        (QualityBaseline(2, 1000, date(2027, 1, 1)), (None, "OK", "OK")),
        (QualityBaseline(3, 999, date(2027, 1, 1)), (None, "FAIL", "FAIL")),
        (QualityBaseline(1, 0, date(2027, 1, 1)), (None, "OK", "OK")),
    ],
)
def test_drift_is_measured_at_baseline_cutoff(spark, baseline, expected):
    february_settings = replace(SETTINGS, as_of=datetime(2027, 2, 1, 6, 15))
    leads = parse_leads(
        table(spark, "leads", [VALID_LEAD, VALID_LEAD]), february_settings
    )
    lines = clean_invoice_lines(
        table(
            spark,
            "invoice_lines",
            [
                make_invoice_line("I1", "31/12/2026", A, 1010),
                make_invoice_line("I2", "15/01/2027", A, 5000),
            ],
        ),
        february_settings,
    )
    statuses = get_check_statuses(
        checks.check_sources(
            leads, lines, table(spark, "source_aliases"), february_settings, baseline
        )
    )
    assert (
        tuple(map(statuses.get, ("baseline", "lead_rows", "closed_revenue")))
        == expected
    )


def test_late_arriving_line_overriding_invoice_revenue_counts_as_drift(spark):
    lines = [
        make_invoice_line(
            "I1", "10/01/2026", A, 1000, sku="B", loaded_on=date(2026, 1, 10)
        ),
        make_invoice_line(
            "I1", "10/01/2026", A, 900, sku="A", loaded_on=date(2026, 2, 6)
        ),
        make_invoice_line(
            "I1", "10/01/2026", A, 1, sku="C", loaded_on=date(2026, 4, 1)
        ),
        make_invoice_line("I2", "02/02/2026", A, 50, loaded_on=date(2026, 2, 2)),
    ]
    drift = ledger.compute_revenue_drift(
        table(spark, "invoice_lines", lines),
        [date(2026, month, 5) for month in (1, 2, 3)],
        SETTINGS,
    )
    assert [row[2:] for row in rows(drift)] == [
        (0, 0, None, "OK"),
        (1000, 900, 10.0, "FAIL"),
        (950, 950, 0.0, "OK"),
    ]


def test_volume_baseline_skips_missing_months(spark):
    volumes = {1: 4, 2: 4, 5: 4, 6: 2, 7: 1}
    lines = [
        make_invoice_line(f" I{n}", f"01/{month}/2020", A, 1)
        for month, count in volumes.items()
        for n in range(count)
    ]
    monthly_totals = ledger.compute_ledger_totals(
        ledger.build_ledger_entries(
            table(
                spark,
                "invoice_lines",
                [*lines, make_invoice_line("I0", "02/07/2020", A, 9)],
            )
        )
    )
    assert rows(
        ledger.flag_volume_drops(monthly_totals, SETTINGS),
        "month",
        "revenue",
        "recent_mean",
        "volume_drop",
    )[2:] == [
        ("2020-05", 4, None, False),
        ("2020-06", 2, 4.0, False),
        ("2020-07", 1, 10 / 3, True),
    ]


def test_reports_both_date_issues_for_same_row(spark):
    leads = parse_leads(
        table(
            spark,
            "leads",
            [
                make_lead("20/03/2062", A, appt_date_raw="21/03/2026"),
                make_lead(None, A),
                VALID_LEAD,
            ],
        ),
        SETTINGS,
    )
    assert rows(
        lead_findings.find_lead_date_issues(leads, SETTINGS), "row_seq", "reason"
    ) == [(1, "appt_before_lead"), (1, "suspect_date")]
