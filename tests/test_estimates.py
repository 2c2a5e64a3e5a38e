"""Compare approximate aggregates with exact results, and evaluate models on holdout data."""

import os
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from funnelmart.operators import forecast, restatement, rule_books, scoring
from funnelmart.operators.customers import approx_customer_reach, approx_value_quantiles
from funnelmart.queries import funnel_sql, outlook
from funnelmart.queries.defaults import SETTINGS
from funnelmart.session import checkpoint
from funnelmart.settings import KeywordRule, RuleVersion
from tests.comparing import assert_same_rows, fetch, rows
from tests.samples import (
    A,
    B,
    C,
    make_arrow_table,
    make_df,
    make_lead,
    make_invoice_line,
    model,
    table,
)


@pytest.fixture(scope="module")
def largest_tables() -> str:
    """Return the path of the largest dataset, since accuracy metrics need enough data to be meaningful."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_approximate_aggregates_handle_edge_cases(spark):
    duplicate_line = make_invoice_line("I1", "02/03/2026", A, 10)
    funnel_model = model(
        spark,
        leads=[make_lead("01/03/2026", A), {}],
        invoice_lines=[
            duplicate_line,
            duplicate_line,
            make_invoice_line("I2", "02/04/2026", A, 20),
            make_invoice_line("I3", "02/04/2026", None, 1000),
            make_invoice_line("I4", "02/04/2026", B, -5),
            make_invoice_line("I5", "02/11/2025", B, 7),
            make_invoice_line("I6", "02/11/2025", C, 2),
        ],
    )
    assert rows(
        approx_customer_reach(funnel_model.sales).filter("channel = 'ALL'")
    ) == [
        ("2026-03", "ALL", 1, 10),
        ("2026-04", "ALL", 1, 20),
        ("ALL", "ALL", 1, 30),
    ]
    assert rows(approx_customer_reach(funnel_model.sales.filter("revenue < 0"))) == []
    # B's refund in the reporting window makes B a walk-in; C only appears before the window, so has no channel.
    assert rows(approx_value_quantiles(funnel_model.people, (25, 99))) == [
        ("Facebook", 25, 1, 30),
        ("Facebook", 99, 1, 30),
        ("TOTAL", 25, 3, 2),
        ("TOTAL", 99, 3, 30),
        ("walk_in", 25, 1, 7),
        ("walk_in", 99, 1, 7),
    ]


def test_scoring_period_invoices_do_not_leak_into_scores(spark, tmp_path):
    phones = [f"09000001{number:02d}" for number in range(24)]
    days = ["31/08/2026"] * 20 + ["01/10/2026"] * 4
    leads = [
        make_lead(day, phone, ("Friend", "Flyer")[i % 2])
        for i, (day, phone) in enumerate(zip(days, phones))
    ]
    training_lines = [
        make_invoice_line(phone, "30/09/2026", phone, 1)
        for phone in [*phones[:16:2], phones[1]]
    ]
    scoring_lines = [
        make_invoice_line(phone, "01/10/2026", phone, 1) for phone in phones[:21]
    ]
    pq.write_table(make_arrow_table("leads", leads), tmp_path / "leads.parquet")

    scores = []
    for lines in (training_lines, training_lines + scoring_lines):
        pq.write_table(
            make_arrow_table("invoice_lines", lines), tmp_path / "invoice_lines.parquet"
        )
        scores.append(
            rows(outlook.lead_scoring(spark, str(tmp_path)), "phone", "score")
        )
    assert scores[0] == scores[1] and len(scores[0]) == 4
    # The only buyer scores higher than both Flyer leads and ties with the other Friend lead.
    assert rows(
        outlook.lead_scoring_quality(spark, str(tmp_path)), "leads", "buyers", "auc"
    ) == [(4, 1, 2.5 / 3)]


@pytest.fixture
def after_observed_job(spark, tmp_path) -> str:
    """Observe metrics in the session, as the daily job does, and return a dataset path where only Friend leads buy."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    phones = [f"09000001{number:02d}" for number in range(12)]
    days = ["31/08/2026"] * 10 + ["01/10/2026"] * 2
    leads = [
        make_lead(day, phone, ("Friend", "Flyer")[i % 2])
        for i, (day, phone) in enumerate(zip(days, phones))
    ]
    lines = [
        make_invoice_line(phone, day, phone, 1)
        for day, phone in zip(days[::2], phones[::2])
    ]
    pq.write_table(make_arrow_table("leads", leads), tmp_path / "leads.parquet")
    pq.write_table(
        make_arrow_table("invoice_lines", lines), tmp_path / "invoice_lines.parquet"
    )
    return str(tmp_path)


def test_lead_scoring_works_after_observing_metrics(spark, after_observed_job):
    scores = dict(
        rows(outlook.lead_scoring(spark, after_observed_job), "bought", "score")
    )
    assert 0 < scores[False] < 0.5 < scores[True] < 1


def test_score_evaluation_works_after_observing_metrics(spark, after_observed_job):
    assert rows(
        outlook.lead_scoring_quality(spark, after_observed_job),
        "leads",
        "buyers",
        "auc",
    ) == [(2, 1, 1.0)]


def test_lead_scoring_meets_auc_threshold_on_holdout(spark, largest_tables):
    scored_df = outlook.lead_scoring(spark, largest_tables)
    labels_sql = f"""{funnel_sql.WITH_MODEL}
        SELECT phone, lead_date,
            EXISTS (FROM lines l WHERE l.phone = t.phone AND invoice_date - lead_date BETWEEN 0 AND 30)
        FROM touches t WHERE lead_date >= DATE '2026-10-01'"""
    assert_same_rows(scored_df.drop("score"), fetch(largest_tables, labels_sql))

    holdout_df = scored_df.filter("lead_date <= '2026-11-30'")
    outcomes = rows(holdout_df, "score", "bought")
    pos_scores, neg_scores = (
        [score for score, bought in outcomes if bought is label]
        for label in (True, False)
    )
    auc = (
        sum(
            bisect_left(neg_scores, score) + bisect_right(neg_scores, score)
            for score in pos_scores
        )
        / 2
        / len(pos_scores)
        / len(neg_scores)
    )
    assert auc >= 0.65 and 0 < outcomes[0][0] <= outcomes[-1][0] < 1
    assert scoring.evaluate_scores(holdout_df).collect()[0].auc == pytest.approx(
        auc, abs=1e-3
    )


def test_scorer_handles_unseen_categories_and_insufficient_training_data(spark):
    def make_labelled_df(*leads):
        leads_df = model(
            spark,
            leads=[
                make_lead("02/03/2026", None, source, name=str(bought))
                for source, bought in leads
            ],
        ).leads
        return leads_df.selectExpr(*scoring.CHAT_COLUMNS, "name = 'True' AS bought")

    test_df = make_labelled_df(
        (" friend", False), ("Flyer", False), ("Never seen", False), (None, False)
    )
    train_df = make_labelled_df(
        *[("Friend", True), ("Flyer", False)] * 20, ("Friend", False), ("Flyer", True)
    )
    scores = dict(
        rows(scoring.LeadScorer.train(train_df).score(test_df), "source", "score")
    )
    assert scores["Flyer"] < scores["Never seen"] == scores[None] < scores[" friend"]
    for small_df, base_rate in (
        (make_labelled_df(), 0.5),
        (make_labelled_df(("Flyer", False), ("Flyer", False)), 0.25),
    ):
        assert set(
            rows(scoring.LeadScorer.train(small_df).score(test_df), "score")
        ) == {(base_rate,)}


def test_forecast_error_is_within_tolerance_on_holdout(spark, largest_tables):
    forecasts = rows(outlook.revenue_forecast(spark, largest_tables))
    actuals = dict(
        fetch(
            largest_tables,
            f"{funnel_sql.WITH_MODEL} SELECT invoice_date, sum(revenue) FROM lines GROUP BY 1",
        )
    )
    assert [row[:2] for row in forecasts] == [
        (day, actuals.get(day, 0)) for day in (date(2026, 12, n) for n in range(1, 29))
    ]
    assert sum(
        abs(predicted - actual) for _, actual, predicted in forecasts
    ) <= 0.2 * sum(actual for _, actual, _ in forecasts)


def test_forecast_error_distinguishes_absolute_error_from_bias(spark, tmp_path):
    lines = [
        make_invoice_line("I1", "30/11/2026", A, 100),
        make_invoice_line("I2", "01/12/2026", None, 1400),
        make_invoice_line("I3", None, A, 9),
    ]
    pq.write_table(
        make_arrow_table("invoice_lines", lines), tmp_path / "invoice_lines.parquet"
    )
    assert_same_rows(
        outlook.revenue_forecast_error(spark, str(tmp_path)),
        [(28, 100 * 4000 / 1400, 100.0)],
    )


def test_forecast_ignores_gaps_and_future_data(spark):
    start = date(2026, 6, 1)
    past_dates = [
        start - timedelta(days_ago)
        for days_ago in range(1, 120)
        if not 10 < days_ago < 45
    ]
    lines_df = make_df(
        spark,
        invoice_date=[*past_dates, start],
        revenue=[*(100 * (day.weekday() + 1) for day in past_dates), 10**9],
    )
    forecast_df = forecast.forecast_revenue(lines_df, start, days=7)
    assert [
        (actual, round(predicted)) for _, actual, predicted in rows(forecast_df)
    ] == [(10**9, 100), *((0, 100 * n) for n in range(2, 8))]
    for history_df in (
        lines_df.filter(f"invoice_date = '{start}'"),
        lines_df.selectExpr("invoice_date", "-revenue AS revenue"),
    ):
        assert rows(
            forecast.forecast_revenue(history_df, start, days=2), "forecast"
        ) == [(0.0,), (0.0,)]


def test_rule_only_relabels_leads_from_its_effective_date(spark):
    funnel_model = model(
        spark,
        leads=[
            make_lead("01/02/2026", A, "Flyer"),
            make_lead("01/06/2026", B, "Flyer"),
        ],
        invoice_lines=[
            make_invoice_line("I1", "02/06/2026", A, 1),
            make_invoice_line("I2", "02/06/2026", B, 10),
        ],
    )
    version = RuleVersion(
        "new", date(2026, 6, 1), new_channels=(KeywordRule("print", ("flyer",)),)
    )
    rule_sets = rule_books.build_rule_sets_from_settings(
        spark, replace(SETTINGS, rule_versions=(version,))
    )
    restated_df = restatement.restate_metrics(
        funnel_model.master,
        funnel_model.lines,
        table(spark, "source_aliases"),
        rule_sets,
    )
    assert rows(
        restated_df.filter("dimension = 'channel'"),
        "rule_version",
        "label",
        "leads",
        "revenue",
        "revenue_change",
    ) == [
        ("as_dated", "other", 1, 1, -10),
        ("as_dated", "print", 1, 10, 10),
        ("current", "other", 2, 11, 0),
        ("current", "print", 0, 0, 0),
        ("new", "other", 0, 0, -11),
        ("new", "print", 2, 11, 11),
    ]


def test_stored_rule_sets_restate_sources_and_offer_funnel(spark):
    def make_rule(
        kind: str, label: str | None, *keywords: str, **validity: date
    ) -> dict:
        return {
            "version": 3,
            "kind": kind,
            "label": label,
            "keywords": list(keywords),
            **validity,
        }

    funnel_model = model(
        spark,
        leads=[
            make_lead("31/05/2026", A, "Za lo"),
            make_lead("01/06/2026", B, "Za lo"),
        ],
        invoice_lines=[
            make_invoice_line("I1", "30/06/2026", A, 1, "Trial (a.m.)"),
            make_invoice_line("I2", "30/06/2026", A, 20),
            make_invoice_line("I3", "09/07/2026", A, 300),
            make_invoice_line("I4", "01/07/2026", B, 4000, "Trial (a.m.)"),
        ],
    )
    rules = [
        *(
            make_rule("channel", "everything", *keywords)
            for keywords in ([], [" "], [".*"])
        ),
        make_rule("channel", None, "ZALO"),
        make_rule("source", "Zalo", "za lo", valid_from=date(2026, 6, 1)),
        make_rule("source", "Chained", "zalo"),
        make_rule("channel", "chat", "ZA", "ALO"),
        make_rule("offer", "trial", "(A.M.)", valid_to=date(2026, 6, 30)),
    ]
    rule_sets = rule_books.build_rule_sets_from_table(
        table(spark, "rule_versions", rules), SETTINGS
    )
    restated_df = restatement.restate_metrics(
        funnel_model.master,
        funnel_model.lines,
        table(spark, "source_aliases"),
        rule_sets,
    )
    changed_df = restated_df.filter(
        "revenue_change != 0 AND dimension != 'product_category'"
    )
    assert rows(
        changed_df, "dimension", "label", "buyers_change", "revenue_change"
    ) == [
        ("channel", "chat", 1, 4000),
        ("channel", "other", -1, -4000),
        ("entry_offer", "other", -1, -1),
        ("entry_offer", "trial", 1, 1),
        ("offer_funnel", "cross_sell", 1, 20),
        ("offer_funnel", "offer", 1, 1),
        ("offer_funnel", "upsell", 1, 300),
    ]


def test_first_stored_rule_set_matches_current_and_all_sets_preserve_totals(
    spark, data_dir
):
    restated_df = checkpoint(outlook.restate_by_rule_book(spark, data_dir))
    first_version_df = restated_df.filter(
        "rule_version = 'version_1' AND dimension != 'entry_offer'"
    )
    assert set(
        rows(first_version_df, "leads_change", "buyers_change", "revenue_change")
    ) == {(0, 0, 0)}
    totals_df = (
        restated_df.filter("dimension != 'offer_funnel'")
        .groupBy("rule_version", "dimension")
        .sum("leads", "revenue")
    )
    assert len({total[2:] for total in rows(totals_df)}) == 1
