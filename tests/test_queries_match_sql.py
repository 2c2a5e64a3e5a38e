"""Compare every query that has a SQL equivalent against its reference SQL on the full sample tables."""

import re

import pytest

from funnelmart.queries import (
    cleaning,
    cleaning_sql,
    funnel,
    funnel_sql,
    outlook,
    outlook_sql,
    quality,
    quality_sql,
    revisions,
    revisions_sql,
)
from funnelmart.queries.defaults import SETTINGS, open_model
from tests.comparing import assert_matches_sql, assert_same_rows, fetch, rows
from tests.conftest import configured

REFERENCE_SQL = {
    cleaning.load_leads: cleaning_sql.CLEAN_LEADS,
    cleaning.load_invoice_lines: cleaning_sql.CLEAN_INVOICE_LINES,
    cleaning.load_ad_costs: cleaning_sql.CLEAN_AD_COSTS,
    cleaning.load_contacts: cleaning_sql.CLEAN_CONTACTS,
    cleaning.normalize_phones: cleaning_sql.PHONE_KEYS,
    cleaning.parse_dates: cleaning_sql.PARSED_DAYS,
    cleaning.parse_months: cleaning_sql.PARSED_MONTHS,
    cleaning.parse_amounts: cleaning_sql.PARSED_AMOUNTS,
    cleaning.infer_appointment_years: cleaning_sql.BOOKING_DAYS,
    cleaning.apply_source_aliases: cleaning_sql.CORRECTED_SOURCES,
    cleaning.classify_channels: cleaning_sql.LEAD_CHANNELS,
    cleaning.backfill_phones: cleaning_sql.BACKFILLED_PHONES,
    cleaning.backfill_stats: cleaning_sql.BACKFILL_COUNTS,
    cleaning.migrate_legacy_leads: cleaning_sql.MIGRATED_LEADS,
    cleaning.reconcile_migration: cleaning_sql.MIGRATION_COUNTS,
    funnel.first_touch_leads: funnel_sql.FIRST_TOUCHES,
    funnel.phoneless_leads: funnel_sql.PHONELESS_LEADS,
    funnel.first_appointments: funnel_sql.FIRST_APPOINTMENTS,
    funnel.customer_journeys: funnel_sql.JOURNEYS,
    funnel.build_master: funnel_sql.MASTER,
    funnel.classify_products: funnel_sql.PRODUCT_LABELS,
    funnel.product_demand: funnel_sql.PRODUCT_DEMAND,
    funnel.daily_facts: funnel_sql.DAILY_FACTS,
    funnel.funnel_daily: funnel_sql.FUNNEL_DAILY,
    funnel.funnel_conversion: funnel_sql.FUNNEL_CONVERSION,
    funnel.seller_productivity: funnel_sql.SELLER_PRODUCTIVITY,
    funnel.run_summary: funnel_sql.RUN_SUMMARY,
    funnel.channel_efficiency: funnel_sql.CHANNEL_EFFICIENCY,
    funnel.kpi_scorecard: funnel_sql.SCORECARD,
    funnel.ad_efficiency: funnel_sql.AD_EFFICIENCY,
    funnel.paid_leads_by_month: funnel_sql.PAID_LEADS,
    funnel.spend_scenarios: funnel_sql.SPEND_SCENARIOS,
    funnel.revenue_share: funnel_sql.REVENUE_SHARE,
    funnel.revenue_scopes: funnel_sql.REVENUE_SCOPES,
    funnel.attribution_compare: funnel_sql.ATTRIBUTION_MODELS,
    quality.check_leads: quality_sql.LEAD_CHECKS,
    quality.check_invoices: quality_sql.INVOICE_CHECKS,
    quality.check_master: quality_sql.MASTER_CHECKS,
    quality.check_ad_costs: quality_sql.COST_FINDINGS,
    quality.check_drift: quality_sql.REVENUE_DRIFT,
    quality.needs_fix: quality_sql.ROWS_TO_FIX,
    quality.booked_without_phone: quality_sql.BOOKED_WITHOUT_PHONE,
    quality.day_month_swaps: quality_sql.LEAD_MONTHS,
    quality.top_early_dates: quality_sql.TOP_EARLY_DATES,
    quality.unknown_sources: quality_sql.UNKNOWN_SOURCES,
    quality.monthly_ledger: quality_sql.MONTHLY_LEDGER,
    quality.missing_invoice_months: quality_sql.INVOICE_MONTHS,
    quality.empty_day_runs: quality_sql.EMPTY_DAY_RUNS,
    revisions.validate_submissions: revisions_sql.VALIDATION_ERRORS,
    revisions.same_day_duplicates: revisions_sql.SAME_DAY_DUPLICATES,
    revisions.detect_central_edits: revisions_sql.CENTRAL_EDITS,
    revisions.revision_decisions: revisions_sql.DECISIONS,
    revisions.sync_lead_revisions: revisions_sql.SYNCED_LEADS,
    revisions.sync_acknowledgements: revisions_sql.ACKNOWLEDGED_ROWS,
    revisions.reopen_leads: revisions_sql.REOPENED_LEADS,
    revisions.revision_audit_log: revisions_sql.AUDIT_LOG,
    revisions.seller_history: revisions_sql.SELLER_HISTORY,
    revisions.revision_error_queue: revisions_sql.ERROR_QUEUE,
    revisions.seller_sync_status: revisions_sql.SELLER_STATUS,
    revisions.resolve_conflicts: revisions_sql.RESOLVED_CONFLICTS,
    revisions.close_leads: revisions_sql.CLOSED_LEADS,
    revisions.todays_worklist: revisions_sql.WORKLIST,
    revisions.replay_lead_status: revisions_sql.LEAD_STATUSES,
    revisions.seller_roster: revisions_sql.NEW_SELLERS,
    revisions.rebuild_catalog: revisions_sql.REBUILT_CATALOG,
    outlook.restate_by_rule_version: outlook_sql.RESTATED_MARTS,
    outlook.classify_by_rule_book: outlook_sql.LATEST_RULE_VERSION_LABELS,
}

# Queries that use a different execution path when their input is large or has hot keys.
SKEW_AWARE_QUERIES = (
    funnel.build_master,
    revisions.same_day_duplicates,
    revisions.revision_audit_log,
    revisions.revision_error_queue,
    revisions.replay_lead_status,
)


@pytest.fixture
def computed(spark, monkeypatch) -> list:
    """Record every DataFrame checkpointed, written or collected during the test, which covers all executed work."""
    recorded_dfs, df_class = [], type(spark.range(0))

    def record_calls(action):
        def wrapper(self, *args):
            recorded_dfs.append(self)
            return action(self, *args)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, record_calls(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(record_calls(df_class.write.fget)))
    return recorded_dfs


def get_physical_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().sparkPlan().toString()


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=_name)
def test_query_matches_sql_without_cartesian_joins_or_python_udfs(
    spark, data_dir, computed, query
):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])
    for df in computed:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas",
            get_physical_plan(df),
        )


def test_master_scans_invoice_lines_once_and_marts_prune_columns(
    spark, data_dir, computed
):
    master_df = funnel.build_master(spark, data_dir)
    assert (
        sum(
            get_physical_plan(df).count("time_raw:string")
            for df in (*computed, master_df)
        )
        == 1
    )
    mart_plan = get_physical_plan(
        open_model(spark, data_dir, SETTINGS).share_work().channel_efficiency
    )
    assert (
        "lead_date:date" in mart_plan
        and "customer_info" not in mart_plan
        and "ExistingRDD" not in mart_plan
    )


@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES, ids=_name)
def test_skew_handling_path_matches_sql(spark, data_dir, as_if_large, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_quality_report(spark, data_dir):
    report_df = quality.quality_report(spark, data_dir)
    assert_matches_sql(report_df.drop("note"), data_dir, quality_sql.REPORT_VALUES)
    notes = dict(rows(report_df, "check_name", "note"))
    assert all(notes.values()) and notes["heartbeat"] == "2027-01-06 06:15:00"


def test_submit_drafts(spark, data_dir):
    submitted_df = revisions.submit_drafts(spark, data_dir)
    assert_matches_sql(
        submitted_df.drop("batch_id"), data_dir, revisions_sql.SUBMITTED_DRAFTS
    )
    batches = set(
        rows(submitted_df.filter("status = 'READY'"), "seller_id", "batch_id")
    )
    assert (
        len(batches)
        == len({seller for seller, _ in batches})
        == len({batch for _, batch in batches if batch})
    )


def test_submission_problems_has_one_row_per_validation_error(spark, data_dir):
    problems_df = revisions.submission_problems(spark, data_dir)
    validation_rows = fetch(data_dir, revisions_sql.VALIDATION_ERRORS)
    assert_same_rows(
        problems_df.selectExpr("row_seq", "code", "field != '' AND message != ''"),
        [
            (row_seq, error.partition(":")[0], True)
            for row_seq, is_valid, errors, *_ in validation_rows
            if not is_valid
            for error in errors.split(",")
        ],
    )
