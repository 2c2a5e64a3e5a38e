"""Predictive and what-if queries: lead scoring, revenue forecasting, and restatement under alternative rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.functions.literals import literal
from funnelmart.operators import forecast, restatement, rule_books, scoring
from funnelmart.operators.frames import project
from funnelmart.operators.journeys import get_first_touch_leads
from funnelmart.queries.defaults import SETTINGS, open_model
from funnelmart.session import checkpoint
from funnelmart.settings import Settings
from funnelmart.sources.tables import Sources

log = logging.getLogger(__name__)


def lead_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Train on older leads, predict each recent lead's 30-day purchase probability, and log holdout metrics."""
    scored = _score_recent_leads(spark, data_dir, settings)
    log.info(
        "lead scoring on held-out leads: %s",
        _evaluate_holdout(scored, settings).collect()[0].asDict(),
    )
    return scored


def lead_scoring_quality(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Evaluate the ranking quality and prediction error of the lead scores on the holdout set."""
    return _evaluate_holdout(_score_recent_leads(spark, data_dir, settings), settings)


def revenue_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Forecast four weeks of daily revenue from prior history, return it with actuals, and log the error."""
    forecast_df = checkpoint(_build_forecast(spark, data_dir, settings))
    log.info(
        "revenue forecast on held-out days: %s",
        forecast.compute_forecast_error(forecast_df).collect()[0].asDict(),
    )
    return forecast_df


def revenue_forecast_error(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the forecast error over the four-week holdout period."""
    return forecast.compute_forecast_error(_build_forecast(spark, data_dir, settings))


def restate_by_rule_version(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Restate channel, category and entry-offer funnel metrics under the configured rules and each dated revision."""
    return _build_restated_marts(
        spark,
        data_dir,
        settings,
        rule_books.build_rule_sets_from_settings(spark, settings),
    )


def restate_by_rule_book(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Restate channel, category and entry-offer funnel metrics under each stored set of dated marketing rules."""
    rule_sets = rule_books.build_rule_sets_from_table(
        Sources(spark, data_dir)[schemas.RULE_VERSIONS], settings
    )
    return _build_restated_marts(spark, data_dir, settings, rule_sets).drop(
        "effective_from"
    )


def classify_by_rule_book(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Assign each master row a channel, category, group and entry offer using the latest marketing rule set."""
    model = open_model(spark, data_dir, settings).share_lines()
    rule_sets = rule_books.build_rule_sets_from_table(
        model.sources[schemas.RULE_VERSIONS], settings
    )
    aliases = model.sources[schemas.SOURCE_ALIASES]
    latest_index = len(rule_sets.books) - 1
    return project(
        restatement.relabel_master(
            model.master, aliases, rule_sets, latest_index, settings.rules
        ),
        "phone",
        "line_seq",
        "lead_seq",
        "channel",
        "product_category",
        "product_group",
        "entry_offer",
    )


def _build_restated_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    books: list[rule_books.RuleSet],
) -> DataFrame:
    model = open_model(spark, data_dir, settings).share_lines()
    return restatement.restate_metrics(
        model.master, model.lines, model.sources[schemas.SOURCE_ALIASES], books
    )


def _build_forecast(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return forecast.forecast_revenue(
        open_model(spark, data_dir, settings).lines, settings.outlook.forecast_from
    )


def _score_recent_leads(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    model = open_model(spark, data_dir, settings)
    first_touches = project(
        get_first_touch_leads(model.leads, settings), "phone", *scoring.CHAT_COLUMNS
    )
    labelled = checkpoint(scoring.label_leads(first_touches, model.lines))
    scorer = scoring.LeadScorer.train(
        labelled.filter(f"lead_date < {literal(settings.outlook.train_before)}")
    )
    recent_leads = labelled.filter(
        f"lead_date >= {literal(settings.outlook.score_from)}"
    )
    return project(scorer.score(recent_leads), "phone", "lead_date", "score", "bought")


def _evaluate_holdout(scored: DataFrame, settings: Settings) -> DataFrame:
    return scoring.evaluate_scores(
        scored.filter(f"lead_date < {literal(settings.outlook.judge_before)}")
    )
