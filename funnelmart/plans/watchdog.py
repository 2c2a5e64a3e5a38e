"""Monitor the daily job externally, since a job that has stopped running cannot report its own failure."""

import logging
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from funnelmart.functions.literals import literal
from funnelmart.operators.checks import HEARTBEAT
from funnelmart.operators.frames import aggregate
from funnelmart.settings import Settings
from funnelmart.sources.store import Store

log = logging.getLogger(__name__)


def check_job_health(
    output: str, raw_lines: DataFrame, settings: Settings, *, expect_marts: bool = False
) -> DataFrame:
    """Return a one-row health report for the daily job's store at ``output``, as of ``settings.as_of``.

    ``alert`` is the most severe of ``no_heartbeat``, ``overdue`` and ``failed_checks``, or ``none``. ``last_load``
    is the latest invoice load date, included because a late load is the usual cause of stale data.

    A check-only run, or one that fails after writing its report, also records a heartbeat. With ``expect_marts``,
    ``none`` therefore becomes ``not_published`` unless the published marts meet the heartbeat freshness threshold.
    """
    alert = "no_heartbeat"
    age_hours = None
    failed_checks = None
    if last_run := _read_last_run(raw_lines.sparkSession, output):
        ran_at, failed_checks = last_run
        age_hours = (settings.as_of.replace(tzinfo=None) - ran_at) / timedelta(hours=1)
        if age_hours > settings.limits.heartbeat_hours:
            alert = "overdue"
        else:
            alert = "failed_checks" if failed_checks else "none"
    if (
        alert == "none"
        and expect_marts
        and not _has_recent_marts(raw_lines.sparkSession, output, settings)
    ):
        alert = "not_published"
    return aggregate(
        raw_lines.filter(f"loaded_on <= {literal(settings.today)}"),
        look_day=literal(settings.today),
        alert=literal(alert),
        age_hours=f"double({literal(age_hours)})",
        failed=f"string({literal(failed_checks)})",
        last_load="max(loaded_on)",
    )


def _has_recent_marts(spark: SparkSession, output: str, settings: Settings) -> bool:
    cutoff = settings.as_of.replace(tzinfo=None) - timedelta(
        hours=settings.limits.heartbeat_hours
    )
    published_as_of = Store(spark, output).state.get("live_as_of")
    return (
        published_as_of is not None
        and datetime.fromisoformat(published_as_of) >= cutoff
    )


def _read_last_run(spark: SparkSession, output: str) -> tuple[datetime, str] | None:
    """Return the stored quality report's timestamp and failed checks, or ``None`` if it is missing or unreadable."""
    try:
        report = {
            row.check_name: row
            for row in Store(spark, output).read("dq_status").collect()
        }
        failed_checks = sorted(
            name for name, row in report.items() if row.status == "FAIL"
        )
        return datetime.fromisoformat(report[HEARTBEAT].note), ",".join(failed_checks)
    except (
        LookupError,
        TypeError,
        ValueError,
        AttributeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.warning(
            "no readable quality report in %s (%s)", output, type(error).__name__
        )
        return None
