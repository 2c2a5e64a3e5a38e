"""Default settings and helpers shared by the predefined queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from funnelmart.plans.model import FunnelModel
from funnelmart.session import new_scratch_path
from funnelmart.settings import Settings
from funnelmart.sources.store import Store
from funnelmart.sources.tables import Sources

SETTINGS = Settings(as_of=datetime(2027, 1, 6, 6, 15))
# The lead desk job runs shortly before the daily job.
SYNC_SETTINGS = Settings(as_of=datetime(2027, 1, 6, 6, 0))


def open_model(
    spark: SparkSession, data_dir: str, settings: Settings, backfill: bool = False
) -> FunnelModel:
    """Create the funnel model over the raw tables in ``data_dir``."""
    return FunnelModel(Sources(spark, data_dir), settings, backfill)


def create_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, purpose))
