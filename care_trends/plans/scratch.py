"""Temporary stores for running jobs without modifying the source data folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from care_trends.sources.store import Store
from care_trends.storage import create_temp_folder


def allocate_scratch_database(spark: SparkSession) -> tuple[str, str]:
    """An unused database name, and a location for it that lasts until the application ends."""
    return f"scratch_{uuid.uuid4().hex}", create_temp_folder(spark).path


def create_scratch_store(
    spark: SparkSession,
    organisation: DataFrame | None = None,
    monthly: DataFrame | None = None,
) -> Store:
    """Create a temporary store seeded with copies of the given tables."""
    store = Store.open(spark, *allocate_scratch_database(spark))
    if organisation is not None:
        store.append_organisations(organisation)
    if monthly is not None:
        store.append_monthly(monthly)
    return store
