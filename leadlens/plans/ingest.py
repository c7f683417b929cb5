"""Ingest jobs: merge export rows into the current leads and bookings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.upsert import lead_keys, upsert_bookings, upsert_leads
from leadlens.session import shared_dir
from leadlens.sources import store
from leadlens.sources.tables import load

LEADS_TABLE = "leads"
BOOKINGS_TABLE = "bookings"


def upsert_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every lead export row into the leads table and publish it as a new version."""
    merged = upsert_leads(load(spark, data_dir, "lead_rows"))
    return store.publish(merged, shared_dir(spark, LEADS_TABLE))


def upsert_booking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every booking export row into the bookings table and publish it as a new version."""
    merged = upsert_bookings(load(spark, data_dir, "booking_rows"))
    return store.publish(merged, shared_dir(spark, BOOKINGS_TABLE))


def derive_lead_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead key of every distinct export row and where it came from."""
    return lead_keys(load(spark, data_dir, "lead_rows"))
