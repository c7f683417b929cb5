"""Shared inputs of the jobs: the merged leads and bookings and their derivations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import joins, prepare
from leadlens.operators.upsert import upsert_bookings, upsert_leads
from leadlens.sources.tables import load


def leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_leads(load(spark, data_dir, "lead_rows"))


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_bookings(load(spark, data_dir, "booking_rows"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_outcomes(leads(spark, data_dir))


def decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).where("outcome IS NOT NULL")


def enriched(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Leads with outcome, booking fields, durations, calendar, ratios and clean booking type."""
    df = joins.enrich_with_bookings(labelled(spark, data_dir), bookings(spark, data_dir))
    df = prepare.add_durations(df, as_of)
    df = prepare.add_calendar(df)
    df = prepare.add_ratios(df)
    return prepare.add_clean_booking_type(df)


def with_locality(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return joins.phone_locality(prepare.add_contacts(df), load(spark, data_dir, "area_codes"),
                                load(spark, data_dir, "us_states"))
