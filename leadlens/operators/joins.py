"""Joins between leads, bookings and the lookups.

Leads and bookings both come out of a ``groupBy`` on their key, so a join on
``box_key`` reuses that hash partitioning.  Joins on contacts (email, phone)
face a hot key: one planner contact sits on a large share of leads.  Their
booking side is first reduced to one row per contact with a partial
aggregation, and adaptive execution either broadcasts it (its size measured at
run time) or splits the hot partition of the lead side.  Fixed-size lookups
(states, area codes) are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.text import area_code, email_norm, phone10


def enrich_with_bookings(leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """Left join by exact key: deal value, event type and region; lead's booking type wins."""
    b = bookings.select(F.col("box_key"), F.col("booking_type").alias("_b_booking_type"),
                        "actual_deal_value", "event_type", "region", F.lit(True).alias("_has"))
    return (leads.join(b, "box_key", "left")
            .withColumn("booking_type", F.coalesce(F.col("booking_type"), F.col("_b_booking_type")))
            .withColumn("has_booking", F.coalesce(F.col("_has"), F.lit(False)))
            .drop("_b_booking_type", "_has"))


def state_codes(us_states: DataFrame) -> DataFrame:
    """Lookup from upper-case state name or code to the state code (fixed size)."""
    by_name = us_states.select(F.upper(F.trim("state_name")).alias("_state_key"), "state_code")
    by_code = us_states.select(F.upper(F.trim("state_code")).alias("_state_key"), "state_code")
    return by_name.unionByName(by_code).dropDuplicates(["_state_key"])


def phone_locality(leads: DataFrame, area_codes: DataFrame, us_states: DataFrame) -> DataFrame:
    """phone_state from the area code, lead_state_code from the state text, and their agreement."""
    if "area_code" not in leads.columns:
        leads = leads.withColumn("area_code", area_code(phone10(F.col("phone_number"))))
    codes = area_codes.select(F.col("area_code").alias("_ac"), F.col("state_code").alias("phone_state"))
    states = state_codes(us_states).withColumnRenamed("state_code", "lead_state_code")
    j = (leads.join(F.broadcast(codes), F.col("area_code") == F.col("_ac"), "left").drop("_ac")
         .withColumn("_state_key", F.upper(F.trim(F.col("state"))))
         .join(F.broadcast(states), "_state_key", "left").drop("_state_key"))
    local = (F.when(F.col("area_code").isNull() | F.col("lead_state_code").isNull(), None)
             .when(F.col("phone_state").isNull(), False)
             .otherwise(F.col("phone_state") == F.col("lead_state_code")))
    return j.withColumn("phone_local", local)


def _contact_cols(df: DataFrame) -> DataFrame:
    p = phone10(F.col("phone_number"))
    return (df.withColumn("_email", email_norm(F.col("email")))
            .withColumn("_phone", F.when(F.length(p) == 10, p)))


def latest_booking_per(bookings: DataFrame, contact: str) -> DataFrame:
    """One booking per contact value: latest last_loaded_at, ties by largest key."""
    return (bookings.where(F.col(contact).isNotNull())
            .groupBy(F.col(contact).alias(contact))
            .agg(F.max_by("box_key", F.struct("last_loaded_at", "box_key")).alias(f"{contact}_booking")))


def _or_own(contact: str):
    """The contact, or a text that no contact equals and each row has for itself: rows without one would all meet otherwise."""
    return F.coalesce(F.col(contact), F.concat(F.lit("\0"), F.col("box_key")))


def match_contacts(leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """Link each lead to a booking by key, else email, else 10-digit phone."""
    b = _contact_cols(bookings)
    by_key = b.select(F.col("box_key"), F.col("box_key").alias("_key_booking"))
    by_email = latest_booking_per(b, "_email")
    by_phone = latest_booking_per(b, "_phone")
    l = _contact_cols(leads).select("box_key", _or_own("_email").alias("_email"), _or_own("_phone").alias("_phone"))
    j = (l.join(by_key, "box_key", "left")
         .join(by_email, "_email", "left")
         .join(by_phone, "_phone", "left"))
    method = (F.when(F.col("_key_booking").isNotNull(), "key")
              .when(F.col("_email_booking").isNotNull(), "email")
              .when(F.col("_phone_booking").isNotNull(), "phone"))
    return j.select("box_key", method.alias("match_method"),
                    F.coalesce("_key_booking", "_email_booking", "_phone_booking").alias("booking_key"))


def match_summary(matches: DataFrame) -> DataFrame:
    """Leads per match method (NULL = unmatched) and the overall match rate."""
    counts = matches.groupBy("match_method").agg(F.count("*").alias("leads"))
    return counts.withColumn("share", F.col("leads") / F.sum("leads").over(Window.partitionBy()))


def reconcile_bookings(bookings: DataFrame, leads: DataFrame) -> DataFrame:
    """Classify every booking as linked by key, email, phone, or orphan; count and revenue."""
    l = _contact_cols(leads)
    keys = l.select(F.col("box_key").alias("_k")).distinct().withColumn("_by_key", F.lit(True))
    emails = l.where(F.col("_email").isNotNull()).select(F.col("_email").alias("_e")).distinct() \
        .withColumn("_by_email", F.lit(True))
    phones = l.where(F.col("_phone").isNotNull()).select(F.col("_phone").alias("_p")).distinct() \
        .withColumn("_by_phone", F.lit(True))
    b = _contact_cols(bookings)
    b = b.withColumn("_email", _or_own("_email")).withColumn("_phone", _or_own("_phone"))
    j = (b.join(keys, b["box_key"] == keys["_k"], "left")
         .join(emails, b["_email"] == emails["_e"], "left")
         .join(phones, b["_phone"] == phones["_p"], "left"))
    link = (F.when(F.col("_by_key"), "key").when(F.col("_by_email"), "email")
            .when(F.col("_by_phone"), "phone").otherwise("orphan"))
    return (j.groupBy(link.alias("link"))
            .agg(F.count("*").alias("bookings"),
                 F.coalesce(F.sum(F.col("actual_deal_value").cast("decimal(18,2)")),
                            F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue")))


def contact_lead_history(leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per normalized email: leads, decided, won, bookings, first and last inquiry."""
    l = leads.withColumn("_email", email_norm(F.col("email"))).where(F.col("_email").isNotNull())
    per_email = l.groupBy(F.col("_email").alias("email")).agg(
        F.count("*").alias("leads"),
        F.count("outcome").alias("decided"),
        F.count(F.when(F.col("outcome") == 1, 1)).alias("won"),
        F.min("inquiry_date").alias("first_inquiry"),
        F.max("inquiry_date").alias("last_inquiry"))
    b = (bookings.withColumn("_email", email_norm(F.col("email"))).where(F.col("_email").isNotNull())
         .groupBy(F.col("_email").alias("email")).agg(F.count("*").alias("bookings")))
    return (per_email.join(b, "email", "left")
            .withColumn("bookings", F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint"))
            .select("email", "leads", "decided", "won", "bookings", "first_inquiry", "last_inquiry"))
