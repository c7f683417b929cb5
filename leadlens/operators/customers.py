"""Customers across leads and bookings: who belongs together, which lead a booking came from, who works when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.parse import clock_minutes
from leadlens.functions.text import email_norm, phone10
from leadlens.operators.components import connected_nodes
from leadlens.operators.revenue import MONEY, money_sum


def contacts(df: DataFrame) -> DataFrame:
    """Add `email_norm` and `phone`, which is null unless it has ten digits."""
    digits = phone10("phone_number")
    return df.withColumn("email_norm", email_norm("email")).withColumn("phone", F.when(F.length(digits) == 10, digits))


def customer_keys(leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """(box_key, customer_key) for every key of either table.

    Keys that share an email or a phone, directly or through others, are one
    customer, named by its smallest key.  Each contact links its keys to the
    smallest of them, so links grow with the records and not with their pairs.
    """
    columns = ["box_key", "email_norm", "phone"]
    records = contacts(leads).select(columns).unionByName(contacts(bookings).select(columns))
    reached = F.array_compact(F.array(F.concat(F.lit("e"), "email_norm"), F.concat(F.lit("p"), "phone")))
    uses = records.select("box_key", F.explode(reached).alias("contact")).distinct()
    hubs = uses.groupBy("contact").agg(F.min("box_key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    links = uses.join(hubs, "contact").where("box_key <> hub").select(F.col("box_key").alias("a"), F.col("hub").alias("b"))
    found = connected_nodes(links).select(F.col("node").alias("box_key"), "root")
    return (records.select("box_key").distinct().join(found, "box_key", "left")
            .select("box_key", F.coalesce("root", "box_key").alias("customer_key")))


def customer_value(leads: DataFrame, bookings: DataFrame, keys: DataFrame) -> DataFrame:
    """One row a customer: leads, won leads, bookings, revenue, first and last inquiry."""
    asked = leads.select("box_key", F.lit(1).alias("lead"), (F.col("outcome") == 1).cast("int").alias("won"), "inquiry_date")
    booked = bookings.select("box_key", F.lit(1).alias("booking"), "actual_deal_value")
    both = asked.join(booked, "box_key", "full").join(keys, "box_key")
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return both.groupBy("customer_key").agg(
        count("lead").alias("leads"), count("won").alias("won_leads"), count("booking").alias("bookings"),
        F.coalesce(money_sum("actual_deal_value"), F.lit(0).cast(MONEY)).alias("revenue"),
        F.min("inquiry_date").alias("first_inquiry"), F.max("inquiry_date").alias("last_inquiry"))


def leads_by_contact(bookings: DataFrame, leads: DataFrame, contact: str) -> DataFrame:
    """(booking, lead): for each booking the lead with its contact that asked last before the event.

    If none asked before it, the latest lead counts; leads without an inquiry
    date come last, and of equal ones the largest key wins.  One contact may
    sit on a large share of all rows, so the search goes by the contact's days
    first and looks at single leads within the event's day only.
    """
    lead = F.struct(F.col("inquiry_date").alias("at"), F.col("box_key").alias("key"))
    asked = leads.where(F.col(contact).isNotNull()).select(contact, F.col("inquiry_date").alias("at"), lead.alias("lead"),
                                                          F.lit(None).cast("string").alias("booking"))
    booked = bookings.where(F.col(contact).isNotNull()).select(contact, F.col("event_date").alias("at"),
                                                              F.lit(None).cast(asked.schema["lead"].dataType).alias("lead"),
                                                              F.col("box_key").alias("booking"))
    rows = asked.unionByName(booked).withColumn("day", F.to_date("at"))
    so_far = (Window.partitionBy(contact, "day").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = rows.withColumn("same_day", F.when(F.col("day").isNotNull(), F.max("lead").over(so_far))).where("booking IS NOT NULL")
    days = rows.groupBy(contact, "day").agg(F.max("lead").alias("last"))
    by_day = Window.partitionBy(contact).orderBy("day")
    dated = F.when(F.col("day").isNotNull(), F.col("last"))  # nulls come first and would pass for earlier days
    days = days.select(contact, F.coalesce("day", F.lit("0001-01-01").cast("date")).alias("day"),
                       F.when(F.col("day").isNotNull(), F.max(dated).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
                       .alias("earlier"), F.max("last").over(Window.partitionBy(contact)).alias("any"))
    day = F.coalesce("day", F.lit("0001-01-01").cast("date"))
    return (same_day.select(contact, day.alias("day"), "booking", "same_day").join(days, [contact, "day"])
            .select("booking", F.coalesce("same_day", "earlier", "any")["key"].alias("lead")).where("lead IS NOT NULL"))


def booking_sources(bookings: DataFrame, leads: DataFrame) -> DataFrame:
    """Each booking with the marketing source of the lead that it came from: by key, else email, else phone."""
    leads, bookings = contacts(leads), contacts(bookings)
    found = bookings.select("box_key", "actual_deal_value").join(
        leads.select("box_key", F.col("box_key").alias("by_key")), "box_key", "left")
    open_ = bookings.join(leads.select("box_key"), "box_key", "left_anti")
    for contact in ("email_norm", "phone"):
        match = leads_by_contact(open_, leads, contact).select(F.col("booking").alias("box_key"), F.col("lead").alias(f"by_{contact}"))
        found = found.join(match, "box_key", "left")
    return (found.withColumn("lead", F.coalesce("by_key", "by_email_norm", "by_phone"))
            .join(leads.select(F.col("box_key").alias("lead"), "marketing_source"), "lead", "left")
            .select("box_key", "actual_deal_value", F.coalesce("marketing_source", F.lit("Unknown")).alias("marketing_source")))


def peak_staffing(events: DataFrame) -> DataFrame:
    """Per region and day: events, bartenders, and the most of them on duty at one moment.

    `events` has region, event_date, bartenders_needed, service_start_time and
    service_hours.  Arrivals and departures are summed by minute before they
    are cumulated, so a day has no more than two days' minutes to go through.
    An event includes its start but not its end.
    """
    rows = events.withColumn("event_day", F.to_date("event_date"))
    start = clock_minutes("service_start_time")
    move = lambda at, by: F.struct(at.cast("long").alias("minute"), by.alias("change"))
    moves = (rows.where("service_hours IS NOT NULL")
             .select("region", "event_day", F.explode(F.array(
                 move(start, F.col("bartenders_needed")),
                 move(start + F.round(F.col("service_hours") * 60), -F.col("bartenders_needed")))).alias("m"))
             .groupBy("region", "event_day", F.col("m.minute").alias("minute")).agg(F.sum("m.change").alias("change")))
    until = Window.partitionBy("region", "event_day").orderBy("minute")
    peaks = (moves.withColumn("on_duty", F.sum("change").over(until))
             .groupBy("region", "event_day").agg(F.max("on_duty").alias("peak")))
    totals = rows.groupBy("region", "event_day").agg(F.count("*").alias("events"), F.sum("bartenders_needed").alias("bartenders"))
    return (totals.join(peaks, ["region", "event_day"], "left")
            .select("region", "event_day", "events", "bartenders", F.coalesce("peak", F.lit(0).cast("long")).alias("peak_bartenders")))
