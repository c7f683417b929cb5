"""What is still to come: chances of open leads by age, prices of comparable deals, and customers that return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.parse import strip
from leadlens.functions.text import outcome
from leadlens.operators.revenue import MONEY, money_sum


def is_booked() -> Column:
    """Whether a booking is definite or tentative."""
    return F.lower(strip("status")).isin("definite", "tentative")


def outcome_dates(keyed_rows: DataFrame) -> DataFrame:
    """(box_key, won_at, lost_at, seen_at): the first exports that show a lead won and lost, and its last export."""
    shown = outcome("status")
    first = lambda value, name: F.min(F.when(shown == value, F.col("exported_at"))).alias(name)
    return keyed_rows.groupBy(F.col("key").alias("box_key")).agg(
        first(1, "won_at"), first(0, "lost_at"), F.max("exported_at").alias("seen_at"))


def chance_by_age(leads: DataFrame) -> DataFrame:
    """(clean_booking_type, age, chance): share won among the leads of a type that were decided at a greater age.

    `leads` has clean_booking_type, age in days and outcome.  Leads are counted
    by type and day first, so a window holds days and not leads.
    """
    days = leads.where("age IS NOT NULL").groupBy("clean_booking_type", "age").agg(
        F.count("outcome").alias("decided"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("won"))
    older = Window.partitionBy("clean_booking_type").orderBy(-F.col("age")).rangeBetween(Window.unboundedPreceding, -1)
    chance = F.try_divide(F.sum("won").over(older), F.sum("decided").over(older))
    return days.select("clean_booking_type", "age", F.coalesce(chance, F.lit(0.0)).alias("chance"))


def revenue_forecast(leads: DataFrame, bookings: DataFrame, as_of: Column) -> DataFrame:
    """Booked deals and the expected value of open leads per month of event, from `as_of` on.

    `leads` has clean_booking_type, age, outcome and the dates, `bookings`
    clean_booking_type.  An open lead is worth its chance times the mean deal of
    its type, or of all types where its own has none.
    """
    month = F.to_date(F.date_trunc("month", "event_date")).alias("event_month")
    booked = bookings.where(is_booked())
    value = F.when(F.col("actual_deal_value") > 0, F.col("actual_deal_value"))
    deals = booked.groupBy("clean_booking_type").agg(F.sum(value).alias("value"), F.count(value).alias("deals"))
    overall = deals.agg(F.try_divide(F.sum("value"), F.sum("deals"))).first()[0] or 0.0
    open_ = (leads.where("outcome IS NULL AND inquiry_date IS NOT NULL").where(F.col("event_date") >= as_of)
             .join(booked.select("box_key"), "box_key", "left_anti").groupBy(month, "clean_booking_type", "age")
             .agg(F.count("*").alias("leads")))
    mean = F.coalesce(F.try_divide("value", "deals"), F.lit(float(overall)))
    expected = (open_.join(chance_by_age(leads), ["clean_booking_type", "age"]).join(deals, "clean_booking_type", "left")
                .groupBy("event_month").agg(F.sum("leads").alias("open_leads"),
                                            F.sum(F.col("leads") * F.col("chance") * mean).alias("open_revenue")))
    sure = booked.where(F.col("event_date") >= as_of).groupBy(month).agg(
        F.count("*").alias("booked_deals"), money_sum("actual_deal_value").alias("booked_revenue"))
    filled = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return sure.join(expected, "event_month", "full").select(
        "event_month", filled("booked_deals", "long"), filled("booked_revenue", MONEY), filled("open_leads", "long"),
        filled("open_revenue", "double"))


def repeat_business(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per quarter of the first event: customers, those back within one and two years, and what later events brought in.

    `customers` gives the customer_key of each box_key.  Bookings of one day are one event.
    """
    events = (bookings.where(is_booked() & F.col("event_date").isNotNull()).join(customers, "box_key")
              .groupBy("customer_key", F.to_date("event_date").alias("day")).agg(money_sum("actual_deal_value").alias("revenue")))
    by_day = Window.partitionBy("customer_key").orderBy("day")
    events = events.withColumn("event", F.row_number().over(by_day))
    only = lambda n: F.min(F.when(F.col("event") == n, F.col("day")))
    found = events.groupBy("customer_key").agg(only(1).alias("first"), only(2).alias("second"),
                                               F.sum(F.when(F.col("event") > 1, F.col("revenue"))).alias("later"))
    back = lambda days: F.count(F.when(F.date_diff("second", "first") <= days, 1))
    return found.groupBy(F.to_date(F.date_trunc("quarter", "first")).alias("quarter_start")).agg(
        F.count("*").alias("customers"), back(365).alias("returned_1y"), back(730).alias("returned_2y"),
        F.coalesce(F.sum("later"), F.lit(0)).cast(MONEY).alias("repeat_revenue"))


def _quartile(prices: Column, share: float) -> Column:
    """Value at a share of a sorted array, between its neighbours in proportion."""
    place = (F.size(prices) - 1) * F.lit(share)
    low = F.floor(place).cast("int")
    under, over = F.get(prices, low), F.get(prices, F.ceil(place).cast("int"))
    return under + (over - under) * (place - low)


def price_guidance(leads: DataFrame, n: int = 25) -> DataFrame:
    """Quartiles of the price for each open lead, from the `n` deals nearest to it in guests.

    `leads` has outcome, clean_booking_type, event_season, number_of_guests and
    price_per_guest.  Leads with the same type, season and guests get the same
    deals, so deals are sought once for each such cell.  A cell hands on its
    first `n` deals, and no more than `n` cells on either side can matter.
    """
    cell = ["clean_booking_type", "season", "number_of_guests"]
    leads = leads.withColumn("season", F.coalesce("event_season", F.lit("")))
    first = Window.partitionBy(*cell).orderBy("box_key")
    deals = (leads.where("outcome = 1 AND price_per_guest > 0").select(*cell, "box_key", "price_per_guest")
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= n)
             .groupBy(*cell).agg(F.collect_list(F.struct("place", "price_per_guest")).alias("deals")))
    open_ = leads.where("outcome IS NULL").select("box_key", *cell)
    asked = open_.where("number_of_guests > 0").select(*cell).distinct()
    cells = asked.withColumn("asked", F.lit(True)).join(deals, cell, "full")
    by_guests = Window.partitionBy(*cell[:2]).orderBy("number_of_guests")
    cells = cells.withColumn("before", F.count("deals").over(by_guests))  # cells with deals, up to this one
    around = Window.partitionBy(*cell[:2]).orderBy("before").rangeBetween(-n, n)
    near = F.collect_list(F.when(F.col("deals").isNotNull(), F.struct("number_of_guests", "deals"))).over(around)
    away = lambda c: F.struct(F.abs(c["number_of_guests"] - F.col("number_of_guests")).alias("away"),
                              c["number_of_guests"].alias("guests"), c["deals"].alias("deals"))
    each = lambda c: F.transform(c["deals"], lambda d: F.struct(c["away"], c["guests"], d["place"], d["price_per_guest"].alias("price")))
    used = F.slice(F.array_sort(F.flatten(F.transform(F.transform("near", away), each))), 1, n)
    found = (cells.withColumn("near", near).where("asked").select(*cell, F.array_sort(F.transform(used, lambda d: d["price"])).alias("prices")))
    price = lambda share, name: (_quartile(F.col("prices"), share) * F.col("number_of_guests")).alias(name)
    return open_.join(found, cell, "left").select(
        "box_key", F.coalesce(F.size("prices"), F.lit(0)).cast("long").alias("deals"),
        price(0.25, "low_price"), price(0.5, "price"), price(0.75, "high_price"))
