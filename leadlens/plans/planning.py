"""Jobs that look ahead: the history of leads, expected revenue, prices, follow-up times and returning customers."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.parse import floor_days
from leadlens.operators import customers, forecast, history, joins, prepare, survival
from leadlens.operators import segments as S
from leadlens.operators.upsert import upsert_bookings, upsert_leads, with_keys
from leadlens.plans import inputs
from leadlens.plans.sql_base import (AS_OF, BOOKING_EXPORT_COLUMNS, BOOKING_FIELDS, ENRICHED_CTES, LEAD_EXPORT_COLUMNS, LEAD_FIELDS,
                                     OUTCOME_SQL, clean_booking_type_sql, floor_days_sql, merged_table_sql, sql_key)
from leadlens.session import materialize, shared_dir
from leadlens.sources import store
from leadlens.sources.tables import load

LEAD_HISTORY_TABLE = "lead_history"
WIN_FACTORS_TABLE = "win_factors"
#: What the time to a win may depend on.
WIN_FACTORS = ["number_of_guests", "days_until_event", "bartenders_needed", "referral_tier", "is_corporate"]


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each lead with the time it held; written as a table of its own."""
    return store.publish(history.lead_history(load(spark, data_dir, "lead_rows")), shared_dir(spark, LEAD_HISTORY_TABLE))


def read_leads_as_of(spark: SparkSession, at: _dt.datetime, version: str | None = None) -> DataFrame | None:
    """The leads as they stood at a time, from the history written last or a given version of it; None without a history."""
    saved = store.read_version(spark, shared_dir(spark, LEAD_HISTORY_TABLE), version)
    return None if saved is None else history.leads_as_of(saved, prepare.ntz_lit(at))


def revenue_forecast(spark: SparkSession, data_dir: str, as_of: _dt.datetime = prepare.DEFAULT_AS_OF) -> DataFrame:
    """Revenue booked and expected per coming event month, from what was loaded before `as_of`."""
    now = prepare.ntz_lit(as_of)
    rows = load(spark, data_dir, "lead_rows").where(F.col("loaded_at") < now)
    bookings = upsert_bookings(load(spark, data_dir, "booking_rows").where(F.col("loaded_at") < now))
    shown = F.when(F.col("outcome") == 1, F.col("won_at")).when(F.col("outcome") == 0, F.col("lost_at")).otherwise(now)
    leads = (prepare.add_clean_booking_type(prepare.label_outcomes(upsert_leads(rows)))
             .join(forecast.outcome_dates(with_keys(rows)), "box_key").withColumn("age", floor_days(F.col("inquiry_date"), shown))
             .select("box_key", "clean_booking_type", "inquiry_date", "event_date", "outcome", "age"))
    return forecast.revenue_forecast(materialize(leads), materialize(prepare.add_clean_booking_type(bookings)), now)


def _loaded_sql(table: str, fields, prefixes, columns) -> str:
    return merged_table_sql(f"(SELECT * FROM {table} WHERE loaded_at < {AS_OF})", fields, prefixes, columns)


REVENUE_FORECAST_SQL = f"""WITH leads AS ({_loaded_sql('lead_rows', LEAD_FIELDS, ('BK-',), LEAD_EXPORT_COLUMNS)}),
bookings AS ({_loaded_sql('booking_rows', BOOKING_FIELDS, ('BK-', 'OP-'), BOOKING_EXPORT_COLUMNS)}),
shown AS (SELECT {sql_key(('BK-',), LEAD_EXPORT_COLUMNS)} AS k, {OUTCOME_SQL} AS o, min(exported_at) AS shown_at
          FROM lead_rows WHERE loaded_at < {AS_OF} GROUP BY 1, 2),
l AS (SELECT box_key, inquiry_date, event_date, {OUTCOME_SQL} AS o, {clean_booking_type_sql()} AS t FROM leads),
decided AS (SELECT t, l.o, {floor_days_sql('inquiry_date', 'shown_at')} AS age FROM l JOIN shown ON k = box_key AND shown.o = l.o),
b AS (SELECT *, {clean_booking_type_sql()} AS t FROM bookings WHERE lower(trim(status)) IN ('definite', 'tentative')),
open AS (SELECT date_trunc('month', event_date)::DATE AS m,
    coalesce((SELECT avg(d.o) FROM decided d WHERE d.t = l.t AND d.age > {floor_days_sql('l.inquiry_date', AS_OF)}), 0)
    * coalesce((SELECT avg(actual_deal_value) FROM b WHERE b.t = l.t AND actual_deal_value > 0),
               (SELECT avg(actual_deal_value) FROM b WHERE actual_deal_value > 0), 0) AS value
  FROM l WHERE o IS NULL AND inquiry_date IS NOT NULL AND event_date >= {AS_OF} AND box_key NOT IN (SELECT box_key FROM b)),
s AS (SELECT date_trunc('month', event_date)::DATE AS m, count(*) AS n, sum(CAST(actual_deal_value AS DECIMAL(18,2))) AS r
      FROM b WHERE event_date >= {AS_OF} GROUP BY 1),
e AS (SELECT m, count(*) AS n, sum(value) AS r FROM open GROUP BY 1)
SELECT coalesce(s.m, e.m), coalesce(s.n, 0), CAST(coalesce(s.r, 0) AS DECIMAL(18,2)), coalesce(e.n, 0), CAST(coalesce(e.r, 0) AS DOUBLE)
FROM s FULL JOIN e ON s.m = e.m"""


def repeat_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter of their first event: customers, those who booked again, and what later events brought in."""
    leads, bookings = materialize(inputs.leads(spark, data_dir)), materialize(inputs.bookings(spark, data_dir))
    return forecast.repeat_business(bookings, customers.customer_keys(leads, bookings))


def price_guidance(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """A low, middle and high price for each open lead, from the most comparable deals won."""
    leads = prepare.add_calendar(prepare.add_clean_booking_type(inputs.labelled(spark, data_dir)))
    priced = prepare.add_ratios(joins.enrich_with_bookings(leads, inputs.bookings(spark, data_dir)))
    return forecast.price_guidance(materialize(priced.select(
        "box_key", "outcome", "clean_booking_type", "event_season", "number_of_guests", "price_per_guest")), n)


PRICE_GUIDANCE_SQL = f"""WITH {ENRICHED_CTES},
p AS (SELECT e.box_key, e.outcome, e.number_of_guests AS g, {clean_booking_type_sql('l.booking_type')} AS t,
        (month(e.event_date) % 12) // 3 AS s, CASE WHEN e.number_of_guests <> 0 THEN actual_deal_value / e.number_of_guests END AS price
      FROM enriched e JOIN leads l ON e.box_key = l.box_key),
near AS (SELECT o.box_key, d.price, row_number() OVER (PARTITION BY o.box_key ORDER BY abs(d.g - o.g), d.g, d.box_key) AS n
         FROM p o JOIN p d ON o.t = d.t AND o.s IS NOT DISTINCT FROM d.s AND o.outcome IS NULL AND o.g > 0 AND d.outcome = 1 AND d.price > 0)
SELECT p.box_key, count(price_near), quantile_cont(price_near, 0.25) * any_value(g), quantile_cont(price_near, 0.5) * any_value(g),
  quantile_cont(price_near, 0.75) * any_value(g)
FROM p LEFT JOIN (SELECT box_key, price AS price_near FROM near WHERE n <= 25) USING (box_key) WHERE outcome IS NULL GROUP BY 1"""


def win_timing(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Chance of each open lead to be won within the next `days`; what drives it is written as a table of its own."""
    shown = F.when(F.col("outcome") == 1, F.col("won_at")).when(F.col("outcome") == 0, F.col("lost_at")).otherwise(F.col("seen_at"))
    leads = prepare.add_keyword_features(prepare.add_durations(inputs.labelled(spark, data_dir).where("inquiry_date IS NOT NULL")))
    dates = forecast.outcome_dates(with_keys(load(spark, data_dir, "lead_rows")))
    leads = materialize(leads.join(dates, "box_key").select(
        "box_key", "outcome", F.greatest(floor_days(F.col("inquiry_date"), shown), F.lit(0)).alias("day"),
        F.col("days_since_inquiry").alias("age_days"), *(F.col(c).cast("double").alias(c) for c in WIN_FACTORS)))
    spec = S.fit_spec(leads, WIN_FACTORS, [])
    factors = [name for name, spread in zip(WIN_FACTORS, spec.stds) if spread]
    x = F.array(*(c for c, spread in zip(spec.scaled_columns(), spec.stds) if spread)).cast("array<double>")
    points = materialize(leads.select("box_key", "outcome", "day", "age_days", x.alias("x"))
                         .withColumn("won", F.coalesce(F.col("outcome") == 1, F.lit(False))))
    hazards = survival.fit_hazards(points, len(factors))
    report = [(name, float(b), math.exp(b)) for name, b in zip(factors, hazards.coefficients)]
    store.write_version(spark.createDataFrame(report, "factor string, coefficient double, hazard_ratio double"),
                        shared_dir(spark, WIN_FACTORS_TABLE))
    open_ = points.where("outcome IS NULL" if len(hazards.days) else "false")
    return survival.chance_within(open_, hazards, days).select("box_key", "age_days", "hazard_ratio", F.col("chance").alias(f"chance_{days}"))
