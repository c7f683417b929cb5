"""Conversion, revenue and timing jobs over the prepared leads and bookings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import buckets as B
from leadlens.operators import conversion as C
from leadlens.operators import prepare, revenue, timing
from leadlens.plans import inputs
from leadlens.plans.sql_base import (BOOKINGS_SQL, DECIDED_CTES, LEADS_SQL, OUTCOME_SQL, clean_booking_type_sql,
                                     floor_days_sql)
from leadlens.session import shared_dir
from leadlens.sources import store

BUCKET_MEASURES = {
    "guests": ("number_of_guests", B.GUESTS_EDGES),
    "days_until": ("days_until_event", B.DAYS_UNTIL_EDGES),
    "days_since": ("days_since_inquiry", B.DAYS_SINCE_EDGES),
    "price": ("price_per_guest", B.PRICE_EDGES),
}


def prepared_decided(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Decided leads with bookings, durations, calendar, ratios, buckets and clean booking type."""
    df = prepare.bucketize(inputs.enriched(spark, data_dir))
    if filters:
        from leadlens.plans.leads import graded_leads  # completeness grade is needed only to filter
        grades = graded_leads(spark, data_dir).select("box_key", "data_quality", "data_completeness_score")
        df = prepare.filter_leads(df.join(grades, "box_key"), **filters)
    return df.where("outcome IS NOT NULL")


def booking_type_confidence(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Which booking types convert best, and how sure we are: rate with a 95% Wilson interval."""
    return C.conversion_interval(prepared_decided(spark, data_dir), "clean_booking_type", min_count)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided leads, won, lost, rate, mean won deal value and mean age of won leads."""
    return C.kpi_summary(prepared_decided(spark, data_dir))


KPI_SUMMARY_SQL = f"""WITH {DECIDED_CTES}
SELECT count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS won, count(*) FILTER (WHERE outcome = 0) AS lost,
  coalesce(count(*) FILTER (WHERE outcome = 1) / nullif(count(*), 0), 0.0) AS rate,
  avg(actual_deal_value) FILTER (WHERE outcome = 1 AND actual_deal_value > 0) AS avg_won_deal,
  avg(days_since_inquiry) FILTER (WHERE outcome = 1) AS avg_won_age_days
FROM dec"""


def conversion_by_category(spark: SparkSession, data_dir: str, column: str = "marketing_source",
                           min_count: int = 10) -> DataFrame:
    """Leads, wins and rate per value of a category, keeping values with enough leads."""
    return C.conversion_by(prepared_decided(spark, data_dir), column, min_count)


CONVERSION_BY_CATEGORY_SQL = f"""WITH {DECIDED_CTES}
SELECT marketing_source AS value, count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS won,
  count(*) FILTER (WHERE outcome = 1) / count(*) AS rate
FROM dec WHERE marketing_source IS NOT NULL GROUP BY 1 HAVING count(*) >= 10"""


def conversion_by_bucket(spark: SparkSession, data_dir: str, measure: str = "guests") -> DataFrame:
    """Conversion per bucket of a measure, in bucket order, empty buckets kept."""
    column, edges = BUCKET_MEASURES[measure]
    return C.conversion_by_bucket(spark, prepared_decided(spark, data_dir), column, edges)


CONVERSION_BY_BUCKET_SQL = f"""WITH {DECIDED_CTES},
b(bin, bin_order) AS (VALUES ('0-50', 1), ('50-100', 2), ('100-200', 3), ('200+', 4)),
c AS (SELECT guests_order, count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS won FROM dec GROUP BY 1)
SELECT bin, CAST(bin_order AS INTEGER) AS bin_order, coalesce(total, 0) AS total, coalesce(won, 0) AS won,
  won / total AS rate FROM b LEFT JOIN c ON b.bin_order = c.guests_order"""


def conversion_by_calendar(spark: SparkSession, data_dir: str, unit: str = "month") -> DataFrame:
    """Conversion by event month, inquiry weekday or inquiry hour, all values present."""
    return C.conversion_by_calendar(spark, prepared_decided(spark, data_dir), unit)


CONVERSION_BY_CALENDAR_SQL = f"""WITH {DECIDED_CTES},
m AS (SELECT monthname(make_date(2024, i, 1)) AS period, i AS period_order FROM range(1, 13) t(i)),
c AS (SELECT month(event_date) AS mo, count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS won
      FROM dec WHERE event_date IS NOT NULL GROUP BY 1)
SELECT period, CAST(period_order AS INTEGER) AS period_order, coalesce(total, 0) AS total,
  coalesce(won, 0) AS won, won / total AS rate FROM m LEFT JOIN c ON m.period_order = c.mo"""


def outcome_crosstab(spark: SparkSession, data_dir: str, column: str = "booking_type",
                     min_total: int = 5) -> DataFrame:
    """Won, lost, total and rate per trimmed category; blanks reported as Unknown."""
    return C.outcome_crosstab(inputs.decided(spark, data_dir), column, min_total)


OUTCOME_CROSSTAB_SQL = f"""WITH {DECIDED_CTES},
l AS (SELECT *, {OUTCOME_SQL} AS o2 FROM leads),
x AS (SELECT CASE WHEN booking_type IS NULL OR trim(booking_type) = '' THEN 'Unknown' ELSE trim(booking_type) END AS category,
        o2 AS outcome FROM l WHERE o2 IS NOT NULL)
SELECT category, count(*) FILTER (WHERE outcome = 1) AS won, count(*) FILTER (WHERE outcome = 0) AS lost,
  count(*) AS total, count(*) FILTER (WHERE outcome = 1) / count(*) AS rate
FROM x GROUP BY 1 HAVING count(*) >= 5"""


def conversion_interval(spark: SparkSession, data_dir: str, column: str = "marketing_source",
                        min_count: int = 10) -> DataFrame:
    """Rate per category with a 95% Wilson interval, small-sample flag and gap to the overall rate."""
    return C.conversion_interval(inputs.decided(spark, data_dir), column, min_count)


CONVERSION_INTERVAL_SQL = f"""WITH {DECIDED_CTES},
o AS (SELECT count(*) FILTER (WHERE outcome = 1) / count(*) AS overall FROM dec),
g AS (SELECT marketing_source AS value, count(*) AS n, count(*) FILTER (WHERE outcome = 1) AS won
      FROM dec WHERE marketing_source IS NOT NULL GROUP BY 1 HAVING count(*) >= 10),
p AS (SELECT *, won / n AS rate, 1.959964 AS z FROM g)
SELECT value, n, won, rate,
  (rate + z*z/(2*n) - z*sqrt(rate*(1-rate)/n + z*z/(4*n*n))) / (1 + z*z/n) AS ci_low,
  (rate + z*z/(2*n) + z*sqrt(rate*(1-rate)/n + z*z/(4*n*n))) / (1 + z*z/n) AS ci_high,
  n < 30 AS small_sample, rate - overall AS diff_from_overall
FROM p, o"""


def best_worst_category(spark: SparkSession, data_dir: str, column: str = "booking_type",
                        min_total: int = 5) -> DataFrame:
    """Best and worst converting category with lift over the pooled rate."""
    decided = inputs.decided(spark, data_dir)
    total = decided.count()
    return C.best_worst(C.outcome_crosstab(decided, column, min_total), total)


BEST_WORST_CATEGORY_SQL = f"""WITH {DECIDED_CTES},
x AS (SELECT CASE WHEN booking_type IS NULL OR trim(booking_type) = '' THEN 'Unknown' ELSE trim(booking_type) END AS category,
        outcome FROM (SELECT booking_type, {OUTCOME_SQL} AS outcome FROM leads) WHERE outcome IS NOT NULL),
ct AS (SELECT category, count(*) FILTER (WHERE outcome = 1) AS won, count(*) AS total,
         count(*) FILTER (WHERE outcome = 1) / count(*) AS rate FROM x GROUP BY 1 HAVING count(*) >= 5),
pool AS (SELECT sum(won) / sum(total) AS pooled FROM ct),
cand AS (SELECT * FROM ct WHERE category <> 'Other'
           AND (category <> 'Unknown' OR total >= 0.2 * (SELECT count(*) FROM x))),
b AS (SELECT 'best' AS rank, * FROM cand ORDER BY rate DESC, total DESC, category LIMIT 1),
w AS (SELECT 'worst' AS rank, * FROM cand ORDER BY rate ASC, total DESC, category LIMIT 1),
bw AS (SELECT * FROM b UNION ALL SELECT * FROM w)
SELECT rank, category, rate, total, rate / nullif(pooled, 0) AS lift, coalesce(rate / nullif(pooled, 0) > 1.5, false) AS recommend
FROM bw, pool"""


REPORT_TABLE = "conversion_report"


def conversion_report(spark: SparkSession, data_dir: str, start_date=None, end_date=None, outcome=None,
                      states=None, grade=None, min_completeness=None) -> DataFrame:
    """Overall and per-dimension conversion in one long table, written as a new report version."""
    filters = {k: v for k, v in dict(start_date=start_date, end_date=end_date, outcome_label=outcome,
                                     states=states, grade=grade, min_completeness=min_completeness).items()
               if v is not None}
    report = C.conversion_report(prepared_decided(spark, data_dir, **filters))
    return store.publish(report, shared_dir(spark, REPORT_TABLE))


def _report_union_sql() -> str:
    dims = C.REPORT_DIMENSIONS
    parts = ["SELECT 'overall' AS dimension, CAST(NULL AS VARCHAR) AS value, outcome FROM dec"]
    parts += [f"SELECT '{d}', CAST({d} AS VARCHAR), outcome FROM dec WHERE {d} IS NOT NULL" for d in dims]
    return " UNION ALL ".join(parts)


CONVERSION_REPORT_SQL = f"""WITH {DECIDED_CTES},
u AS ({_report_union_sql()})
SELECT dimension, value, count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS won,
  count(*) FILTER (WHERE outcome = 1) / count(*) AS rate FROM u GROUP BY 1, 2"""


def conversion_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of leads with a local phone against a non-local one."""
    df = inputs.with_locality(spark, data_dir, inputs.decided(spark, data_dir))
    return C.conversion_by_locality(df)


def conversion_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, wins and rate per Monday week of inquiry, empty weeks filled."""
    return C.weekly_trend(inputs.decided(spark, data_dir))


CONVERSION_TREND_WEEKLY_SQL = f"""WITH {DECIDED_CTES},
c AS (SELECT CAST(date_trunc('week', inquiry_date) AS DATE) AS week_start, count(*) AS leads,
        count(*) FILTER (WHERE outcome = 1) AS won FROM dec WHERE inquiry_date IS NOT NULL GROUP BY 1),
w AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM c)
SELECT w.week_start, coalesce(leads, 0) AS leads, coalesce(won, 0) AS won,
  coalesce(won / leads, 0.0) AS rate FROM w LEFT JOIN c USING (week_start)"""


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change in lead volume and conversion rate."""
    return C.period_change(conversion_trend_weekly(spark, data_dir))


PERIOD_CHANGE_SQL = f"""WITH t AS ({CONVERSION_TREND_WEEKLY_SQL}),
l AS (SELECT *, lag(leads) OVER (ORDER BY week_start) AS pl, lag(rate) OVER (ORDER BY week_start) AS pr FROM t)
SELECT week_start, leads, rate,
  CASE WHEN pl IS NULL THEN NULL WHEN pl = 0 THEN 0.0 ELSE (leads - pl) / pl END AS volume_change,
  CASE WHEN pr IS NULL THEN NULL WHEN pr = 0 THEN 0.0 ELSE (rate - pr) / pr END AS rate_change FROM l"""


def top_categories(spark: SparkSession, data_dir: str, dimension: str = "state", metric: str = "rate",
                   k: int = 10, direction: str = "top", min_total: int = 1) -> DataFrame:
    """Top or bottom k values of a report dimension by rate or volume."""
    report = C.conversion_report(prepared_decided(spark, data_dir))
    return C.top_categories(report, dimension, metric, k, direction, min_total)


TOP_CATEGORIES_SQL = f"""WITH r AS ({CONVERSION_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY rate DESC, total DESC, value) AS INTEGER) AS position, value, total, won, rate
FROM r WHERE dimension = 'state' AND total >= 1 ORDER BY rate DESC, total DESC, value LIMIT 10"""


def top_n_with_other(spark: SparkSession, data_dir: str, column: str = "referral_source", n: int = 5) -> DataFrame:
    """The five largest categories and one recomputed 'Other' row."""
    return C.top_n_with_other(inputs.decided(spark, data_dir), column, n)


TOP_N_WITH_OTHER_SQL = f"""WITH {DECIDED_CTES},
c AS (SELECT referral_source AS category, count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS won
      FROM dec WHERE referral_source IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, category) AS rn FROM c),
u AS (SELECT category, total, won FROM r WHERE rn <= 5
      UNION ALL SELECT 'Other', sum(total), sum(won) FROM r WHERE rn > 5 HAVING count(*) > 0)
SELECT category, CAST(total AS BIGINT) AS total, CAST(won AS BIGINT) AS won, won / total AS rate FROM u"""

DEFAULT_PERIOD = (_dt.date(2025, 4, 1), _dt.date(2025, 6, 30))


def compare_periods(spark: SparkSession, data_dir: str, start_date: _dt.date = DEFAULT_PERIOD[0],
                    end_date: _dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Conversion in a date range against the equally long range before it."""
    return C.compare_periods(inputs.decided(spark, data_dir), start_date, end_date)


COMPARE_PERIODS_SQL = f"""WITH {DECIDED_CTES},
d AS (SELECT CAST(inquiry_date AS DATE) AS day, outcome FROM dec WHERE inquiry_date IS NOT NULL),
s AS (SELECT count(*) FILTER (WHERE day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') AS current_total,
        avg(outcome) FILTER (WHERE day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') AS current_rate,
        count(*) FILTER (WHERE day BETWEEN DATE '2024-12-31' AND DATE '2025-03-31') AS previous_total,
        avg(outcome) FILTER (WHERE day BETWEEN DATE '2024-12-31' AND DATE '2025-03-31') AS previous_rate FROM d)
SELECT *, current_rate - previous_rate AS rate_change FROM s"""


def season_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly conversion for June-September against December-March."""
    return C.season_contrast(conversion_by_calendar(spark, data_dir, "month"))


SEASON_CONTRAST_SQL = f"""WITH m AS ({CONVERSION_BY_CALENDAR_SQL}),
s AS (SELECT avg(rate) FILTER (WHERE period_order BETWEEN 6 AND 9) AS summer_rate,
        avg(rate) FILTER (WHERE period_order IN (12, 1, 2, 3)) AS winter_rate FROM m)
SELECT summer_rate, winter_rate, summer_rate - winter_rate AS difference,
  coalesce(abs(summer_rate - winter_rate) > 0.05, false) AS notable FROM s"""


def daily_volume(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Leads per inquiry day in a date range."""
    return C.daily_volume(inputs.leads(spark, data_dir), start_date, end_date)


def daily_volume_summary(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Total leads, active days and mean leads per active day."""
    return C.daily_volume_summary(daily_volume(spark, data_dir, start_date, end_date))


DAILY_VOLUME_SQL = f"""WITH {DECIDED_CTES}
SELECT CAST(inquiry_date AS DATE) AS day, count(*) AS leads FROM leads WHERE inquiry_date IS NOT NULL GROUP BY 1"""


def deal_value_by_category(spark: SparkSession, data_dir: str, column: str = "booking_type",
                           won_only: bool = False) -> DataFrame:
    """Mean, total and count of booking deal value per category, highest mean first."""
    return revenue.deal_value_by(inputs.bookings(spark, data_dir), column, won_only)


DEAL_VALUE_BY_CATEGORY_SQL = f"""WITH bookings AS ({BOOKINGS_SQL}),
g AS (SELECT booking_type AS value, avg(actual_deal_value) AS mean_value,
        CAST(sum(CAST(actual_deal_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value, count(*) AS deals
      FROM bookings WHERE actual_deal_value IS NOT NULL AND booking_type IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_value DESC, value) AS INTEGER) AS rank FROM g"""


def revenue_over_time(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Revenue, deals and mean deal per period of event date."""
    return revenue.revenue_over_time(inputs.bookings(spark, data_dir), freq)


def revenue_over_time_totals(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Grand total revenue and mean revenue per period."""
    return revenue.revenue_totals(revenue_over_time(spark, data_dir, freq))


REVENUE_OVER_TIME_SQL = f"""WITH bookings AS ({BOOKINGS_SQL})
SELECT CAST(date_trunc('month', event_date) AS DATE) AS period_start,
  CAST(sum(CAST(actual_deal_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue, count(*) AS deals,
  CAST(sum(CAST(actual_deal_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS mean_deal
FROM bookings WHERE event_date IS NOT NULL AND actual_deal_value IS NOT NULL GROUP BY 1"""


def revenue_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change with its direction."""
    return revenue.revenue_period_change(revenue_over_time(spark, data_dir, "month"))


REVENUE_PERIOD_CHANGE_SQL = f"""WITH r AS ({REVENUE_OVER_TIME_SQL}),
l AS (SELECT period_start, revenue, lag(revenue) OVER (ORDER BY period_start) AS p FROM r),
c AS (SELECT period_start, revenue, CASE WHEN p IS NULL OR p = 0 THEN NULL
        ELSE CAST(revenue - p AS DOUBLE) / CAST(p AS DOUBLE) END AS change FROM l)
SELECT *, CASE WHEN change IS NULL THEN NULL WHEN change > 0.05 THEN 'up' WHEN change < -0.05 THEN 'down'
  ELSE 'flat' END AS direction FROM c"""


def price_per_guest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per guest mean, median and count overall, by event month and by booking type."""
    df = prepare.add_ratios(prepare.add_calendar(
        inputs.leads(spark, data_dir).join(inputs.bookings(spark, data_dir).select("box_key", "actual_deal_value"),
                                           "box_key", "left")))
    return revenue.price_per_guest_stats(df)


PRICE_PER_GUEST_STATS_SQL = f"""WITH leads AS ({LEADS_SQL}),
bookings AS ({BOOKINGS_SQL}),
p AS (SELECT l.booking_type, monthname(l.event_date) AS m,
        CASE WHEN l.number_of_guests <> 0 THEN b.actual_deal_value / l.number_of_guests END AS ppg
      FROM leads l LEFT JOIN bookings b USING (box_key)),
u AS (SELECT 'overall' AS grouping, CAST(NULL AS VARCHAR) AS value, ppg FROM p WHERE ppg IS NOT NULL
      UNION ALL SELECT 'event_month', m, ppg FROM p WHERE ppg IS NOT NULL AND m IS NOT NULL
      UNION ALL SELECT 'booking_type', booking_type, ppg FROM p WHERE ppg IS NOT NULL AND booking_type IS NOT NULL)
SELECT grouping, value, avg(ppg) AS mean, quantile_cont(ppg, 0.5) AS median, count(*) AS count FROM u GROUP BY 1, 2"""


def _won(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepare.add_clean_booking_type(prepare.add_durations(inputs.labelled(spark, data_dir)))
    return timing.won_with_days(df)


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from inquiry to event for won leads: mean, median, extremes, p90, negative share."""
    return timing.time_to_conversion(_won(spark, data_dir))


_WON_CTE = f"""leads AS ({LEADS_SQL}),
lw AS (SELECT {clean_booking_type_sql()} AS clean_booking_type, {OUTCOME_SQL} AS outcome,
         {floor_days_sql('inquiry_date', 'event_date')} AS days_until_event FROM leads),
won AS (SELECT * FROM lw WHERE outcome = 1 AND days_until_event IS NOT NULL)"""
TIME_TO_CONVERSION_SQL = f"""WITH {_WON_CTE}
SELECT count(*) AS n, avg(days_until_event) AS mean, quantile_cont(days_until_event, 0.5) AS median,
  min(days_until_event) AS min, max(days_until_event) AS max, quantile_cont(days_until_event, 0.9) AS p90,
  count(*) FILTER (WHERE days_until_event < 0) AS negatives,
  count(*) FILTER (WHERE days_until_event < 0) / nullif(count(*), 0) AS negative_share FROM won"""

NEGATIVE_LEAD_TIME_TABLE = "won_negative_lead_time"


def time_to_conversion_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won leads in eight time-to-event buckets; also writes the negative-lead-time listing."""
    won = _won(spark, data_dir)
    negative = won.where(F.col("days_until_event") < 0).select(
        "box_key", "inquiry_date", "event_date", "days_until_event", "clean_booking_type")
    store.write_version(negative, shared_dir(spark, NEGATIVE_LEAD_TIME_TABLE))
    return timing.time_to_conversion_histogram(spark, won)


TIME_TO_CONVERSION_HISTOGRAM_SQL = f"""WITH {_WON_CTE},
b(bucket, bucket_order) AS (VALUES ('0-1', 1), ('1-3', 2), ('3-7', 3), ('7-14', 4), ('14-30', 5),
                                   ('30-60', 6), ('60-90', 7), ('90+', 8)),
c AS (SELECT CASE WHEN days_until_event > 90 THEN 8 WHEN days_until_event > 60 THEN 7
        WHEN days_until_event > 30 THEN 6 WHEN days_until_event > 14 THEN 5 WHEN days_until_event > 7 THEN 4
        WHEN days_until_event > 3 THEN 3 WHEN days_until_event > 1 THEN 2 WHEN days_until_event > 0 THEN 1 END AS o,
        count(*) AS n FROM won GROUP BY 1)
SELECT bucket, CAST(bucket_order AS INTEGER) AS bucket_order, coalesce(n, 0) AS leads
FROM b LEFT JOIN c ON b.bucket_order = c.o"""


def time_to_conversion_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, sample deviation and count of days to event per booking type for won leads."""
    return timing.time_to_conversion_by_type(_won(spark, data_dir))


TIME_TO_CONVERSION_BY_TYPE_SQL = f"""WITH {_WON_CTE}
SELECT clean_booking_type, avg(days_until_event) AS mean_days, quantile_cont(days_until_event, 0.5) AS median_days,
  coalesce(stddev_samp(days_until_event), 0.0) AS std_days, count(*) AS count
FROM won GROUP BY 1 HAVING count(*) >= 3"""


def time_to_conversion_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from inquiry to event for won against lost leads."""
    df = prepare.add_durations(inputs.labelled(spark, data_dir))
    return timing.time_to_conversion_by_outcome(df)


def time_to_conversion_top_types(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Days to event of the five most frequent booking types among won leads, the rest as 'Other'."""
    return timing.top_types_with_other(_won(spark, data_dir), n)


def time_to_conversion_by_event_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to event per booking event class (from the linked booking's event type) for won leads."""
    df = prepare.add_event_category(prepare.add_durations(
        inputs.labelled(spark, data_dir).join(inputs.bookings(spark, data_dir).select("box_key", "event_type"),
                                              "box_key")))
    return timing.time_to_conversion_by_type(timing.won_with_days(df), 3, "event_category")


def summary_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-type time-to-event rows plus an 'All' row over every won lead."""
    return timing.summary_with_total(_won(spark, data_dir))


SUMMARY_WITH_TOTAL_SQL = f"""WITH {_WON_CTE}
SELECT clean_booking_type, avg(days_until_event) AS mean_days, quantile_cont(days_until_event, 0.5) AS median_days,
  coalesce(stddev_samp(days_until_event), 0.0) AS std_days, count(*) AS count
FROM won GROUP BY 1 HAVING count(*) >= 3
UNION ALL
SELECT 'All', avg(days_until_event), quantile_cont(days_until_event, 0.5),
  coalesce(stddev_samp(days_until_event), 0.0), count(*) FROM won"""
