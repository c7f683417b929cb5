"""Per-lead jobs: labels, contacts, categories, durations, calendar, ratios,
imputation, buckets, filters, locality, joins with bookings and status history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.text import norm_status
from leadlens.operators import joins, prepare
from leadlens.operators.ranking import consecutive_pairs
from leadlens.operators.upsert import LEAD_EXPORT_COLUMNS, LEAD_KEY_PREFIXES, with_keys
from leadlens.plans import inputs
from leadlens.plans.sql_base import (AS_OF, EMAIL_NORM_SQL, ENRICHED_CTES, LEADS_SQL, OUTCOME_SQL,
                                     PHONE10_SQL, BOOKINGS_SQL, bucket_sql, clean_booking_type_sql,
                                     floor_days_sql, sql_key)
from leadlens.sources.tables import load


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won (1), lost (0) or undecided (NULL) per lead from its status text."""
    return inputs.labelled(spark, data_dir).select("box_key", "status", "outcome", "won", "lost")


LABEL_OUTCOMES_SQL = f"""WITH leads AS ({LEADS_SQL})
SELECT box_key, status, {OUTCOME_SQL} AS outcome,
  {OUTCOME_SQL} = 1 AS won, {OUTCOME_SQL} = 0 AS lost FROM leads"""


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone as ten digits with its area code, email trimmed and lower-cased."""
    return prepare.add_contacts(inputs.leads(spark, data_dir)).select("box_key", "phone10", "area_code", "email_norm")


NORMALIZE_CONTACTS_SQL = f"""WITH leads AS ({LEADS_SQL}),
c AS (SELECT box_key, {PHONE10_SQL} AS phone10, {EMAIL_NORM_SQL} AS email_norm FROM leads)
SELECT box_key, phone10, CASE WHEN length(phone10) = 10 THEN substr(phone10, 1, 3) END AS area_code,
  email_norm FROM c"""


def canonicalize_booking_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical booking-type class by ordered keyword rules."""
    return prepare.add_clean_booking_type(inputs.leads(spark, data_dir)).select(
        "box_key", "booking_type", "clean_booking_type")


CANONICALIZE_BOOKING_TYPE_SQL = f"""WITH leads AS ({LEADS_SQL})
SELECT box_key, booking_type, {clean_booking_type_sql()} AS clean_booking_type FROM leads"""


def categorize_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five event classes for bookings' free-text event types."""
    return prepare.add_event_category(inputs.bookings(spark, data_dir)).select(
        "box_key", "event_type", "event_category")


def _any(col, words):
    return " OR ".join(f"contains({col}, '{w}')" for w in words)


CATEGORIZE_EVENT_TYPE_SQL = f"""WITH bookings AS ({BOOKINGS_SQL}),
t AS (SELECT box_key, event_type, lower(trim(event_type)) AS c FROM bookings)
SELECT box_key, event_type,
  CASE WHEN event_type IS NULL OR c = '' THEN 'Uncategorized'
       WHEN {_any('c', ['corporate', 'corp', 'company', 'business', 'office', 'conference', 'meeting'])} THEN 'Corporate'
       WHEN {_any('c', ['wedding', 'bride', 'groom', 'bridal', 'engagement'])} THEN 'Wedding'
       WHEN {_any('c', ['birthday', 'bday', 'birth day'])} THEN 'Birthday'
       WHEN {_any('c', ['social', 'party', 'gathering', 'celebration'])} THEN 'Social'
       WHEN {_any('c', ['holiday', 'christmas', 'halloween', 'thanksgiving', 'new year'])} THEN 'Holiday'
       ELSE event_type END AS event_category
FROM t"""


def add_durations(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Floored whole days until the event and since the inquiry, at a fixed as-of time."""
    return prepare.add_durations(inputs.leads(spark, data_dir), as_of).select(
        "box_key", "days_until_event", "days_since_inquiry")


ADD_DURATIONS_SQL = f"""WITH leads AS ({LEADS_SQL})
SELECT box_key, {floor_days_sql('inquiry_date', 'event_date')} AS days_until_event,
  {floor_days_sql('inquiry_date', AS_OF)} AS days_since_inquiry FROM leads"""


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiry weekday and hour, event month and season."""
    return prepare.add_calendar(inputs.leads(spark, data_dir)).select(
        "box_key", "inquiry_weekday", "inquiry_hour", "event_month", "event_season")


ADD_CALENDAR_SQL = f"""WITH leads AS ({LEADS_SQL})
SELECT box_key, dayname(inquiry_date) AS inquiry_weekday, CAST(hour(inquiry_date) AS INTEGER) AS inquiry_hour,
  monthname(event_date) AS event_month,
  CASE WHEN month(event_date) IN (12, 1, 2) THEN 'Winter' WHEN month(event_date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(event_date) IN (6, 7, 8) THEN 'Summer' WHEN month(event_date) IN (9, 10, 11) THEN 'Fall'
  END AS event_season FROM leads"""


def add_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per guest and staff ratio, NULL for zero or missing guests."""
    df = joins.enrich_with_bookings(inputs.leads(spark, data_dir), inputs.bookings(spark, data_dir))
    return prepare.add_ratios(df).select("box_key", "price_per_guest", "staff_ratio")


ADD_RATIOS_SQL = f"""WITH {ENRICHED_CTES}
SELECT box_key,
  CASE WHEN number_of_guests <> 0 THEN actual_deal_value / number_of_guests END AS price_per_guest,
  CASE WHEN number_of_guests <> 0 THEN bartenders_needed / number_of_guests END AS staff_ratio
FROM enriched"""


def add_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service hours between the clock times, wrapping past midnight."""
    return prepare.add_service_hours(inputs.leads(spark, data_dir)).select("box_key", "service_hours")


def _clock_sql(c: str) -> str:
    t = f"upper(trim({c}))"
    pat = r"(\d{1,2}):(\d{2}) ?([AP]M)"
    h = f"TRY_CAST(regexp_extract({t}, '^{pat}$', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({t}, '^{pat}$', 2) AS INTEGER)"
    pm = f"regexp_extract({t}, '^{pat}$', 3) = 'PM'"
    return (f"CASE WHEN regexp_full_match({t}, '{pat}') AND {h} BETWEEN 1 AND 12 AND {m} BETWEEN 0 AND 59 "
            f"THEN (({h} % 12) + CASE WHEN {pm} THEN 12 ELSE 0 END) * 60 + {m} END")


ADD_SERVICE_HOURS_SQL = f"""WITH leads AS ({LEADS_SQL}),
t AS (SELECT box_key, {_clock_sql('service_end_time')} - {_clock_sql('service_start_time')} AS d FROM leads)
SELECT box_key, (CASE WHEN d < 0 THEN d + 1440 ELSE d END) / 60.0 AS service_hours FROM t"""


def impute_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing event type from guests, missing booking type from event type, with flags."""
    b = inputs.bookings(spark, data_dir).select("box_key", "event_type")
    df = inputs.leads(spark, data_dir).join(b, "box_key", "left")
    return prepare.impute_by_rule(df).select("box_key", "event_type", "booking_type",
                                             "event_type_imputed", "booking_type_imputed")


IMPUTE_BY_RULE_SQL = f"""WITH leads AS ({LEADS_SQL}), bookings AS ({BOOKINGS_SQL}),
j AS (SELECT l.box_key, l.booking_type, l.number_of_guests AS g, b.event_type
      FROM leads l LEFT JOIN bookings b USING (box_key)),
e AS (SELECT *, coalesce(event_type, CASE WHEN g > 150 THEN 'Wedding' WHEN g > 100 THEN 'Corporate Event'
        WHEN g > 50 THEN 'Holiday Celebration' WHEN g IS NOT NULL THEN 'Birthday Party' END) AS et FROM j)
SELECT box_key, et AS event_type,
  coalesce(booking_type, CASE WHEN contains(et, 'Wedding') THEN 'Full Service'
    WHEN contains(et, 'Corporate') THEN 'Bar Service' WHEN contains(et, 'Birthday') THEN 'Venue Only'
    WHEN et IS NOT NULL THEN 'Catering' END) AS booking_type,
  event_type IS NULL AND et IS NOT NULL AS event_type_imputed,
  booking_type IS NULL AND et IS NOT NULL AS booking_type_imputed
FROM e"""


def impute_from_observed(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Deterministic fill of missing referral sources from the observed values."""
    return prepare.impute_from_observed(inputs.leads(spark, data_dir), "referral_source", seed).select(
        "box_key", "referral_source", "referral_imputed")


def impute_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill for guests and staff, mode fill for marketing source, zero fill for budget."""
    return prepare.impute_statistic(inputs.leads(spark, data_dir)).select(
        "box_key", "number_of_guests_filled", "bartenders_needed_filled", "marketing_source_filled", "budget_zero")


IMPUTE_STATISTIC_SQL = f"""WITH leads AS ({LEADS_SQL}),
m AS (SELECT quantile_cont(number_of_guests, 0.5) AS g, quantile_cont(bartenders_needed, 0.5) AS b FROM leads),
mo AS (SELECT marketing_source AS ms FROM leads WHERE marketing_source IS NOT NULL
       GROUP BY marketing_source ORDER BY count(*) DESC, marketing_source LIMIT 1)
SELECT box_key, coalesce(CAST(number_of_guests AS DOUBLE), m.g) AS number_of_guests_filled,
  coalesce(CAST(bartenders_needed AS DOUBLE), m.b) AS bartenders_needed_filled,
  coalesce(marketing_source, (SELECT ms FROM mo)) AS marketing_source_filled,
  coalesce(budget, 0.0) AS budget_zero
FROM leads, m"""


def add_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corporate flag and static referral tier by keyword."""
    return prepare.add_keyword_features(inputs.leads(spark, data_dir)).select("box_key", "is_corporate", "referral_tier")


ADD_KEYWORD_FEATURES_SQL = f"""WITH leads AS ({LEADS_SQL}),
t AS (SELECT box_key, lower(booking_type) AS b, lower(referral_source) AS r FROM leads)
SELECT box_key,
  CAST(CASE WHEN contains(b, 'corporate') OR contains(b, 'company') OR contains(b, 'business') THEN 1 ELSE 0 END AS INTEGER) AS is_corporate,
  CAST(CASE WHEN contains(r, 'referral') THEN 3 WHEN contains(r, 'google') THEN 1 WHEN contains(r, 'facebook') THEN 2
       WHEN contains(r, 'instagram') THEN 2 WHEN contains(r, 'yelp') THEN 1 WHEN contains(r, 'vendor') THEN 3 ELSE 0 END AS INTEGER) AS referral_tier
FROM t"""


def bucketize_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default right-closed buckets for guests, lead time, age and price per guest."""
    df = joins.enrich_with_bookings(inputs.leads(spark, data_dir), inputs.bookings(spark, data_dir))
    df = prepare.bucketize(prepare.add_ratios(prepare.add_durations(df)))
    return df.select("box_key", "guests_bin", "guests_order", "days_until_bin", "days_until_order",
                     "days_since_bin", "days_since_order", "price_bin", "price_order")


BUCKETIZE_LEADS_SQL = f"""WITH {ENRICHED_CTES},
r AS (SELECT *, CASE WHEN number_of_guests <> 0 THEN actual_deal_value / number_of_guests END AS ppg FROM enriched)
SELECT box_key, {bucket_sql('number_of_guests', [0, 50, 100, 200, None], 'guests')},
  {bucket_sql('days_until_event', [0, 7, 30, 90, None], 'days_until')},
  {bucket_sql('days_since_inquiry', [0, 7, 14, 30, None], 'days_since')},
  {bucket_sql('ppg', [0, 50, 100, 150, None], 'price')}
FROM r"""


def collapse_rare_categories(spark: SparkSession, data_dir: str, column: str = "referral_source",
                             min_count: int = 10) -> DataFrame:
    """Values seen on fewer than ``min_count`` leads relabelled 'Other'."""
    return prepare.collapse_rare(inputs.leads(spark, data_dir), column, min_count).select(
        "box_key", "value", "value_collapsed")


COLLAPSE_RARE_CATEGORIES_SQL = f"""WITH leads AS ({LEADS_SQL}),
n AS (SELECT referral_source AS v, count(*) AS c FROM leads WHERE referral_source IS NOT NULL GROUP BY 1)
SELECT box_key, referral_source AS value,
  CASE WHEN referral_source IS NULL THEN NULL WHEN c >= 10 THEN referral_source ELSE 'Other' END AS value_collapsed
FROM leads LEFT JOIN n ON referral_source = v"""


def graded_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with outcome, booking fields and completeness grade, before any filling."""
    df = joins.enrich_with_bookings(inputs.labelled(spark, data_dir), inputs.bookings(spark, data_dir))
    return prepare.row_completeness(df)


def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the seven critical fields present on each lead, graded Poor, Fair or Good."""
    return graded_leads(spark, data_dir).select("box_key", "data_completeness_score", "data_quality")


def row_completeness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per completeness grade."""
    return graded_leads(spark, data_dir).groupBy("data_quality").agg(F.count("*").alias("leads"))


def _present(c: str, text: bool) -> str:
    return f"(CASE WHEN {c} IS NOT NULL {'AND trim(' + c + ') <> ' + chr(39) * 2 if text else ''} THEN 1 ELSE 0 END)"


_SCORE_SQL = " + ".join([_present("event_type", True), _present("booking_type", True),
                         _present("referral_source", True), _present("event_date", False),
                         _present("inquiry_date", False), _present("number_of_guests", False),
                         _present("actual_deal_value", False)])
ROW_COMPLETENESS_SQL = f"""WITH {ENRICHED_CTES},
s AS (SELECT box_key, ({_SCORE_SQL}) / 7.0 AS data_completeness_score FROM enriched)
SELECT box_key, data_completeness_score,
  CASE WHEN data_completeness_score < 0.5 THEN 'Poor' WHEN data_completeness_score < 0.75 THEN 'Fair'
       ELSE 'Good' END AS data_quality FROM s"""


def filter_leads(spark: SparkSession, data_dir: str, start_date=None, end_date=None, outcome=None,
                 states=None, grade=None, min_completeness=None) -> DataFrame:
    """Leads matching an AND of date range, outcome, states, grade and minimum completeness."""
    df = prepare.filter_leads(graded_leads(spark, data_dir), start_date=start_date, end_date=end_date,
                              outcome_label=outcome, states=states, grade=grade,
                              min_completeness=min_completeness)
    return df.select("box_key", "inquiry_date", "outcome", "state", "data_quality", "data_completeness_score")


FILTER_LEADS_SQL = f"""WITH {ENRICHED_CTES},
s AS (SELECT *, ({_SCORE_SQL}) / 7.0 AS data_completeness_score FROM enriched)
SELECT box_key, inquiry_date, outcome, state,
  CASE WHEN data_completeness_score < 0.5 THEN 'Poor' WHEN data_completeness_score < 0.75 THEN 'Fair'
       ELSE 'Good' END AS data_quality, data_completeness_score FROM s"""


def phone_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone area code's state against the lead's state."""
    df = inputs.with_locality(spark, data_dir, inputs.leads(spark, data_dir))
    return df.select("box_key", "area_code", "phone_state", "lead_state_code", "phone_local")


PHONE_LOCALITY_SQL = f"""WITH leads AS ({LEADS_SQL}),
c AS (SELECT box_key, state, {PHONE10_SQL} AS p FROM leads),
a AS (SELECT *, CASE WHEN length(p) = 10 THEN substr(p, 1, 3) END AS area_code FROM c),
st AS (SELECT upper(trim(state_name)) AS k, state_code FROM us_states
       UNION SELECT upper(trim(state_code)), state_code FROM us_states),
j AS (SELECT a.box_key, a.area_code, ac.state_code AS phone_state, st.state_code AS lead_state_code
      FROM a LEFT JOIN area_codes ac ON a.area_code = ac.area_code
      LEFT JOIN st ON upper(trim(a.state)) = st.k)
SELECT *, CASE WHEN area_code IS NULL OR lead_state_code IS NULL THEN NULL
               WHEN phone_state IS NULL THEN false ELSE phone_state = lead_state_code END AS phone_local FROM j"""


def enrich_with_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead with its booking's deal value, event type and region."""
    df = joins.enrich_with_bookings(inputs.leads(spark, data_dir), inputs.bookings(spark, data_dir))
    return df.select("box_key", "booking_type", "actual_deal_value", "event_type", "region", "has_booking")


ENRICH_WITH_BOOKINGS_SQL = f"""WITH {ENRICHED_CTES}
SELECT box_key, booking_type, actual_deal_value, event_type, region, has_booking FROM enriched"""


def match_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead linked to a booking by key, else email, else phone."""
    return joins.match_contacts(inputs.leads(spark, data_dir), inputs.bookings(spark, data_dir))


def match_contacts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per match method and share of all leads."""
    return joins.match_summary(match_contacts(spark, data_dir))


_CONTACTS_CTES = f"""leads AS ({LEADS_SQL}), bookings AS ({BOOKINGS_SQL}),
lc AS (SELECT box_key, {EMAIL_NORM_SQL} AS e,
         CASE WHEN length({PHONE10_SQL}) = 10 THEN {PHONE10_SQL} END AS p FROM leads),
bc AS (SELECT box_key, last_loaded_at, actual_deal_value, {EMAIL_NORM_SQL} AS e,
         CASE WHEN length({PHONE10_SQL}) = 10 THEN {PHONE10_SQL} END AS p FROM bookings)"""
MATCH_CONTACTS_SQL = f"""WITH {_CONTACTS_CTES},
be AS (SELECT e, box_key AS k FROM (SELECT e, box_key, row_number() OVER (PARTITION BY e
        ORDER BY last_loaded_at DESC, box_key DESC) AS rn FROM bc WHERE e IS NOT NULL) WHERE rn = 1),
bp AS (SELECT p, box_key AS k FROM (SELECT p, box_key, row_number() OVER (PARTITION BY p
        ORDER BY last_loaded_at DESC, box_key DESC) AS rn FROM bc WHERE p IS NOT NULL) WHERE rn = 1)
SELECT lc.box_key,
  CASE WHEN bk.box_key IS NOT NULL THEN 'key' WHEN be.k IS NOT NULL THEN 'email' WHEN bp.k IS NOT NULL THEN 'phone' END AS match_method,
  coalesce(bk.box_key, be.k, bp.k) AS booking_key
FROM lc LEFT JOIN bookings bk ON lc.box_key = bk.box_key LEFT JOIN be ON lc.e = be.e LEFT JOIN bp ON lc.p = bp.p"""


def reconcile_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking accounted for: linked by key, email or phone, or orphaned; revenue per group."""
    return joins.reconcile_bookings(inputs.bookings(spark, data_dir), inputs.leads(spark, data_dir))


RECONCILE_BOOKINGS_SQL = f"""WITH {_CONTACTS_CTES},
cls AS (SELECT bc.*, CASE WHEN bc.box_key IN (SELECT box_key FROM lc) THEN 'key'
          WHEN bc.e IN (SELECT e FROM lc WHERE e IS NOT NULL) THEN 'email'
          WHEN bc.p IN (SELECT p FROM lc WHERE p IS NOT NULL) THEN 'phone' ELSE 'orphan' END AS link FROM bc)
SELECT link, count(*) AS bookings,
  CAST(coalesce(sum(CAST(actual_deal_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM cls GROUP BY link"""


def contact_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact email: leads, decided, won, bookings, first and last inquiry."""
    return joins.contact_lead_history(inputs.labelled(spark, data_dir), inputs.bookings(spark, data_dir))


CONTACT_LEAD_HISTORY_SQL = f"""WITH leads AS ({LEADS_SQL}), bookings AS ({BOOKINGS_SQL}),
l AS (SELECT {EMAIL_NORM_SQL} AS email, {OUTCOME_SQL} AS outcome, inquiry_date FROM leads),
b AS (SELECT {EMAIL_NORM_SQL} AS email, count(*) AS n FROM bookings GROUP BY 1)
SELECT l.email, count(*) AS leads, count(outcome) AS decided, count(*) FILTER (WHERE outcome = 1) AS won,
  CAST(coalesce(max(b.n), 0) AS BIGINT) AS bookings, min(inquiry_date) AS first_inquiry,
  max(inquiry_date) AS last_inquiry
FROM l LEFT JOIN b ON l.email = b.email WHERE l.email IS NOT NULL GROUP BY l.email"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How leads move between statuses from one export to the next."""
    rows = load(spark, data_dir, "lead_rows").dropDuplicates(["export_id", "line_no"])
    keyed = with_keys(rows, LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS)
    s = norm_status(F.col("status"))
    s = F.when(s == "definte", "definite").when(s == "", None).otherwise(s)
    keyed = keyed.withColumn("_status", F.coalesce(s, F.lit("(none)")))
    pairs = consecutive_pairs(keyed, "key", ["loaded_at", "export_id", "line_no"], "_status")
    return (pairs.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status"))
            .agg(F.count("*").alias("transitions"), F.countDistinct("key").alias("leads")))


STATUS_TRANSITIONS_SQL = f"""WITH r AS (SELECT DISTINCT ON (export_id, line_no) * FROM lead_rows),
k AS (SELECT {sql_key(('BK-',), LEAD_EXPORT_COLUMNS)} AS key, loaded_at, export_id, line_no,
        lower(trim(status)) AS s FROM r),
n AS (SELECT key, loaded_at, export_id, line_no,
        coalesce(CASE WHEN s = 'definte' THEN 'definite' WHEN s = '' THEN NULL ELSE s END, '(none)') AS st FROM k),
p AS (SELECT key, lag(st) OVER (PARTITION BY key ORDER BY loaded_at, export_id, line_no) AS from_status,
        st AS to_status FROM n)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT key) AS leads
FROM p WHERE from_status IS NOT NULL GROUP BY ALL"""


def read_leads_filtered(spark: SparkSession, data_dir: str, status=None, state=None, booking_type=None,
                        marketing_source=None, referral_source=None) -> DataFrame:
    """Leads with optional exact equality filters; None or 'All' means no filter."""
    from leadlens.sources.io import equality_filter

    df = inputs.leads(spark, data_dir)
    df = df.where(equality_filter(status=status, state=state, booking_type=booking_type,
                                  marketing_source=marketing_source, referral_source=referral_source))
    return df.select("box_key", "status", "state", "booking_type", "marketing_source", "referral_source")


READ_LEADS_FILTERED_SQL = f"""WITH leads AS ({LEADS_SQL})
SELECT box_key, status, state, booking_type, marketing_source, referral_source FROM leads"""
