"""Expected-result SQL (DuckDB dialect) restating the typing, keying and merge rules.

The jobs' tests run these statements over the same parquet tables, registered
as views under their table names, and compare the results with the Spark jobs.
Each statement is written independently of the DataFrame code: only the
column lists are shared.
"""

from __future__ import annotations

from leadlens.operators.upsert import (BOOKING_EXPORT_COLUMNS, BOOKING_FIELDS, LEAD_EXPORT_COLUMNS,
                                       LEAD_FIELDS)

_ISO = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?"
_US = r"\d{2}/\d{2}/\d{4} \d{1,2}:\d{2} [AaPp][Mm]"


def sql_text(x: str) -> str:
    return f"CASE WHEN trim({x}) <> '' THEN {x} END"


def sql_timestamp(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN try_cast({t} AS TIMESTAMP) "
            f"WHEN regexp_full_match({t}, '{_US}') THEN try_strptime(upper({t}), '%m/%d/%Y %-I:%M %p') END")


def sql_number(x: str) -> str:
    return f"TRY_CAST(regexp_replace({x}, '[$, ]', '', 'g') AS DOUBLE)"


def sql_count(x: str) -> str:
    return f"TRY_CAST(trunc({sql_number(x)}) AS BIGINT)"


_SQL_TYPERS = {"text": sql_text, "date": sql_timestamp, "number": sql_number, "count": sql_count}


def sql_key(prefixes, columns) -> str:
    alts = "|".join(p.replace("-", r"\-") for p in prefixes)
    token = f"regexp_extract(name, '(^|\\s)((?:{alts})\\S*)', 2)"
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(2))" for c in columns)
    return (f"CASE WHEN trim(box_key) <> '' THEN trim(box_key) "
            f"WHEN {token} <> '' THEN {token} "
            f"ELSE 'GEN-' || substr(sha256(concat_ws(chr(31), {parts})), 1, 24) END")


def merged_table_sql(source: str, fields, prefixes, columns) -> str:
    typed = ",\n    ".join(f"{_SQL_TYPERS[k](c)} AS {c}" for c, k in fields)
    merged = ",\n  ".join(f"arg_max({c}, seq) AS {c}" for c, _ in fields)
    return f"""SELECT key AS box_key,
  {merged},
  max(loaded_at) AS last_loaded_at
FROM (
  SELECT {sql_key(prefixes, columns)} AS key, loaded_at,
    row_number() OVER (ORDER BY loaded_at, export_id, line_no) AS seq,
    {typed}
  FROM {source}
) t
GROUP BY key"""


# The merged leads table: one typed row per lead key, last non-null value per column.
LEADS_SQL = merged_table_sql("lead_rows", LEAD_FIELDS, ("BK-",), LEAD_EXPORT_COLUMNS)
# The merged bookings table, with 'BK-' or 'OP-' keys found in names.
BOOKINGS_SQL = merged_table_sql("booking_rows", BOOKING_FIELDS, ("BK-", "OP-"), BOOKING_EXPORT_COLUMNS)

# Outcome label from status text.
OUTCOME_SQL = ("CASE WHEN lower(trim(status)) IN ('definite','definte','tentative','won','win') THEN 1 "
               "WHEN lower(trim(status)) = 'lost' THEN 0 END")

AS_OF = "TIMESTAMP '2025-07-31 00:00:00'"


def floor_days_sql(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS BIGINT)"


PHONE10_SQL = ("CASE WHEN trim(phone_number) = '#ERROR!' THEN NULL "
               "WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 10 "
               "THEN right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) "
               "WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 1 "
               "THEN regexp_replace(phone_number, '[^0-9]', '', 'g') END")
EMAIL_NORM_SQL = ("CASE WHEN lower(trim(email)) <> '' AND contains(lower(trim(email)), '@') "
                  "THEN lower(trim(email)) END")

# Leads with outcome, contacts, durations and the bookings' fields joined by key.
ENRICHED_CTES = f"""leads AS ({LEADS_SQL}),
bookings AS ({BOOKINGS_SQL}),
lab AS (
  SELECT l.*, {OUTCOME_SQL} AS outcome FROM leads l
),
enriched AS (
  SELECT l.* EXCLUDE (booking_type),
    coalesce(l.booking_type, b.booking_type) AS booking_type,
    b.actual_deal_value, b.event_type, b.region, b.box_key IS NOT NULL AS has_booking,
    {floor_days_sql('l.inquiry_date', 'l.event_date')} AS days_until_event,
    {floor_days_sql('l.inquiry_date', AS_OF)} AS days_since_inquiry
  FROM lab l LEFT JOIN bookings b ON l.box_key = b.box_key
)"""


def clean_booking_type_sql(col: str = "booking_type") -> str:
    c = rf"trim(replace(regexp_replace(lower({col}), '(^|[^0-9])[0-9]{{4}}\s*$', '\1'), '_', ' '))"
    initcap = (f"array_to_string(list_transform(string_split({c}, ' '), "
               "lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')")
    rules = [("Wedding", ["wedding"]), ("Corporate Event", ["corporate"]), ("Birthday", ["birthday", "bday"]),
             ("Graduation", ["graduation", "grad"]), ("Holiday Party", ["holiday", "christmas", "halloween"]),
             ("Anniversary", ["anniversary"]), ("Fundraiser", ["fundraiser", "charity"]),
             ("Rehearsal Dinner", ["rehearsal"]), ("Engagement", ["engagement"]), ("Private Party", ["private"])]
    whens = " ".join("WHEN " + " OR ".join(f"contains({c}, '{w}')" for w in ws) + f" THEN '{label}'"
                     for label, ws in rules)
    return f"CASE WHEN {col} IS NULL THEN 'Unknown' {whens} ELSE {initcap} END"


def bucket_sql(x: str, edges, name: str) -> str:
    """Right-closed bucket label and order; ``None`` as the last edge means infinity."""
    parts_o, parts_l = [], []
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        if hi is None:
            cond, lab = f"{x} > {lo}", f"{lo}+"
        else:
            cond, lab = f"{x} > {lo} AND {x} <= {hi}", f"{lo}-{hi}"
        parts_o.append(f"WHEN {cond} THEN {i}")
        parts_l.append(f"WHEN {cond} THEN '{lab}'")
    return (f"CASE {' '.join(parts_l)} END AS {name}_bin, "
            f"CAST(CASE {' '.join(parts_o)} END AS INTEGER) AS {name}_order")


# Decided leads with every derived field the conversion reports group by.
DECIDED_CTES = f"""{ENRICHED_CTES},
prep AS (
  SELECT e.*, {clean_booking_type_sql('e.booking_type')} AS clean_booking_type,
    monthname(event_date) AS event_month, dayname(inquiry_date) AS inquiry_weekday,
    CAST(hour(inquiry_date) AS INTEGER) AS inquiry_hour,
    {bucket_sql('number_of_guests', [0, 50, 100, 200, None], 'guests')},
    {bucket_sql('days_until_event', [0, 7, 30, 90, None], 'days_until')},
    {bucket_sql('days_since_inquiry', [0, 7, 14, 30, None], 'days_since')},
    CASE WHEN number_of_guests <> 0 THEN actual_deal_value / number_of_guests END AS price_per_guest
  FROM enriched e
),
dec AS (SELECT * FROM prep WHERE outcome IS NOT NULL)"""
