"""Key derivation, typing and the field-by-field merge of export rows.

An export row belongs to a lead key: the trimmed exported key, else the first
name token with a known key prefix, else a generated key that hashes the row's
export columns.  The merge keeps, per key and column, the last non-null value
in arrival order.  It is a single ``groupBy(key)`` whose aggregates
(``max_by`` over an arrival struct, ``max``) are associative, commutative and
idempotent: repeated copies of a file need no separate de-duplication, map-side
partial aggregation collapses a hot key before the shuffle, and merging a batch
twice changes nothing, which the streaming upsert relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.parse import blank_to_null, parse_count, parse_number, parse_timestamp

# Column typing rules of the leads table: text, timestamp, count or number.
LEAD_FIELDS = [
    ("inquiry_date", "date"), ("event_date", "date"), ("lead_trigger", "text"),
    ("name", "text"), ("booking_type", "text"), ("city", "text"), ("state", "text"),
    ("bartenders_needed", "count"), ("number_of_guests", "count"),
    ("total_serve_time", "number"), ("total_bartender_time", "number"),
    ("service_start_time", "text"), ("service_end_time", "text"), ("budget", "number"),
    ("marketing_source", "text"), ("referral_source", "text"), ("status", "text"),
    ("first_name", "text"), ("last_name", "text"), ("email", "text"), ("phone_number", "text"),
]

BOOKING_FIELDS = [
    ("event_date", "date"), ("actual_deal_value", "number"), ("region", "text"),
    ("name", "text"), ("days_until_event", "count"), ("status", "text"),
    ("booking_type", "text"), ("event_type", "text"), ("city", "text"), ("state", "text"),
    ("first_name", "text"), ("last_name", "text"), ("email", "text"), ("phone_number", "text"),
]

# Export columns of a lead or booking row that identify it; the generated key
# hashes them in this order (arrival metadata such as loaded_at is left out).
LEAD_EXPORT_COLUMNS = [
    "export_id", "line_no", "box_key", "inquiry_date", "lead_trigger", "event_date", "name",
    "booking_type", "days_since_inquiry", "days_until_event", "city", "state", "bartenders_needed",
    "number_of_guests", "total_serve_time", "total_bartender_time", "service_start_time",
    "service_end_time", "budget", "marketing_source", "referral_source", "status", "first_name",
    "last_name", "email", "phone_number",
]
BOOKING_EXPORT_COLUMNS = [
    "export_id", "line_no", "box_key", "event_date", "actual_deal_value", "region", "name",
    "days_until_event", "status", "booking_type", "event_type", "city", "state", "first_name",
    "last_name", "email", "phone_number",
]

LEAD_KEY_PREFIXES = ("BK-",)
BOOKING_KEY_PREFIXES = ("BK-", "OP-")
ARRIVAL = ("loaded_at", "export_id", "line_no")
GEN_PREFIX = "GEN-"
_NULL_MARK = "\u0002"
_SEP = "\u001f"

_TYPERS = {"date": parse_timestamp, "count": parse_count, "number": parse_number, "text": blank_to_null}


def typed(name: str, kind: str) -> Column:
    return _TYPERS[kind](F.col(name)).alias(name)


def row_fingerprint(columns) -> Column:
    """SHA-256 of a row's export columns, so equal rows hash alike and others differ."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(_NULL_MARK)) for c in columns]
    return F.sha2(F.concat_ws(_SEP, *parts), 256)


def name_key(name: Column, prefixes) -> Column:
    """First whitespace-separated token of the name that starts with a key prefix."""
    alts = "|".join(p.replace("-", r"\-") for p in prefixes)
    token = F.regexp_extract(name, rf"(^|\s)((?:{alts})\S*)", 2)
    return F.when(token != "", token)


def with_keys(rows: DataFrame, prefixes=LEAD_KEY_PREFIXES, columns=LEAD_EXPORT_COLUMNS) -> DataFrame:
    """Add ``key`` and ``key_source`` ('box_key', 'name' or 'generated') to export rows."""
    exported = F.trim(F.col("box_key"))
    exported = F.when(exported != "", exported)
    from_name = name_key(F.col("name"), prefixes)
    generated = F.concat(F.lit(GEN_PREFIX), F.substring(row_fingerprint(columns), 1, 24))
    return (rows
            .withColumn("key", F.coalesce(exported, from_name, generated))
            .withColumn("key_source", F.when(exported.isNotNull(), "box_key")
                        .when(from_name.isNotNull(), "name").otherwise("generated")))


def merge_latest(df: DataFrame, fields, order: Column, loaded: Column, key: str = "key") -> DataFrame:
    """Per key and field the last non-null value by ``order``; ``last_loaded_at`` is max ``loaded``."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c, _ in fields]
    aggs.append(F.max(loaded).alias("last_loaded_at"))
    return df.withColumn("_order", order).groupBy(F.col(key).alias("box_key")).agg(*aggs)


def typed_rows(rows: DataFrame, fields, prefixes, columns, extra=()) -> DataFrame:
    """Export rows with their key and typed fields.

    Dates and numbers are parsed by one expression for all fields of a kind.  One
    for each field makes the code that Spark generates for this step so long that
    the JVM runs it without compiling it.
    """
    parsed, value = with_keys(rows, prefixes, columns), {}
    for kind in ("date", "count", "number"):
        names = [c for c, k in fields if k == kind]
        if names:
            parsed = parsed.withColumn(f"_{kind}", F.transform(F.array(*names), _TYPERS[kind]))
            value |= {c: F.col(f"_{kind}")[i].alias(c) for i, c in enumerate(names)}
    return parsed.select("key", *extra, *[value.get(c, typed(c, k)) for c, k in fields])


def upsert_leads(lead_rows: DataFrame) -> DataFrame:
    """The current leads table: one typed row per lead key."""
    t = typed_rows(lead_rows, LEAD_FIELDS, LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS, extra=ARRIVAL)
    return merge_latest(t, LEAD_FIELDS, F.struct(*ARRIVAL), F.col("loaded_at"))


def upsert_bookings(booking_rows: DataFrame) -> DataFrame:
    """The current bookings table: one typed row per booking key."""
    t = typed_rows(booking_rows, BOOKING_FIELDS, BOOKING_KEY_PREFIXES, BOOKING_EXPORT_COLUMNS, extra=ARRIVAL)
    return merge_latest(t, BOOKING_FIELDS, F.struct(*ARRIVAL), F.col("loaded_at"))


def lead_keys(lead_rows: DataFrame) -> DataFrame:
    """One row per distinct export row (export_id, line_no) with its key and key source."""
    keyed = with_keys(lead_rows, LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS)
    return (keyed.groupBy("export_id", "line_no")
            .agg(F.first("key").alias("key"), F.first("key_source").alias("key_source")))
