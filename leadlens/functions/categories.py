"""Ordered keyword rules that map free text to canonical classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.parse import col_

# Booking-type classes: (class, keywords), tried in this order on the cleaned
# lower-case text; the first class with a keyword contained in it wins.
BOOKING_TYPE_RULES = [
    ("Wedding", ["wedding"]),
    ("Corporate Event", ["corporate"]),
    ("Birthday", ["birthday", "bday"]),
    ("Graduation", ["graduation", "grad"]),
    ("Holiday Party", ["holiday", "christmas", "halloween"]),
    ("Anniversary", ["anniversary"]),
    ("Fundraiser", ["fundraiser", "charity"]),
    ("Rehearsal Dinner", ["rehearsal"]),
    ("Engagement", ["engagement"]),
    ("Private Party", ["private"]),
]

# Event classes for bookings' event types, same first-match rule.
EVENT_CATEGORY_RULES = [
    ("Corporate", ["corporate", "corp", "company", "business", "office", "conference", "meeting"]),
    ("Wedding", ["wedding", "bride", "groom", "bridal", "engagement"]),
    ("Birthday", ["birthday", "bday", "birth day"]),
    ("Social", ["social", "party", "gathering", "celebration"]),
    ("Holiday", ["holiday", "christmas", "halloween", "thanksgiving", "new year"]),
]


def first_match(text: Column, rules, otherwise: Column) -> Column:
    """Chain of ``contains`` tests; the first rule that matches gives its label."""
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            cond = text.contains(w) if cond is None else (cond | text.contains(w))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def booking_type_text(c: Column | str) -> Column:
    """Lower case, trailing 4-digit year removed, '_' as space, trimmed."""
    t = F.lower(col_(c))
    t = F.regexp_replace(t, r"(^|[^0-9])[0-9]{4}\s*$", "$1")
    return F.trim(F.regexp_replace(t, "_", " "))


def clean_booking_type(c: Column | str) -> Column:
    c = col_(c)
    t = booking_type_text(c)
    return F.when(c.isNull(), "Unknown").otherwise(first_match(t, BOOKING_TYPE_RULES, F.initcap(t)))


def title_without_year(c: Column | str) -> Column:
    """The plain variant: trailing year removed and each word capitalized, no class rules."""
    c = col_(c)
    t = F.trim(F.regexp_replace(c, r"(^|[^0-9])[0-9]{4}\s*$", "$1"))
    return F.when(c.isNotNull(), F.initcap(t))


def event_category(c: Column | str) -> Column:
    c = col_(c)
    t = F.lower(F.trim(c))
    return F.when(c.isNull() | (t == ""), "Uncategorized").otherwise(
        first_match(t, EVENT_CATEGORY_RULES, c))


# Static referral tiers by keyword, first keyword found in this order wins.
REFERRAL_TIER_KEYWORDS = [("referral", 3), ("google", 1), ("facebook", 2),
                          ("instagram", 2), ("yelp", 1), ("vendor", 3)]
# Keywords that mark a corporate lead in its booking type.
CORPORATE_KEYWORDS = ("corporate", "company", "business")


def referral_tier(c: Column | str) -> Column:
    t = F.lower(col_(c))
    expr = None
    for word, tier in REFERRAL_TIER_KEYWORDS:
        expr = F.when(t.contains(word), tier) if expr is None else expr.when(t.contains(word), tier)
    return F.coalesce(expr, F.lit(0)).cast("int")


def is_corporate(c: Column | str) -> Column:
    t = F.lower(col_(c))
    cond = None
    for w in CORPORATE_KEYWORDS:
        cond = t.contains(w) if cond is None else (cond | t.contains(w))
    return F.when(cond, 1).otherwise(0).cast("int")
