"""Text normalization rules: status, outcome labels, headers, contacts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.parse import col_, strip

# Status words, after trimming and lower-casing, that mean a won or lost lead.
WON_STATUSES = ("definite", "definte", "tentative", "won", "win")
LOST_STATUSES = ("lost",)


def norm_status(c: Column | str) -> Column:
    return F.lower(strip(c))


def outcome(status: Column | str) -> Column:
    """1 won, 0 lost, NULL undecided (including NULL, blank and 'lead')."""
    s = norm_status(status)
    return F.when(s.isin(*WON_STATUSES), 1).when(s.isin(*LOST_STATUSES), 0).cast("int")


# Lead triggers read as a won or lost signal when a lead has no decided status.
WON_TRIGGERS = ("hot", "warm", "super lead")
LOST_TRIGGERS = ("cool", "cold")


def trigger_outcome(trigger: Column | str) -> Column:
    t = F.lower(strip(trigger))
    return F.when(t.isin(*WON_TRIGGERS), 1).when(t.isin(*LOST_TRIGGERS), 0).cast("int")


def phone10(c: Column | str) -> Column:
    """Digits of a phone number: the last 10 when there are 10 or more, else all; NULL when none."""
    c = col_(c)
    digits = F.regexp_replace(c, r"[^0-9]", "")
    n = F.length(digits)
    return (F.when(strip(c) == "#ERROR!", None)
            .when(n >= 10, F.substring(digits, -10, 10))
            .when(n >= 1, digits))


def area_code(phone_digits: Column | str) -> Column:
    p = col_(phone_digits)
    return F.when(F.length(p) == 10, F.substring(p, 1, 3))


def email_norm(c: Column | str) -> Column:
    e = F.lower(strip(c))
    return F.when((e != "") & e.contains("@"), e)


def canonical_header(c: Column | str) -> Column:
    """Export header text to its canonical column name.

    Lower-case and trim, turn each run of non-word characters into '_', strip
    leading and trailing '_', then resolve the known aliases.
    """
    h = F.regexp_replace(F.lower(strip(c)), r"[^0-9a-z_]+", "_")
    h = F.regexp_replace(h, r"^_+|_+$", "")
    return (F.when(h.isin("email_address", "email"), "email")
            .when(h.isin("phone", "phone_number"), "phone_number")
            .when(h == "guest_count", "number_of_guests")
            .when(h == "created", "inquiry_date")
            .otherwise(h))
