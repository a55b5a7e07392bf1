"""Column expressions shared by the engine's queries.

Every helper returns a Spark ``Column`` built from built-in functions only, so
the expressions stay inside whole-stage code generation.  Ratios are rounded
with exact integer arithmetic: ``round(100*a/b, 1)`` computed in floating point
or through Spark's six-digit decimal division can tip a value such as 94.95
the wrong way once the denominator is large (a grand total over millions of
showtimes), so the half-up rounding here never depends on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "SLOTS", "time_slot", "half_up_div", "pct", "money_per", "seat_price",
    "uuid5", "email_is_well_formed", "trim_space", "day_name", "weekend_flag",
    "ts_literal",
]

# Named time slots by UTC start hour, in the order a day runs.
SLOTS = (("matinee", 11), ("afternoon", 15), ("evening", 19), ("late", 22))

_DEC = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` or an ISO string (read in UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def time_slot(starts_at) -> Column:
    """Slot of a start time from its UTC hour: 11, 15, 19, 22, else ``other``."""
    hour = F.hour(_col(starts_at))
    expr = F
    for name, h in SLOTS:
        expr = expr.when(hour == h, F.lit(name))
    return expr.otherwise(F.lit("other"))


def half_up_div(num, den) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    Both sides are taken as integers (decimal(38,0)); the result is
    decimal(38,0), null when the denominator is zero or null.
    """
    n = _col(num).cast(_DEC)
    d = _col(den).cast(_DEC)
    x = F.abs(n) * 2 + F.abs(d)
    y = F.abs(d) * 2
    q = ((x - x % y) / y).cast(_DEC)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, F.lit(None).cast(_DEC)).otherwise(signed)


def pct(num, den, digits: int = 1) -> Column:
    """``round(100 * num / den, digits)`` half-up, as a double; null if den is 0."""
    scale = 10 ** digits
    q = half_up_div(_col(num).cast(_DEC) * (100 * scale), den)
    return (q.cast("double") / float(scale)).alias("pct")


def money_per(amount, count, precision: int = 28) -> Column:
    """``round(amount / count, 2)`` half-up for a decimal money amount."""
    cents = (_col(amount) * 100).cast(_DEC)
    q = half_up_div(cents, count)
    return (q / 100).cast(f"decimal({precision},2)")


def seat_price(seat_type, price_standard, price_premium) -> Column:
    """Premium seats sell at the premium price; standard and accessible at standard."""
    return (F.when(_col(seat_type) == "premium", _col(price_premium))
            .otherwise(_col(price_standard)))


def uuid5(namespace: str, name) -> Column:
    """RFC 4122 version-5 UUID of a UTF-8 ``name`` in ``namespace`` (built-ins only)."""
    ns_hex = namespace.replace("-", "").lower()
    h = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(_col(name), "UTF-8")))
    variant = F.lower(F.conv(
        ((F.conv(F.substring(h, 17, 1), 16, 10).cast("int")).bitwiseAND(3)
         .bitwiseOR(8)).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def trim_space(s) -> Column:
    """Remove white space (any Unicode space) at both ends."""
    return F.regexp_replace(_col(s), r"(?U)^\s+|\s+$", "")


def email_is_well_formed(email) -> Column:
    """The booking form's email shape check on the trimmed value.

    No white space, exactly one ``@`` with something before it, and a ``.`` in
    the domain that is neither its first nor its last character.
    """
    return F.coalesce(
        trim_space(email).rlike(r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+$"), F.lit(False))


def day_name(ts) -> Column:
    """English weekday name of the UTC date."""
    return F.date_format(_col(ts), "EEEE")


def weekend_flag(ts) -> Column:
    """Friday, Saturday and Sunday count as the weekend."""
    return F.dayofweek(_col(ts)).isin(1, 6, 7)
