"""Scalar column expressions: value parsing, time offsets, cleaning rules and draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lacuna import presets

# A plain decimal number after trimming: optional sign, digits, optional fraction, optional
# exponent. Anything else (units, commas, ranges, words) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(value: Column) -> Column:
    """The string with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def parse_number(value: Column) -> Column:
    """Double of a raw reading when it is a plain decimal number, else null."""
    t = trimmed(value)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` as a double, whatever the session's time zone."""
    past = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    part = {unit: F.date_part(F.lit(unit), past).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    return part["DAY"] * 86400 + part["HOUR"] * 3600 + part["MINUTE"] * 60 + part["SECOND"]


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (microsecond precision)."""
    return seconds_between(start, end) / 3600


def hour_offset(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded half to even."""
    return F.bround(hours_between(start, end), 0)


def hour_floor(ts: Column) -> Column:
    """Timestamp truncated to its clock hour, keeping the type without a zone."""
    ts = ts.cast("timestamp_ntz")
    past = F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))
    return ts - past


def within(value: Column, low: float, high: float) -> Column:
    """``value`` when ``low <= value <= high``, else null."""
    return F.when(value.between(low, high), value)


def clean_rule(value: Column, name: str,
               global_range: tuple[float, float] = presets.GLOBAL_RANGE,
               upper_limits: dict[str, float] = presets.UPPER_LIMITS) -> Column:
    """``value`` or null: outside the global range, or above the limit of feature ``name``."""
    v = within(value, *global_range)
    if name in upper_limits:
        v = F.when(v <= upper_limits[name], v)
    return v


def inside_open(value: Column, low: float, high: float) -> Column:
    """``value`` when ``low < value < high``, else null."""
    return F.when((value > low) & (value < high), value)


def keyed_draw(seed: int, purpose: str, *keys: Column) -> Column:
    """A reproducible 52-bit draw per key: first 13 hex digits of md5("seed:purpose:k1:k2...").

    It depends only on the key, so it is the same under any partitioning and task retry.
    Keys must be integers or strings: engines print doubles differently.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


DRAW_BITS = 52


def nan_to_null(value: Column) -> Column:
    """NaN is not missing in Spark; this turns it into null at an input boundary."""
    return F.when(~F.isnan(value), value)
