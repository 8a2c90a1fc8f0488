"""Report labels as native column expressions.

They run inside whole-stage codegen; none needs a Python UDF.  Each returns a
string column and maps NULL (and NaN for doubles) to an em dash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"
SIREN = "\U0001F6A8"

# Vehicle status codes of the feed format and how the trip board shows them.
STATUS_LABELS = {
    0: "\U0001F7E1 Approaching",
    1: "\U0001F534 At Stop",
    2: "\U0001F7E2 In Transit",
}
UNKNOWN_STATUS = "⚪ Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _missing(x: Column) -> Column:
    """NULL, or NaN for floating input."""
    return x.isNull() | F.isnan(x.cast("double"))


def delay_label(x: Column | str) -> Column:
    """Delay in seconds as text: ``On time``, ``59s late``, ``1m 1s early``.

    The value is truncated toward zero first, so 0.9 is on time and -61.9
    is one minute one second early.
    """
    x = _col(x)
    secs = F.when(~_missing(x), x.cast("double").cast("long"))
    mag = F.abs(secs)
    minutes = F.floor(mag / 60).cast("long")
    rest = mag % 60
    word = F.when(secs < 0, F.lit("early")).otherwise(F.lit("late"))
    body = F.concat(F.when(minutes > 0, F.concat(minutes.cast("string"), F.lit("m "))).otherwise(F.lit("")),
                    rest.cast("string"), F.lit("s "), word)
    return (F.when(secs.isNull(), F.lit(DASH))
            .when(secs == 0, F.lit("On time"))
            .otherwise(body))


def eta_label(scheduled_arrival: Column | str, arrival_delay: Column | str, now: Column) -> Column:
    """Time to stop: ``Now`` within 30 s, else ``in {m}m`` or ``{m}m ago``.

    ``delta = scheduled_arrival + arrival_delay - now``.  The delay is added
    although the stored arrival time already includes it, and a stored 0
    (unknown) time is used as is, so it prints as a long time ago; a gap of
    30 to 59 seconds prints as ``in 0m`` or ``0m ago``.
    """
    arrival = _col(scheduled_arrival).cast("long")
    delay = F.coalesce(_col(arrival_delay).cast("long"), F.lit(0).cast("long"))
    delta = arrival + delay - now.cast("long")
    minutes = F.floor(F.abs(delta) / 60).cast("long").cast("string")
    return (F.when(arrival.isNull(), F.lit(DASH))
            .when(F.abs(delta) < 30, F.lit("Now"))
            .when(delta > 0, F.concat(F.lit("in "), minutes, F.lit("m")))
            .otherwise(F.concat(minutes, F.lit("m ago"))))


def status_label(status: Column | str) -> Column:
    """Vehicle status with its coloured marker; anything else is unknown."""
    s = _col(status)
    expr = F.when(s == 0, F.lit(STATUS_LABELS[0]))
    for code in (1, 2):
        expr = expr.when(s == code, F.lit(STATUS_LABELS[code]))
    return expr.otherwise(F.lit(UNKNOWN_STATUS))


def residual_label(x: Column | str) -> Column:
    """One decimal place, halves to even on the exact binary value.

    ``format_number`` rounds the double's exact value (0.35 is stored below
    .35 and gives ``0.3``); its thousands separators are removed.
    """
    x = _col(x).cast("double")
    return F.when(_missing(x), F.lit(DASH)).otherwise(
        F.regexp_replace(F.format_number(x, 1), ",", ""))


def rate_label(flagged: Column | str, scored: Column | str) -> Column:
    """``100 * flagged / scored`` as ``33.3%``; a dash when nothing is scored."""
    f, s = _col(flagged), _col(scored)
    pct = F.try_divide(f.cast("double") * F.lit(100.0), s.cast("double"))
    return F.when(s.isNull() | (s == 0), F.lit(DASH)).otherwise(
        F.concat(residual_label(pct), F.lit("%")))


def flag_marker(flag: Column | str) -> Column:
    """A siren for flagged rows, empty otherwise (also for NULL)."""
    return F.when(F.coalesce(_col(flag), F.lit(False)), F.lit(SIREN)).otherwise(F.lit(""))


def sigma_flag(residual: Column | str, sigma: Column | str, k: float = 3.0) -> Column:
    """Three-sigma rule: flag when ``sigma > 0`` and ``residual > k * sigma``.

    The test is strict.  A NULL or NaN residual or sigma never flags; NaN is
    turned into NULL first because Spark orders NaN above every number.
    """
    r, s = _col(residual).cast("double"), _col(sigma).cast("double")
    r = F.when(~F.isnan(r), r)
    s = F.when(~F.isnan(s), s)
    return F.coalesce((s > 0) & (r > F.lit(k) * s), F.lit(False))
