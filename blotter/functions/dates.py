"""Date and time parsing for the archive's free-text incident dates.

Two layouts occur, each matched from the first character in any case, with
trailing text ignored:

* ``M/D/20YY`` (month and day of one or two digits), and
* ``D-MON-YY`` (an English three-letter month, a two-digit year of 20YY),

either optionally followed by `` h:m:s`` and then `` am``/`` pm``. A missing or
incomplete time gives the hour sentinel -1. Impossible dates give NULL.

The parser is a DataFrame transform: one regular expression pass rewrites the
text into ``|``-separated fields, a one-row generator turns the fields into a
date and an hour, and the calendar parts are derived from that date. Keeping
the stages apart stops the optimizer from inlining the regular expression
into every output column or pushed-down predicate, so each row is matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Both layouts in one pattern. Groups: 1-3 slash month/day/year, 4-6 dash
# day/month/year, 7-9 hour/minute/second, 10 am/pm.
DATE_PATTERN = (
    r"(?s)^(?:(\d{1,2})/(\d{1,2})/(20\d\d)|(\d{1,2})-([a-z]{3})-(\d+))"
    r"(?: (\d+):(\d+):(\d+)(?: (am|pm))?)?.*$"
)
_FIELDS = "$1|$2|$3|$4|$5|$6|$7|$8|$9|$10"

# ISO dates with an optional time, accepted by the daily snapshot sync.
ISO_PATTERN = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ t](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?.*$"
_ISO_FIELDS = "$1|$2|$3|$4|$5|$6"

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

UNKNOWN_HOUR = -1.0
DATE_PARTS = ["date", "year", "month", "day", "weekday", "hour"]


def _int(c: Column) -> Column:
    return F.when(c != "", c).try_cast("int")


def _fields(text: Column, pattern: str, fields: str) -> Column:
    """The pattern's groups as an array of strings (empty when a group is absent)."""
    return F.split(F.when(text.rlike(pattern), F.regexp_replace(text, pattern, fields)), r"\|")


def _clock_hour(h: Column, m: Column, s: Column, ampm: Column) -> Column:
    hh = _int(h).cast("double")
    hh = F.when((ampm == "am") & (hh == 12), F.lit(0.0)).when((ampm == "pm") & (hh > 0) & (hh < 12), hh + 12).otherwise(hh)
    return hh + _int(m) / 60.0 + _int(s) / 3600.0


def with_date_parts(df: DataFrame, source: str = "incident_date", names: dict[str, str] | None = None) -> DataFrame:
    """Add date, year, month, day, weekday (Monday = 0) and fractional hour.

    Every added column is NULL when the text matches no layout or names an
    impossible day. ``names`` renames the added columns.

    The parsed date and hour come out of a one-row generator: a later filter
    on them (say ``year > 2000``) then stays above it instead of being pushed
    below with the whole parse copied into the predicate, so each row is
    parsed exactly once.
    """
    names = {k: k for k in DATE_PARTS} | (names or {})
    g = [F.get(F.col("_dp"), i) for i in range(10)]
    slash = g[0] != ""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    dash_month = F.array_position(months, g[4]).cast("int")
    year = F.when(slash, _int(g[2])).otherwise(F.when(F.length(g[5]) == 2, _int(g[5]) + 2000))
    month = F.when(slash, _int(g[0])).otherwise(F.when(dash_month > 0, dash_month))
    day = F.when(slash, _int(g[1])).otherwise(_int(g[3]))
    hour = F.when(g[6] == "", F.lit(UNKNOWN_HOUR)).otherwise(_clock_hour(g[6], g[7], g[8], g[9]))
    zero = F.lit(0)
    date = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
    staged = df.withColumn("_dp", _fields(F.lower(F.col(source)), DATE_PATTERN, _FIELDS))
    parsed = F.inline(F.array(F.struct(date.alias("_dt"), hour.alias("_dh"))))
    staged = staged.select("*", parsed).drop("_dp")
    dt = F.col("_dt")
    return staged.withColumns({
        names["date"]: dt,
        names["year"]: F.year(dt),
        names["month"]: F.month(dt),
        names["day"]: F.dayofmonth(dt),
        names["weekday"]: F.weekday(dt),
        names["hour"]: F.when(dt.isNotNull(), F.col("_dh")).cast("double"),
    }).drop("_dt", "_dh")


def compose_timestamp(date: Column, hour: Column) -> Column:
    """Date plus a fractional hour, rounded to seconds and cut to the minute.

    The unknown-hour sentinel (any negative hour) gives midnight.
    """
    seconds = F.when(hour >= 0, F.round(hour * 3600)).otherwise(F.lit(0.0)).cast("long")
    minutes = F.floor(seconds / 60)
    return F.timestamp_add("MINUTE", minutes, date.cast("timestamp_ntz"))


def with_incident_timestamp(df: DataFrame, source: str, out: str = "date", iso_fallback: bool = False) -> DataFrame:
    """Add ``out``: the incident's minute timestamp (unknown time is midnight).

    With ``iso_fallback``, text matching neither archive layout is read as
    ``YYYY-MM-DD`` with an optional ``HH:MM[:SS]``; anything else is NULL.
    """
    names = {k: f"_ts_{k}" for k in DATE_PARTS}
    parsed = with_date_parts(df, source, names)
    ts = compose_timestamp(F.col("_ts_date"), F.col("_ts_hour"))
    if iso_fallback:
        parsed = parsed.withColumn("_iso", _fields(F.lower(F.col(source)), ISO_PATTERN, _ISO_FIELDS))
        g = [F.get(F.col("_iso"), i) for i in range(6)]
        zero = F.lit(0)
        day = F.try_make_timestamp_ntz(_int(g[0]), _int(g[1]), _int(g[2]), zero, zero, zero)
        has_time = g[3] != ""
        time_ok = ~has_time | ((_int(g[3]) < 24) & (_int(g[4]) < 60) & F.coalesce(_int(g[5]) < 60, F.lit(True)))
        minutes = F.when(has_time, _int(g[3]) * 60 + _int(g[4])).otherwise(zero)
        iso = F.when(time_ok, F.timestamp_add("MINUTE", minutes, day))
        ts = F.coalesce(ts, iso)
    return parsed.withColumn(out, ts).drop(*names.values(), "_iso")
