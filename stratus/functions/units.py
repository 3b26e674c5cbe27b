"""Unit, time and text conversions used by the ingest and the live views."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the Kelvin and Celsius scales.
KELVIN_OFFSET = "273.15"

EPOCH_NTZ = "1970-01-01 00:00:00"


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Kelvin to Celsius at 2 decimals, halves to even, computed on decimals.

    A null, NaN or 0 K reading (0 is what the landing layer stores for an
    absent value) gives null.  -0.0 is written as 0.0.
    """
    k = kelvin.cast("double")
    exact = F.bround(k.try_cast("decimal(24,8)") - F.lit(KELVIN_OFFSET).cast("decimal(10,2)"), 2)
    celsius = F.coalesce(exact.cast("double"), k - F.lit(float(KELVIN_OFFSET)))  # beyond the decimal's range
    return (
        F.when(k.isNull() | F.isnan(k) | (k == 0), F.lit(None).cast("double"))
        .otherwise(celsius + F.lit(0.0))
    )


def epoch_to_wall_clock(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Epoch seconds to the zoneless wall-clock time in ``tz``, whole seconds.

    Independent of the session time zone.
    """
    utc_wall = F.timestamp_add("SECOND", epoch_seconds.cast("bigint"), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def epoch_to_utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-second instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds.cast("bigint") / 86400).cast("int"))


def capitalize(text: Column) -> Column:
    """First character upper-cased, all others lower-cased ('Broken clouds')."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def icon_url(icon: Column, template: str) -> Column:
    """The image URL of a condition icon code; ``template`` holds one ``%s``
    for the code (for example ``https://<icon host>/img/%s@2x.png``)."""
    return F.when(icon.isNotNull(), F.format_string(template, icon))


def day_or_night(ts: Column) -> Column:
    """'Day' for hours 6 to 18 inclusive of a wall-clock time, else 'Night'."""
    return F.when(F.hour(ts).between(6, 18), F.lit("Day")).otherwise(F.lit("Night"))


def as_ntz_literal(value: str | date | datetime) -> Column:
    """A period bound as a zoneless timestamp literal; a bare date is midnight."""
    if isinstance(value, datetime):
        text = value.replace(tzinfo=None).isoformat(" ")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value).strip()
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


DEFAULT_START = "2024-01-01"


def default_end() -> date:
    """The day after today, the default end of an analysis period."""
    return date.today() + timedelta(days=1)


def as_date(value: str | date | datetime | None) -> date:
    """A run date from text, a date or a datetime; today when ``None``."""
    if value is None:
        return date.today()
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value).strip()[:10])
