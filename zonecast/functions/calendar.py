"""Weekdays, time bands and their labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
BANDS_PER_DAY = 6
BAND_HOURS = 24 // BANDS_PER_DAY
SLOTS_PER_WEEK = DAYS_PER_WEEK * BANDS_PER_DAY

LOCAL_TIME_ZONE = "America/Argentina/Buenos_Aires"

# Display labels for reports and exports. Weekdays start on Monday and bands start at midnight.
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
SHORT_DAY_NAMES = ("LUN", "MAR", "MIÉ", "JUE", "VIE", "SÁB", "DOM")
BAND_NAMES = ("00-04", "04-08", "08-12", "12-16", "16-20", "20-24")
ALL_DAY_LABEL = "00-24"


def date_literal(day: date | None) -> str:
    """Format a date as a SQL literal. None becomes a null date, which matches no comparison."""
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)"


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return F.expr(f"trunc({date_col}, 'week')")


def band(hour_col: str) -> Column:
    """Return the time band index for an hour of the day."""
    return F.expr(f"int(floor({hour_col} / {BAND_HOURS}))")


def cyclic_month(date_col: str) -> dict[str, Column]:
    """Encode the month as cyclical sine and cosine features, so December is adjacent to January."""
    angle = f"2 * pi() * month({date_col}) / 12"
    return {"month_sin": F.expr(f"sin({angle})"), "month_cos": F.expr(f"cos({angle})")}


def slot_labels(day_names: tuple[str, ...] = DAY_NAMES) -> dict[str, Column]:
    """Return display labels for the ``dow`` and ``band`` columns."""
    return {
        "day_label": F.get(F.lit(list(day_names)), "dow"),
        "band_label": F.get(F.lit(list(BAND_NAMES)), "band"),
    }
