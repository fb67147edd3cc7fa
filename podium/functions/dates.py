"""Strict date parsing and calendar-year ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birth date counts only when it is exactly ten characters of the form YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """The date named by ``text``, or NULL.

    Only exactly ``YYYY-MM-DD`` naming a real calendar date parses: NULL, empty text,
    a year alone, other separators, day-first forms, surrounding spaces and impossible
    dates such as 1917-02-30 all give NULL. Never raises, even under ANSI mode.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def age_in_years(year: Column, birth_date: Column) -> Column:
    """Age as a difference of calendar years, ignoring month and day."""
    return (year - F.year(birth_date)).cast("int")
