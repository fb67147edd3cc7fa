"""Column expressions shared by the jobs; all run JVM-side except the text normal form."""

from podium.functions.dates import age_in_years, parse_iso_date
from podium.functions.numeric import flag, ratio, round_half_even
from podium.functions.text import normal_form

__all__ = [
    "age_in_years",
    "flag",
    "normal_form",
    "parse_iso_date",
    "ratio",
    "round_half_even",
]
