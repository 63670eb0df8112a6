"""Column expressions shared by the jobs: parsing, rounding and keyed draws.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from wardlake.functions.dates import parse_admission_date, iso_date, utc_date, age_in_years
from wardlake.functions.numbers import amount, round_half_up_mean, money_total

__all__ = [
    "parse_admission_date", "iso_date", "utc_date", "age_in_years",
    "amount", "round_half_up_mean", "money_total",
    
]
