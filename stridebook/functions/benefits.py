"""Rules for the two benefits: a bonus for walking or cycling to work, and days off for regular sport."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from stridebook.functions.commutes import BICYCLE, ON_FOOT
from stridebook.functions.numbers import AMOUNT_TYPE
from stridebook.functions.text import recode
from stridebook.parameters import Parameters


def is_true(flag: Column) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def is_bonus_eligible(
    commute_mode: Column, distance_km: Column, params: Parameters
) -> Column:
    """Return whether an employee walks or cycles a known distance within the limit for that mode. Never null."""
    limit_km = recode(
        commute_mode, {ON_FOOT: params.seuil_marche_km, BICYCLE: params.seuil_velo_km}
    )
    return is_true(distance_km <= limit_km)


def apply_salary_rate(salary: Column, rate: Decimal | Column) -> Column:
    """Multiply salary by rate in exact decimal arithmetic, rounding half away from zero to cents."""
    return F.round(salary * lit(rate), 2)


def compute_bonus(salary: Column, eligible: Column, rate: Decimal) -> Column:
    """Compute an employee's bonus; 0 if they are ineligible or their salary is null."""
    return coalesce(when(eligible, apply_salary_rate(salary, rate)), lit(0)).cast(
        AMOUNT_TYPE
    )


def is_wellbeing_eligible(activity_count: Column, params: Parameters) -> Column:
    """Return whether the activity count meets the threshold for well-being days."""
    return activity_count >= params.min_activites_be


def compute_wellbeing_days(activity_count: Column, params: Parameters) -> Column:
    """Compute the well-being days granted for an activity count."""
    return when(
        is_wellbeing_eligible(activity_count, params), params.nb_jours_bienetre
    ).otherwise(0)
