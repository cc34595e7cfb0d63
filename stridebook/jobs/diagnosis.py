"""Read-only diagnostics for missing bonuses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from stridebook.plans import staff_reports
from stridebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Diagnosis:
    """A breakdown by commute mode and flag, company-wide totals with a `cause`, and twenty example employees."""

    breakdown: DataFrame
    totals: Row
    examples: DataFrame


def diagnose_bonuses(warehouse: Warehouse) -> Diagnosis:
    """Determine why bonuses are missing. Totals are logged; individual salaries are returned but never logged."""
    employees = warehouse.read("employees")
    params = warehouse.parameters()
    breakdown = staff_reports.bonus_diagnosis(employees, params)
    totals = staff_reports.bonus_diagnosis_summary(breakdown).first()
    logger.info("company-wide: %s", totals.asDict())
    if totals.cause:
        logger.warning("no bonus is positive; cause: %s", totals.cause)
    return Diagnosis(breakdown, totals, staff_reports.lowest_bonuses(employees, params))
