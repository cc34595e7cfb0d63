"""Compute commuting bonuses and well-being days from raw HR sheets and activity logs with Apache Spark."""

from stridebook.parameters import Parameters
from stridebook.session import build_session
from stridebook.sources.warehouse import Warehouse

__all__ = ["Parameters", "Warehouse", "build_session"]
