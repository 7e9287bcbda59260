"""Forecasts of public home-charging demand from vehicle and population registers, on Spark."""

from kerbwatt.assumptions import Assumptions
from kerbwatt.errors import DataError

__all__ = ["Assumptions", "DataError"]
