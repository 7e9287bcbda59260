"""Incrementally refresh a persisted forecast when the population forecast is revised."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators import demand
from kerbwatt.operators.adoption import population_index
from kerbwatt.operators.joins import broadcast_join_if_small
from kerbwatt.operators.quality import require_unique
from kerbwatt.operators.relational import add_columns
from kerbwatt.plans.model import DemandModel
from kerbwatt.session import run_concurrently
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.keyed_table import KeyedTable
from kerbwatt.sources.schemas import POPULATION
from kerbwatt.sources.store import TableStore, materialize

# The population-independent stages needed to compute a forecast.
BASE_STAGES = ("local_cohorts", "sales_curve")


class RevisableForecast:
    """Manages a folder with the ``forecast`` and ``population`` tables and the stages needed for incremental refresh.

    A revision reads no register and writes only the rows of the affected municipalities. The
    forecast's version is the population version that it was computed from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        assumptions: Assumptions = DEFAULT,
    ) -> None:
        self._tables = TableStore(spark, folder)
        self._assumptions = assumptions
        self.population = KeyedTable(
            spark, (self._tables.folder / "population").path, POPULATION.key
        )
        self.forecast = KeyedTable(
            spark, (self._tables.folder / "forecast").path, ["area_id", "calendar_year"]
        )

    def start(self, inputs: Inputs) -> None:
        """Write the population and a full forecast built from the registers, overwriting any existing data."""
        model = DemandModel(inputs, self._assumptions)
        base_tables = run_concurrently(
            inputs.spark,
            lambda name: self._tables.replace(name, getattr(model, name)),
            BASE_STAGES,
        )
        self.population.replace(inputs["population"])
        initial_forecast = self._compute(*base_tables, inputs["population"])
        self.forecast.replace(
            add_columns(initial_forecast, revised="0"), self.population.last_version()
        )
        for name in BASE_STAGES:
            self._tables.mark_finished(name, self._assumptions)

    def revise(self, revision: DataFrame) -> None:
        """Upsert rows into the population, then recompute the affected municipalities and flag them as ``revised``.

        Both steps are atomic and idempotent, so an interrupted call is safe to retry.
        Any later revision also picks up changes left pending by an interruption between the steps.
        """
        if not all(
            self._tables.is_finished(name, self._assumptions) for name in BASE_STAGES
        ):
            raise ValueError(
                f"no forecast was started in {self._tables.folder.path} with these assumptions"
            )
        cast_exprs = (
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in POPULATION.types.items()
        )
        revision = materialize(revision.selectExpr(*cast_exprs), "revision")
        require_unique(revision, POPULATION.key, "a revision")
        self.population.upsert(revision)

        cohorts, sales_curve = run_concurrently(
            self._tables.spark, self._tables.read, BASE_STAGES
        )
        pending_changes = self.population.changes_since(self.forecast.last_version())
        changed_municipalities = pending_changes.selectExpr(
            "municipality_id AS home"
        ).distinct()
        affected_cohorts = broadcast_join_if_small(
            add_columns(cohorts, home=extract_municipality_code()),
            changed_municipalities,
            ["home"],
            "semi",
        )
        forecast_updates = self._compute(
            affected_cohorts, sales_curve, self.population.read()
        )
        self.forecast.upsert(
            add_columns(forecast_updates, revised="1"), self.population.last_version()
        )

    def _compute(
        self, cohorts: DataFrame, sales_curve: DataFrame, population: DataFrame
    ) -> DataFrame:
        assumptions = self._assumptions
        growth = population_index(population, assumptions)
        cohorts_with_area = cohorts.filter("area_id IS NOT NULL")
        projection = demand.project(
            cohorts_with_area,
            sales_curve,
            growth,
            assumptions.output_years,
            assumptions,
        )
        return demand.round_demand(demand.aggregate_demand(projection, assumptions))
