"""Production job that builds the forecast from the registers, then persists and exports it."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators.fleet import area_fleet_counts
from kerbwatt.plans.model import EXTRA_ATTRIBUTES_COLUMN, DemandModel
from kerbwatt.plans.stages import stage
from kerbwatt.session import run_concurrently
from kerbwatt.sources.csv_files import write_csv
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import LOOKUP_TABLES, REGISTER_TABLES, VEHICLES
from kerbwatt.sources.store import TableStore

# Bump this when a stage's logic or schema changes, to invalidate checkpoints from earlier runs.
MODEL_VERSION = 2

# Stages persisted for downstream consumers. The others are only checkpoints for resuming a run.
OUTPUT_TABLES = (
    "matches",
    "household_fleet",
    "area_counts",
    "sales_curve",
    "parked",
    "forecast",
)
EXPORT_NAME = "forecast.csv"

_PERSON_INPUTS = ("persons", "residence", "housing")
_REGISTER_INPUTS = (*_PERSON_INPUTS, "vehicles")
_FLEET_INPUTS = (*_REGISTER_INPUTS, "income")
# The input tables that each persisted stage depends on.
STAGE_INPUTS = {
    "residents": _PERSON_INPUTS,
    "recipients": (*_PERSON_INPUTS, "income"),
    "properties": (*_PERSON_INPUTS, "areas"),
    **dict.fromkeys(
        ["register", "pool", "sales_history", "sales_curve"], _REGISTER_INPUTS
    ),
    **dict.fromkeys(["matches", "household_fleet"], _FLEET_INPUTS),
    **dict.fromkeys(["parked", "cohorts", "area_counts"], (*_FLEET_INPUTS, "areas")),
    "climate": ("municipalities", "county_temperatures"),
    "forecast": tuple(table.name for table in (*REGISTER_TABLES, *LOOKUP_TABLES)),
}


class ForecastRun(DemandModel):
    """Demand model that checkpoints its stages to an output folder so that later runs can resume.

    A stage is reused if the input files and the assumptions that it depends on are unchanged.
    """

    KEEP = frozenset(STAGE_INPUTS)
    CARRY = DemandModel.CARRY.union(VEHICLES.columns, [EXTRA_ATTRIBUTES_COLUMN])

    def __init__(
        self, inputs: Inputs, tables: TableStore, assumptions: Assumptions = DEFAULT
    ) -> None:
        # Capture signatures before the tables' files are listed: if a file arrives in between, the next run rebuilds.
        self._files = inputs.signatures(STAGE_INPUTS["forecast"])
        run_concurrently(inputs.spark, inputs.checked, self._files)
        super().__init__(inputs, assumptions)
        self.tables = tables

    def store(
        self, name: str, settings: tuple, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse the stage's table if an earlier run completed it; otherwise build and overwrite it."""
        signatures = [self._files[table] for table in STAGE_INPUTS[name]]
        return self.tables.resume(name, (MODEL_VERSION, signatures, settings), build)

    @stage("draw", "parking", "usage")
    def area_counts(self) -> DataFrame:
        """Derive the area fleet counts from the persisted cohorts."""
        return area_fleet_counts(self.cohorts)

    @property
    def demand(self) -> DataFrame:
        """Validate the fleet before returning the demand, so that an invalid fleet never overwrites a forecast."""
        self.with_trends("checked_fleet", "cohorts")
        return super().demand

    def export(self) -> DataFrame:
        """Write the forecast for known areas as sorted CSV files, and return the exported rows."""
        sorted_forecast = self.area_forecast.orderBy("area_id", "calendar_year")
        (self.tables.folder / EXPORT_NAME).replace_with(
            lambda path: write_csv(sorted_forecast, path)
        )
        return sorted_forecast


def run_forecast(
    inputs: Inputs, tables: TableStore, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Persist every stage and the forecast, export the forecast as CSV, and return the exported rows."""
    run = ForecastRun(inputs, tables, assumptions)
    # The forecast does not depend on the tables that only downstream consumers need, so write them concurrently.
    exported, _ = run_concurrently(
        inputs.spark, operator.call, [run.export, lambda: run.together(*OUTPUT_TABLES)]
    )
    return exported
