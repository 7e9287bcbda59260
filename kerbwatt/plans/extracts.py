"""Ingest raw register extracts, then build and write the household fleet table."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.plans.model import EXTRA_ATTRIBUTES_COLUMN, FleetModel
from kerbwatt.sources.ingest import ingest_registers
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import VEHICLES
from kerbwatt.sources.store import TableStore


def load_extracts(
    spark: SparkSession,
    extract_dir: str | os.PathLike,
    column_mappings: Mapping[str, Mapping[str, str]] | None,
    output_dir: str | os.PathLike | None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Validate and write the five registers, then build the fleet, write it to the same folder and return it.

    ``column_mappings`` maps source column names to table column names, per register. Columns outside the
    schema pass through unchanged. An invalid extract raises ``DataError`` before anything is overwritten.
    """
    store = TableStore(spark, output_dir)
    ingest_registers(Inputs(spark, extract_dir, column_mappings), store)
    return store_fleet(Inputs(spark, store.folder.path), store, assumptions)


def store_fleet(
    inputs: Inputs, store: TableStore, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Write the household fleet with all vehicle register columns, including those outside the schema."""
    model = FleetModel(
        inputs,
        assumptions,
        carry=[*VEHICLES.columns, EXTRA_ATTRIBUTES_COLUMN],
        keep=["matches"],
    )
    return store.replace("household_fleet", model.household_fleet)
