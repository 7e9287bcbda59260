"""Register ingestion and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import quality, sketches
from kerbwatt.operators.demand import with_usage
from kerbwatt.operators.people import get_person_dwellings
from kerbwatt.operators.relational import union_by_name
from kerbwatt.plans.model import FleetModel
from kerbwatt.sources import ingest
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import OUTLET_RECORDS, REGISTER_TABLES, TRAVERSALS
from kerbwatt.sources.store import TableStore


def ingest_registers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the five register extracts, clean their labels, deduplicate and write them; return row counts."""
    return ingest.ingest_registers(
        Inputs(spark, input_dir), TableStore(spark, output_dir)
    )


def duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys in the raw inputs that would inflate counts."""
    inputs = Inputs(spark, input_dir)
    return union_by_name(
        quality.duplicate_keys(inputs[table.name], table)
        for table in (*REGISTER_TABLES, OUTLET_RECORDS, TRAVERSALS)
    )


def quarantine_vehicles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Write vehicles to the ``accepted`` and ``quarantined`` tables; return one row per validation failure."""
    store = TableStore(spark, output_dir)
    validated_df = quality.add_defect_reasons(
        Inputs(spark, input_dir)["vehicles"], assumptions
    )
    store.replace(
        "accepted", validated_df.filter("size(reasons) = 0").drop("reasons").distinct()
    )
    quarantined_df = store.replace(
        "quarantined", validated_df.filter("size(reasons) > 0").distinct()
    )
    return quarantined_df.selectExpr("vehicle_id", "explode(reasons) AS reason")


def register_linkage_audit(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Report where household vehicles are excluded from the public-parking forecast by unmatched register joins."""
    linkage_columns = ["municipality_id", "has_residence", "has_housing", "property_id"]
    model = FleetModel(Inputs(spark, input_dir), assumptions, carry=linkage_columns)
    return quality.audit_linkage(*model.together("fleet", "population", "climate"))


def approx_mileage_quantiles(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compute approximate quantiles of annual distance per municipality and powertrain to sanity-check mileage."""
    model = FleetModel(
        Inputs(spark, input_dir),
        assumptions,
        carry=["first_registered", "distance_10km"],
    )
    return sketches.mileage_quantiles(with_usage(model.fleet, assumptions))


def approx_household_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct households and properties at three geographic levels to sanity-check a new housing extract."""
    inputs = Inputs(spark, input_dir)
    residents_df = inputs["residence"].filter("area_id IS NOT NULL")
    return sketches.estimate_household_counts(
        get_person_dwellings(inputs["housing"]).join(residents_df, "person_id")
    )
