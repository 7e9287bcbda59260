"""Build the map's data layers and publish them as versioned releases."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import access, reports
from kerbwatt.operators.relational import union_by_name
from kerbwatt.operators.roads import LINK_LAYER_COLUMNS
from kerbwatt.plans.model import PlanningModel
from kerbwatt.session import run_concurrently
from kerbwatt.sources.folders import Folder, new_scratch_path
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore

LayerBuilders = Mapping[str, Callable[[], DataFrame]]

MAP_YEARS = (2025, 2035)
SLOTS = ("slot-a", "slot-b")
MANIFEST = "manifest"


def get_layer_builders(
    inputs: Inputs,
    assumptions: Assumptions = DEFAULT,
    years: tuple[int, int] = MAP_YEARS,
) -> LayerBuilders:
    """Return a builder per layer, all sharing one model. No layer contains a person, vehicle or property id."""
    model = PlanningModel(inputs, assumptions.changed(output_years=years))
    return {
        "demand": lambda: reports.demand_comparison(
            model.area_forecast, inputs["areas"], *years
        ),
        "stations": lambda: model.stations,
        "walk_zones": lambda: access.walk_zones(
            model.stations, assumptions.chargers.walk_m
        ),
        "traffic": lambda: model.road_coverage,
        "electric_roads": lambda: model.link_traffic.filter(
            "is_electric = 1"
        ).selectExpr(*LINK_LAYER_COLUMNS),
    }


class ReleaseStore:
    """Blue-green storage for the current and previous releases.

    A release is written to the inactive slot and committed by creating its marker file.
    Readers therefore see either the old release or the new one, even if a run is interrupted.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike | None = None
    ) -> None:
        self.spark = spark
        root = Folder(spark, folder or new_scratch_path(spark, "map"))
        self._slots = [TableStore(spark, (root / slot).path) for slot in SLOTS]

    def publish(self, layer_builders: LayerBuilders) -> DataFrame:
        """Write the layers concurrently, then write their manifest, commit the release and return the manifest."""
        release_number = self._current_number() + 1
        slot = self._slot(release_number)

        def write_layer(name: str) -> DataFrame:
            return slot.replace(name, layer_builders[name]()).select(
                F.lit(name).alias("layer"),
                F.count("*").alias("row_count"),
                F.lit(slot.location(name).path).alias("folder"),
            )

        manifest = slot.replace(
            MANIFEST,
            union_by_name(run_concurrently(self.spark, write_layer, layer_builders)),
        )
        (slot.location(MANIFEST) / f"_RELEASE-{release_number}").touch()
        return manifest

    def manifest(self) -> DataFrame:
        """Read the current release's manifest. Its ``folder`` column holds each layer's path."""
        if (release_number := self._current_number()) < 0:
            raise FileNotFoundError("nothing has been published yet")
        return self._slot(release_number).read(MANIFEST)

    def _slot(self, release_number: int) -> TableStore:
        return self._slots[release_number % len(SLOTS)]

    def _current_number(self) -> int:
        """Return the current release number, or -1 if nothing has been published."""
        file_names = (
            name for slot in self._slots for name in slot.location(MANIFEST).names()
        )
        markers = (re.fullmatch(r"_RELEASE-(\d+)", name) for name in file_names)
        return max((int(marker[1]) for marker in markers if marker), default=-1)
