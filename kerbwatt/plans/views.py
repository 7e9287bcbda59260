"""Expose model stages as temporary SQL views."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators.vehicles import CLASSIFIED_COLUMNS
from kerbwatt.plans.model import FleetModel
from kerbwatt.sources.inputs import Inputs

# Maps view names to stage names. ``classify_powertrain`` is added separately.
VIEWS = {
    "model_year_mix": "model_year_mix",
    "benefit_car_mix": "benefit_car_mix",
    "population_index": "population",
    "local_calibration": "calibration",
    "adoption_forecast": "adoption_forecast",
    "climate_multipliers": "climate",
    "area_consumption": "consumption",
}

# Temp views are session-scoped, so calls that share a session must not run concurrently.
_publish_lock = threading.RLock()


@contextmanager
def stage_views(
    inputs: Inputs, assumptions: Assumptions = DEFAULT
) -> Iterator[list[str]]:
    """Create or replace the stages' temp views and yield their names.

    A lock stops other calls from replacing the views until the block exits, so DataFrames created inside it
    stay bound to these inputs. Benefit car matches are materialized first so that queries on the views
    do not recompute the random assignment.
    """
    model = FleetModel(inputs, assumptions, carry=["wh_per_km"], keep=["matches"])
    views = dict(zip(VIEWS, model.together(*VIEWS.values())))
    views["classify_powertrain"] = model.register.selectExpr(*CLASSIFIED_COLUMNS)
    with _publish_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        yield sorted(views)


def publish_stage_views(
    inputs: Inputs, assumptions: Assumptions = DEFAULT
) -> list[str]:
    """Create or replace the temp views defined by ``stage_views`` and return their names."""
    with stage_views(inputs, assumptions) as view_names:
        return view_names
