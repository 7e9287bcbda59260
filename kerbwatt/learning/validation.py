"""Holdout split and evaluation metrics for the models trained on vehicles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from kerbwatt.operators.relational import aggregate_by
from kerbwatt.sources.store import TableStore

log = logging.getLogger(__name__)

# Deterministic 20% holdout. Held-out vehicles are excluded from training but still get predictions.
IS_HELD_OUT = "int(pmod(vehicle_id, 5) = 0)"


def report_metrics(store: TableStore, holdout_df: DataFrame, **metrics: str) -> Row:
    """Compute aggregate metrics on the holdout set, write them to the ``metrics`` table, and log them."""
    row = store.replace(
        "metrics", aggregate_by(holdout_df, [], held_out_rows="count(*)", **metrics)
    ).first()
    log.info("%s: %s", store.folder.path, row.asDict())
    return row
