import json
from dataclasses import asdict
from datetime import date

import pytest

from kerbwatt.assumptions import DEFAULT


def test_override_preserves_other_fields_and_does_not_mutate_original():
    updated = DEFAULT.changed(
        draw={"seed": 7}, chargers={"snapshot_date": "2020-02-29"}
    )
    assert (updated.draw.seed, updated.draw.first_model_year) == (7, 2020)
    assert updated.chargers.snapshot_date == date(2020, 2, 29)
    assert DEFAULT.draw.seed == 42


def test_assumptions_round_trip_through_json_and_stay_hashable():
    restored = DEFAULT.changed(**json.loads(json.dumps(asdict(DEFAULT), default=str)))
    assert restored == DEFAULT
    assert hash(restored) == hash(DEFAULT)


@pytest.mark.parametrize(
    "changes",
    [
        {"sed": 1},
        {"draw": {"sed": 1}},
        {"draw": 7},
        {"draw": {"seed": "7; DROP"}},
        {"draw": {"seed": 7.5}},
        {"adoption": {"clamp_shares": "no"}},
        {"output_years": []},
        {"output_years": [2030, 2030]},
        {"output_years": [2060]},
        {"adoption": {"convergence_year": 2023}},
        {"chargers": {"walk_m": 0}},
    ],
)
def test_rejects_invalid_assumptions(changes):
    with pytest.raises(ValueError):
        DEFAULT.changed(**changes)
