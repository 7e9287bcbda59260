"""Forecast assumptions, grouped by the stage that uses them.

The groups are immutable and hashable. A stage is rebuilt only when a group it depends on has changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from typing import Any

Bands = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class BenefitCarAllocation:
    """Parameters for allocating company cars to people with a taxable car benefit."""

    seed: int = 42
    first_model_year: int = 2020
    # Prevent a negative PHEV share in areas where BEVs take up the entire plug-in share.
    clamp_shares: bool = False


@dataclass(frozen=True)
class SalesAssumptions:
    """Logistic curves for the plug-in shares of new sales. A midpoint is the year in which the share reaches 50%."""

    bev_midpoint: float = 2026.0
    plugin_midpoint: float = 2024.0
    scale_years: float = 2.5
    last_model_year: int = 2070


@dataclass(frozen=True)
class AdoptionAssumptions:
    """Parameters for an area's fleet growth and convergence to the national powertrain mix."""

    first_year: int = 2022
    last_year: int = 2050
    convergence_year: int = 2050
    population_base_year: int = 2022
    # Clamp both shares so that they are non-negative and sum to at most 1.
    clamp_shares: bool = False


@dataclass(frozen=True)
class ParkingAssumptions:
    """Private parking spaces per household."""

    house_rate: float = 2.0
    adjust_houses: bool = True
    # Bands of (latest build year, spaces per flat). Newer and undated buildings use new_flat_rate.
    flat_rates: Bands = (
        (1945, 0.20),
        (1960, 0.35),
        (1975, 0.85),
        (1990, 0.75),
        (2005, 0.65),
        (2020, 0.50),
    )
    new_flat_rate: float = 0.55
    # Bands of (minimum people per square km, rate adjustment). Lower and unknown densities use sparse_adjustment.
    density_adjustments: Bands = (
        (10000, -0.20),
        (5000, -0.15),
        (2000, -0.10),
        (1000, -0.05),
        (200, 0.0),
    )
    sparse_adjustment: float = 0.10
    min_flat_rate: float = 0.10
    max_flat_rate: float = 1.20
    # For blocks of flats: the share of spaces not reserved for visitors, and the occupancy rate of those spaces.
    resident_share: float = 0.90
    occupancy: float = 0.85
    # Scales the number of spaces at every property, for sensitivity analysis.
    spaces_percent: int = 100


# The parking rates published with the method. They assume more urban parking than the defaults.
PUBLISHED_PARKING = ParkingAssumptions(
    adjust_houses=False,
    density_adjustments=((10000, -0.20), (5000, -0.10), (2000, 0.0), (1000, 0.05)),
)


@dataclass(frozen=True)
class UsageAssumptions:
    """Vehicle electricity consumption per kilometre."""

    national_wh_per_km: float = 175.7
    sample_first_model_year: int = 2019
    min_sample_size: int = 10
    change_per_model_year: float = 0.995
    # Share of a PHEV's distance that is driven on electricity.
    private_electric_share: float = 0.5
    benefit_electric_share: float = 0.15


@dataclass(frozen=True)
class ClimateAssumptions:
    """Efficiency as a Gaussian function of the mean temperature in degrees Celsius."""

    floor: float = 0.4
    amplitude: float = 0.75
    optimum_c: float = 21.0
    width_c: float = 18.0


@dataclass(frozen=True)
class ChargingAssumptions:
    """Range by model year, and the share of the battery charged per session."""

    range_start_year: int = 2020
    range_start_km: float = 400.0
    range_end_year: int = 2050
    range_end_km: float = 1100.0
    min_range_km: float = 100.0
    end_charge: float = 0.9
    # A BEV starts charging at the mean of two thresholds: remaining range and state of charge.
    bev_start_km: float = 100.0
    bev_start_charge: float = 0.3
    phev_start_km: float = 10.0
    phev_battery_fraction: float = 0.2
    # Scale the session count with population growth. Energy is always scaled.
    grow_sessions: bool = False


@dataclass(frozen=True)
class ChargerAssumptions:
    """Snapshot date for existing public chargers, and the maximum walking distance to a charger."""

    snapshot_date: date = date(2025, 8, 19)
    walk_m: float = 400.0


@dataclass(frozen=True)
class RoadAssumptions:
    """Parameters for the candidate electric-road network."""

    capacity_above: int = 2000
    # Ratio of the power supplied by an electric road to the power consumed by driving.
    power_ratio: float = 2.0
    cell_m: float = 1000.0


@dataclass(frozen=True)
class Assumptions:
    """All assumptions for one run. Register data is as of the last day of ``snapshot_year``."""

    snapshot_year: int = 2023
    output_years: tuple[int, ...] = (*range(2022, 2036), 2040, 2045, 2050)
    draw: BenefitCarAllocation = BenefitCarAllocation()
    sales: SalesAssumptions = SalesAssumptions()
    adoption: AdoptionAssumptions = AdoptionAssumptions()
    parking: ParkingAssumptions = ParkingAssumptions()
    usage: UsageAssumptions = UsageAssumptions()
    climate: ClimateAssumptions = ClimateAssumptions()
    charging: ChargingAssumptions = ChargingAssumptions()
    chargers: ChargerAssumptions = ChargerAssumptions()
    roads: RoadAssumptions = RoadAssumptions()

    def __post_init__(self) -> None:
        if not self.output_years or len(set(self.output_years)) != len(
            self.output_years
        ):
            raise ValueError(
                "output_years must hold at least one year and no year twice"
            )
        if out_of_range := set(self.output_years) - set(self.adoption_years):
            raise ValueError(
                f"output years {sorted(out_of_range)} lie outside the adoption forecast"
            )
        if self.adoption.convergence_year <= self.snapshot_year:
            raise ValueError("adoption.convergence_year must come after snapshot_year")
        if self.charging.range_end_year <= self.charging.range_start_year:
            raise ValueError("charging.range_end_year must come after range_start_year")
        if (
            min(
                self.sales.scale_years,
                self.climate.width_c,
                self.chargers.walk_m,
                self.roads.cell_m,
            )
            <= 0
        ):
            raise ValueError("scale_years, width_c, walk_m and cell_m must be positive")

    @property
    def next_year(self) -> int:
        """The reference year for computing ages, and the first projected model year."""
        return self.snapshot_year + 1

    @property
    def tax_year(self) -> int:
        """The year of the tax register, which lags the other registers by one year."""
        return self.snapshot_year - 1

    @property
    def adoption_years(self) -> range:
        """The calendar years for which powertrain shares are forecast."""
        return range(self.adoption.first_year, self.adoption.last_year + 1)

    def changed(self, **overrides: Any) -> Assumptions:
        """Return a copy with the given overrides applied, such as ``changed(draw={"seed": 7})``.

        Accepts values as parsed from JSON: mappings for groups, lists and ISO date strings.
        """
        return _apply_overrides(self, overrides)


def _apply_overrides(group: Any, overrides: Mapping[str, Any]) -> Any:
    if unknown := set(overrides) - {field.name for field in fields(group)}:
        raise ValueError(
            f"{type(group).__name__} has no assumption named {', '.join(sorted(unknown))}"
        )
    values = {
        name: _coerce_to_current_type(name, getattr(group, name), value)
        for name, value in overrides.items()
    }
    return replace(group, **values)


def _coerce_to_current_type(name: str, current: Any, value: Any) -> Any:
    """Coerce ``value`` to the type of ``current``. Types are enforced because values are interpolated into SQL."""
    if is_dataclass(current) and isinstance(value, Mapping):
        return _apply_overrides(current, value)
    if isinstance(current, date) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(current, tuple) and isinstance(value, list | tuple | range):
        return tuple(_validate_numbers(name, item) for item in value)
    if type(current) is float and type(value) is int:
        return float(value)
    if type(value) is not type(current):
        raise ValueError(
            f"{name} must be of type {type(current).__name__}, not {value!r}"
        )
    return value


def _validate_numbers(name: str, value: Any) -> Any:
    if isinstance(value, list | tuple):
        return tuple(_validate_numbers(name, item) for item in value)
    if type(value) not in (int, float):
        raise ValueError(f"{name} must hold numbers, not {value!r}")
    return value


DEFAULT = Assumptions()
