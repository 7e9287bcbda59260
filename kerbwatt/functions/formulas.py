"""The model's formulas for sales, mileage, consumption, range and charging sessions."""

from kerbwatt.assumptions import (
    Assumptions,
    ChargingAssumptions,
    ClimateAssumptions,
    UsageAssumptions,
)
from kerbwatt.functions.numeric import double

DAYS_PER_YEAR = 365


def s_curve(year: str, midpoint: str, scale_years: float) -> str:
    """Return the share on a logistic curve that reaches 0.5 at ``midpoint``."""
    return f"(1 / (1 + exp(({midpoint} - {year}) / {double(scale_years)})))"


def days_in_service(assumptions: Assumptions) -> str:
    """Return the number of days from a vehicle's first registration to the end of the snapshot year."""
    return f"datediff(DATE '{assumptions.next_year}-01-01', first_registered)"


def annual_distance_km(assumptions: Assumptions) -> str:
    """Return a vehicle's annual distance in kilometres.

    The newest vehicles report their distance since registration, so it is annualised. The result is
    null if such a vehicle has no days in service.
    """
    days = days_in_service(assumptions)
    return (
        f"10 * CASE WHEN model_year < {assumptions.snapshot_year} THEN distance_10km "
        f"WHEN {days} > 0 THEN distance_10km * {DAYS_PER_YEAR} / {days} END"
    )


def electric_share(usage: UsageAssumptions) -> str:
    """Return the share of distance that a fleet vehicle would drive on electricity if it were a PHEV."""
    benefit_share = double(usage.benefit_electric_share)
    private_share = double(usage.private_electric_share)
    return f"if(is_benefit_car = 1, {benefit_share}, {private_share})"


def local_wh_per_km(sample_sum: str, sample_size: str, usage: UsageAssumptions) -> str:
    """Return the local mean consumption, falling back to the national value if the sample is too small or missing."""
    national = double(usage.national_wh_per_km)
    return f"if({sample_size} >= {max(1, usage.min_sample_size)}, {sample_sum} / {sample_size}, {national})"


def climate_multiplier(celsius: str, climate: ClimateAssumptions) -> str:
    """Return the ratio of actual to rated consumption at a given mean temperature."""
    gaussian = f"exp(-pow({celsius} - {double(climate.optimum_c)}, 2) / {double(2 * climate.width_c**2)})"
    return f"1 / ({double(climate.floor)} + {double(climate.amplitude)} * {gaussian})"


def efficiency_trend(model_year: str, assumptions: Assumptions) -> str:
    """Return a model year's consumption relative to that of the snapshot year."""
    annual_factor = double(assumptions.usage.change_per_model_year)
    return f"pow({annual_factor}, {model_year} - {assumptions.snapshot_year})"


def range_km(model_year: str, charging: ChargingAssumptions) -> str:
    """Return a BEV's rated range. ``min_range_km`` is both the lower bound and the default for a null model year."""
    gain_km = double(charging.range_end_km - charging.range_start_km)
    years = charging.range_end_year - charging.range_start_year
    trend = f"{double(charging.range_start_km)} + ({model_year} - {charging.range_start_year}) * {gain_km} / {years}"
    return f"greatest({double(charging.min_range_km)}, {trend})"


def bev_session_km(full_range: str, charging: ChargingAssumptions) -> str:
    """Return the range added to a BEV per charging session."""
    charged_fraction = charging.end_charge - charging.bev_start_charge / 2
    return f"({double(charged_fraction)} * {full_range} - {double(charging.bev_start_km / 2)})"


def phev_session_km(full_range: str, charging: ChargingAssumptions) -> str:
    """Return the range added to a PHEV per charging session, where ``full_range`` is the range of a BEV."""
    charged_fraction = charging.end_charge * charging.phev_battery_fraction
    return f"({double(charged_fraction)} * {full_range} - {double(charging.phev_start_km)})"
