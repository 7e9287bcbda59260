"""Unit tests with expected values calculated by hand from the model's formulas."""

from datetime import UTC, date, datetime

import pytest
from pytest import approx

from kerbwatt.assumptions import DEFAULT
from kerbwatt.functions import formulas
from kerbwatt.functions.numeric import round_to_bigint
from kerbwatt.functions.text import parse_plain_number
from kerbwatt.operators import (
    adoption,
    benefit,
    demand,
    energy,
    outlets,
    parking,
    people,
    roads,
    vehicles,
)
from kerbwatt.operators.relational import add_columns
from kerbwatt.sources import schemas
from tests.support import create_df, collect_sorted

PROFILE_SCHEMA = "area_id STRING, property_id BIGINT, households BIGINT, build_year INT, building_class STRING, pop_density DOUBLE"
COUNTS_SCHEMA = "area_id STRING, vehicle_class STRING, model_year INT, n BIGINT, n_bev BIGINT, n_phev BIGINT"
SALES_CURVE_SCHEMA = "model_year INT, bev_share DOUBLE, phev_share DOUBLE"
POPULATION_INDEX_SCHEMA = "municipality_id STRING, calendar_year INT, pop_index DOUBLE"


def evaluate_expr(spark, ddl, rows, expression):
    return [
        row[0] for row in create_df(spark, ddl, rows).selectExpr(expression).collect()
    ]


def test_classifies_powertrain_from_label_and_fuel_codes(spark):
    cases = {
        (" laddhybrid", 1, 3): "PHEV",
        (None, 3, 0): "BEV",
        ("EL", 1, 0): "ICEV",
        ("ELHYBRID", 3, 0): "ICEV",
        ("EL", None, None): "BEV",
        (None, 3, 1): "OTHER",
        (None, None, None): "OTHER",
    }
    vehicles_df = create_df(
        spark,
        "ev_label STRING, fuel1 INT, fuel2 INT, vehicle_class STRING",
        [(*c, "släp ") for c in cases],
    )
    classified = vehicles.classify_powertrain(vehicles_df).collect()
    assert [row.powertrain for row in classified] == list(cases.values())
    assert {row.vehicle_class for row in classified} == {"SLÄP"}


def test_adoption_ratio_is_observed_over_expected_and_defaults_to_one(spark):
    counts = [("A", "PB", 2020, 10, 2, 0), ("A", "PB", 2021, 10, 4, 0)]
    mix_df = create_df(
        spark,
        f"vehicle_class STRING, {SALES_CURVE_SCHEMA}",
        [("PB", 2020, 0.1, 0), ("PB", 2021, 0.3, 0)],
    )
    ratios = vehicles.standardized_adoption_ratio(
        create_df(spark, COUNTS_SCHEMA, counts), mix_df
    ).first()
    assert (ratios.bev_expected, ratios.bev_ratio, ratios.phev_ratio) == approx(
        (4, 1.5, 1)
    )


@pytest.mark.parametrize(("clamp", "phev_share"), [(False, -0.2), (True, 0)])
def test_high_bev_ratio_makes_benefit_car_phev_share_negative_unless_clamped(
    spark, clamp, phev_share
):
    ratios_df = create_df(
        spark, "area_id STRING, bev_ratio DOUBLE, phev_ratio DOUBLE", [("A", 3, 1)]
    )
    leased_df = create_df(
        spark, "leased_bev_share DOUBLE, leased_phev_share DOUBLE", [(0.4, 0.3)]
    )
    mix = benefit.benefit_car_mix(
        ratios_df, leased_df, DEFAULT.changed(draw={"clamp_shares": clamp}).draw
    ).first()
    assert (mix.bev_share, mix.phev_share, mix.other_share) == approx(
        (1, phev_share, 0)
    )


def test_quota_bounds_are_exclusive_and_lowest_benefits_are_matched_first(spark):
    recipients_df = create_df(
        spark,
        "person_id BIGINT, area_id STRING, car_benefit BIGINT",
        [(n, "A", n) for n in range(10)],
    )
    quotas_df = create_df(
        spark,
        "area_id STRING, bev_quota DOUBLE, phev_quota DOUBLE",
        [("A", 3.0000000000000004, 2)],
    )
    assigned_df = benefit.assign_powertrain_by_quota(
        benefit.shuffle_recipients(recipients_df, [42]), quotas_df
    )
    assert collect_sorted(assigned_df.groupBy("stratum").count()) == [
        ("BEV", 2),
        ("OTHER", 6),
        ("PHEV", 2),
    ]

    pool_df = benefit.shuffle_company_pool(
        create_df(spark, "vehicle_id BIGINT, powertrain STRING", [(1, "ICEV")]), [42]
    )
    lowest_benefit_rows = collect_sorted(
        assigned_df.filter("stratum = 'OTHER'"), "person_id"
    )[:1]
    assert (
        collect_sorted(benefit.match_benefit_cars(assigned_df, pool_df), "person_id")
        == lowest_benefit_rows
    )


def test_logistic_sales_shares(spark):
    shares = {
        row.model_year: row[1:]
        for row in adoption.logistic_sales_shares(spark).collect()
    }
    assert sorted(shares) == list(range(2024, 2071))
    assert shares[2024] == approx((0.310026, 0.189974, 0.5), abs=1e-6)
    assert shares[2030][:2] == approx((0.832018, 0.084809), abs=1e-6)


def test_local_adoption_converges_to_national_share(spark):
    counts_df = create_df(spark, COUNTS_SCHEMA, [("0100A", "PB", 2020, 100, 20, 0)])
    curve_df = create_df(
        spark, SALES_CURVE_SCHEMA, [(year, 0.1, 0.27) for year in range(2000, 2071)]
    )
    population_df = create_df(
        spark,
        POPULATION_INDEX_SCHEMA,
        [("0100", year, 1.1) for year in (2022, 2023, 2035, 2050)],
    )
    forecast_df = adoption.adoption_forecast(counts_df, curve_df, population_df)
    assert collect_sorted(
        forecast_df, "calendar_year", "bev_share", "phev_share", "phev_count"
    ) == [
        approx((2022, 0.2037037, -0.01, -1.1)),
        approx((2023, 0.2, 0, 0)),
        approx((2035, 0.1555556, 0.12, 13.2)),
        approx((2050, 0.1, 0.27, 29.7)),
    ]


def test_parse_plain_number_returns_null_for_other_formats(spark):
    cases = {
        " +7.5 ": 7.5,
        "-0": 0,
        "7,5": None,
        "..": None,
        "7.": None,
        "1e3": None,
        "7\n": None,
        "٧": None,
    }
    assert evaluate_expr(
        spark, "text STRING", zip(cases), parse_plain_number("text")
    ) == list(cases.values())


def test_parse_temperatures_is_idempotent(spark):
    parsed_df = energy.parse_temperatures(
        create_df(spark, schemas.COUNTY_TEMPERATURES.ddl, [("Norr", "1", "-9", "x")])
    )
    assert energy.parse_temperatures(parsed_df).collect() == parsed_df.collect()


def test_low_temperatures_increase_consumption(spark):
    actual = evaluate_expr(
        spark,
        "t DOUBLE",
        zip([-10, 0, 9, 21]),
        formulas.climate_multiplier("t", DEFAULT.climate),
    )
    assert actual == approx([1.753732, 1.282460, 0.999447, 0.869565], abs=1e-6)


def test_local_consumption_requires_at_least_ten_cars(spark):
    consumption_expr = formulas.local_wh_per_km("200 * n", "n", DEFAULT.usage)
    assert evaluate_expr(spark, "n INT", zip([0, 9, 10]), consumption_expr) == [
        175.7,
        175.7,
        200,
    ]


def test_distance_is_annualized_for_newest_vehicles(spark):
    rows = [
        (2023, date(2023, 7, 1), 600),
        (2022, date(2023, 7, 1), 600),
        (2024, date(2024, 1, 1), 600),
    ]
    actual = evaluate_expr(
        spark,
        "model_year INT, first_registered DATE, distance_10km DOUBLE",
        rows,
        formulas.annual_distance_km(DEFAULT),
    )
    assert actual == [approx(11902.173913), 6000, None]


def test_consumption_range_and_session_sizes_by_model_year(spark):
    model_years_df = add_columns(
        create_df(spark, "m INT", zip([2007, 2023, 2050])),
        e=f"0.1757 * {formulas.efficiency_trend('m', DEFAULT)}",
        r=formulas.range_km("m", DEFAULT.charging),
        bev=f"e * {formulas.bev_session_km('r', DEFAULT.charging)}",
        phev=f"e * {formulas.phev_session_km('r', DEFAULT.charging)}",
    )
    assert collect_sorted(model_years_df) == [
        approx((2007, 0.1904, 100, 4.7593, 1.5230), abs=1e-4),
        approx((2023, 0.1757, 470, 53.1492, 13.1072), abs=1e-4),
        approx((2050, 0.1535, 1100, 118.9314, 28.8505), abs=1e-4),
    ]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [2.5, -2.5, 2.4999999999, 2.499, -0.3, None]
    assert evaluate_expr(spark, "x DOUBLE", zip(values), round_to_bigint("x")) == [
        3,
        -3,
        3,
        2,
        0,
        None,
    ]


def test_house_with_null_dwelling_type_is_classified_as_other(spark):
    rows = [(1, 7, None, "Smahus", 1980, "A"), (2, 7, None, None, 1970, "A")]
    residents_df = people.describe_dwellings(
        create_df(spark, f"{schemas.HOUSING.ddl}, area_id STRING", rows)
    )
    profile_df = parking.property_profile(
        residents_df, create_df(spark, schemas.AREAS.ddl, [])
    )
    assert collect_sorted(profile_df) == [("A", 7, 1, 1970, "other", None)]


def test_cars_exceeding_private_supply_use_public_parking(spark):
    properties_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [("A", property_id, 10, 1970, "multi_unit", 3000) for property_id in (1, 2)],
    )
    cars = (
        [(n, "A", 1) for n in range(8)]
        + [(n, "A", 2) for n in range(8, 13)]
        + [(13, "A", None)]
    )
    fleet_df = create_df(
        spark, "vehicle_id BIGINT, area_id STRING, property_id BIGINT", cars
    )
    overflow_df = parking.parking_overflow(
        fleet_df, parking.private_parking_supply(properties_df)
    )
    assert collect_sorted(overflow_df, "spaces", "public_cars") == [
        (5.7375, 0),
        approx((5.7375, 2.2625)),
    ]
    probabilities = dict(
        collect_sorted(
            parking.with_public_parking(fleet_df, overflow_df),
            "property_id",
            "p_public",
        )
    )
    assert probabilities == {None: None, 1: approx(0.2828125), 2: 0}


def test_parking_rates_match_published_table(spark):
    # Spaces per 100 flats, keyed by the last year of each construction period, with one value per density below.
    expected_rates = {
        1945: (30, 25, 20, 10, 10),
        1960: (45, 40, 35, 25, 15),
        1975: (95, 90, 85, 75, 65),
        1990: (85, 80, 75, 65, 55),
        2005: (75, 70, 65, 55, 45),
        2020: (60, 55, 50, 40, 30),
    }
    cases = [
        (year, density)
        for year in expected_rates
        for density in (999, 1000, 2000, 5000, 10000)
    ]
    properties = [
        ("A", n, 1, year, "multi_unit", density)
        for n, (year, density) in enumerate(cases)
    ]
    rates = collect_sorted(
        parking.published_parking_rate(create_df(spark, PROFILE_SCHEMA, properties)),
        "property_id",
        "100 * rate",
    )
    assert [rate for _, rate in rates] == approx(
        [rate for row in expected_rates.values() for rate in row]
    )


def test_demand_forecast_row_matches_expected_values(spark):
    fleet_df = create_df(
        spark,
        "km DOUBLE, is_mud INT, p_public DOUBLE, electric_share DOUBLE",
        [(12000, 1, 0.5, 0.5)] * 60 + [(20000, 0, 0.25, 0.15)] * 40,
    )
    cohort_columns = {
        "area_id": "'A'",
        "vehicle_class": "'PB'",
        "model_year": "2020",
        "powertrain": "'ICEV'",
    }
    forecast_df = add_columns(
        demand.sum_cohorts(
            add_columns(fleet_df, **cohort_columns, wh_per_km="double(NULL)")
        ),
        calendar_year="2030",
        pop_index="1.1D",
        bev_share="0.62D",
        phev_share="0.21D",
        kwh_per_km="0.18D",
        climate="1.2D",
        bev_session_kwh="(0.75 * 470 - 50) * kwh_per_km",
        phev_session_kwh="(0.18 * 470 - 10) * kwh_per_km",
    )
    row = demand.round_demand(demand.aggregate_demand(forecast_df)).first()
    assert row[2:5] == (110, 66, 44)
    assert row[5:13] == (68, 41, 27, 223914, 106065, 82495, 54, 1377)
    assert row[13:21] == (23, 14, 9, 23950, 17963, 10478, 13, 709)
    assert (row.ev_kwh_per_session, row.ev_sessions) == (40, 2086)


def test_power_band_and_snapshot_date_boundaries(spark):
    end_of_day = datetime(2021, 3, 1, 23, 59, 59, 999999, tzinfo=UTC)
    states = [(kw, end_of_day) for kw in (21.9, 22, 100, 100.1, None)] + [
        (50, datetime(2021, 3, 2, tzinfo=UTC))
    ]
    records = [
        {
            "record_id": n,
            "outlet_id": n,
            "station_id": n,
            "power_kw": kw,
            "in_service": 1,
            "updated_at": updated_at,
        }
        for n, (kw, updated_at) in enumerate(states)
    ]
    stations_df = outlets.station_summary(
        create_df(spark, schemas.OUTLET_RECORDS.ddl, records), date(2021, 3, 1)
    )
    assert [
        band for _, band in collect_sorted(stations_df, "station_id", "power_band")
    ] == [
        "low",
        "middle",
        "middle",
        "high",
        None,
    ]


def test_electric_road_supplies_energy_for_twice_the_distance_driven_on_it(spark):
    links_df = create_df(
        spark,
        "link_id BIGINT, length_m DOUBLE, capacity INT",
        [(1, 30000, 2001), (2, 70000, 2000)],
    )
    traversals_df = create_df(
        spark,
        schemas.TRAVERSALS.ddl,
        [(1, link_id, link_id, None, -1, 1000, 1) for link_id in (1, 2, 2)],
    )
    coverage_df = roads.electric_road_coverage(
        roads.grid_traffic(traversals_df, roads.build_road_network(links_df))
    )
    assert collect_sorted(coverage_df) == [(-1, 1, 1, 100, 30, 0.3, 0.6, "yellow")]
