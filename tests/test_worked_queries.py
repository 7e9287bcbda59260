"""End-to-end query tests on small synthetic datasets, with expected values calculated by hand."""

from datetime import UTC, date, datetime

from pytest import approx

from kerbwatt.operators import alternatives, evidence, history, reports
from kerbwatt.operators.roads import build_road_network
from kerbwatt.queries import adoption, chargers, learning, roads
from kerbwatt.sources.schemas import ROAD_LINKS, TABLES, TRAVERSALS, VEHICLE_HISTORY
from tests.support import create_df, collect_sorted, write_tables

BEV = {"fuel1": 3, "fuel2": 0}
PHEV = {"ev_label": "LADDHYBRID"}
PETROL = {"fuel1": 1}


def write_input_tables(input_dir, **tables):
    return write_tables(input_dir, **dict.fromkeys(TABLES, []) | tables)


def close(rows):
    return [approx(row, abs=1e-3) for row in rows]


def at(*datetime_parts):
    return datetime(*datetime_parts, tzinfo=UTC)


def record(
    record_id,
    outlet_id,
    updated_at,
    station=1,
    area="0100A1",
    x=0,
    kw=22,
    in_service=1,
    remarks=None,
):
    return (
        record_id,
        outlet_id,
        station,
        area,
        x,
        0,
        kw,
        in_service,
        updated_at,
        updated_at,
        remarks,
    )


def cars(*specs):
    """Build rows for active private cars from (owner ID, model year, extra columns) tuples."""
    return [
        {
            "vehicle_id": n,
            "status": 2,
            "vehicle_class": "PB",
            "owner_id": owner_id,
            "model_year": year,
        }
        | extra_columns
        for n, (owner_id, year, extra_columns) in enumerate(specs)
    ]


def make_road_link(link_id, length_m, capacity):
    return {"link_id": link_id, "length_m": length_m, "capacity": capacity}


def day(agent_id, link_ids, is_mud=1, every=1):
    return [
        (agent_id, every * step, link_id, at(2023, 5, 1), 0, 0, is_mud)
        for step, link_id in enumerate(link_ids)
    ]


def test_outlet_history_has_one_period_per_state_change(spark, tmp_path):
    records = [
        record(1, 1, at(2020, 1, 1)),
        record(2, 1, at(2020, 1, 1, 0, 5), remarks="only a remark"),
        record(3, 1, at(2020, 2, 1), kw=11),
        record(4, 1, at(2020, 2, 1)),
        record(5, 1, at(2020, 3, 1), kw=None),
        record(6, 1, at(2020, 4, 1), kw=None),
        record(7, 1, at(2020, 4, 1, 0, 1)),
        record(8, 2, at(2021, 1, 1), in_service=0),
    ]
    result_df = chargers.outlet_history(
        spark, write_input_tables(tmp_path, outlet_records=records[::-1] + records[:2])
    )
    columns = (
        "outlet_id",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
        "power_kw",
        "in_service",
    )
    assert collect_sorted(result_df, *columns) == [
        (1, at(2020, 1, 1).timestamp(), at(2020, 3, 1).timestamp(), 22, 1),
        (1, at(2020, 3, 1).timestamp(), at(2020, 4, 1, 0, 1).timestamp(), None, 1),
        (1, at(2020, 4, 1, 0, 1).timestamp(), None, 22, 1),
        (2, at(2021, 1, 1).timestamp(), None, 22, 0),
    ]


def test_station_spanning_two_areas_is_counted_once_from_first_record_year(
    spark, tmp_path
):
    records = [
        record(1, 2, at(2009, 6, 1), area="B", kw=50),
        record(2, 1, at(2010, 12, 31, 23, 59), area="A"),
        record(3, 1, at(2011, 1, 1), area="A", in_service=0),
        record(4, 2, at(2012, 3, 1), area="B", in_service=0),
    ]
    input_dir = write_input_tables(tmp_path, outlet_records=records)
    supply = collect_sorted(chargers.supply_by_year(spark, input_dir))
    assert supply == [
        ("A", 2010, 1, 2, 72),
        ("B", 2009, 1, 1, 50),
        ("B", 2011, 1, 1, 50),
    ]
    stations_df = chargers.station_summary(
        spark, input_dir, snapshot_date=date(2010, 12, 31)
    )
    assert collect_sorted(stations_df, "area_id", "outlets", "total_kw") == [
        ("A", 2, 72)
    ]


def test_electric_road_gaps_ignore_zero_length_and_unknown_links(spark, tmp_path):
    links = [
        make_road_link(1, 1000, 2001),
        make_road_link(2, 2000, 2000),
        make_road_link(3, 500, None),
        make_road_link(4, 0, 4000),
    ]
    traversals = (
        day(1, [2, 1, 3, 4, 99, 2, 1, 3], every=3000)
        + day(2, [1, 1], is_mud=None)
        + day(3, [4, 99])
    )
    result_df = roads.agent_electric_road_gaps(
        spark,
        write_input_tables(
            tmp_path, road_links=links, traversals=traversals + traversals[:3]
        ),
    )
    assert collect_sorted(result_df) == close(
        [(1, 7, 2, 4 / 7, 3, 2.5), (2, 2, 2, 1, 0, 0)]
    )


def test_lowering_capacity_threshold_adds_links_and_traffic(spark, tmp_path):
    links = [
        make_road_link(1, 1000, 70_000),
        make_road_link(2, 2000, 2000),
        make_road_link(3, -1, 2000),
        make_road_link(4, 500, 600),
        make_road_link(5, 3000, None),
    ]
    traversals = day(1, [1, 2, 2, 3, 5]) + day(2, [1, 4], is_mud=0)
    result_df = roads.electric_road_threshold_sweep(
        spark, write_input_tables(tmp_path, road_links=links, traversals=traversals * 2)
    )
    assert collect_sorted(result_df) == [
        (600, 4, 3.5, 6.5, 5, 0.625),
        (2000, 3, 3, 6, 5, 0.625),
        (70_000, 1, 1, 2, 1, 0.125),
    ]


def test_charger_siting_greedily_covers_most_unserved_residents(spark, tmp_path):
    x_coords = [0, 400, 800, 1200, 1200, 3000, 9000]
    residences = [(n, "0100A1", x, 0) for n, x in enumerate(x_coords)] + [
        (7, "0100A1", 3000, 0),
        (8, "0200A1", 800, 0),
    ]
    housing = [
        (n, n, None, "Smahus" if n == 7 else " flerbostadshus", 1970) for n in range(9)
    ]
    records = [record(1, 1, at(2020, 1, 1), x=9400)]
    input_dir = write_input_tables(
        tmp_path, residence=residences, housing=housing * 2, outlet_records=records
    )
    assert collect_sorted(chargers.charger_siting(spark, input_dir)) == [
        ("0100", 1, 800, 0, 4),
        ("0100", 2, 0, 0, 1),
        ("0100", 3, 3000, 0, 1),
        ("0200", 1, 800, 0, 1),
    ]


def test_supply_lagging_adoption_by_one_year_correlates_perfectly_at_lag_one(spark):
    fleet_df = create_df(
        spark,
        "area_id STRING, powertrain STRING, first_registered DATE",
        [("A", "BEV", date(2019, 5, 1))],
    )
    records = [
        record(1, 1, at(2020, 12, 31, 23), area="A", in_service=0),
        record(2, 1, at(2022, 1, 1), area="A"),
    ]
    records_df = create_df(spark, TABLES["outlet_records"].ddl, records)
    result_df = evidence.supply_adoption_lead_lag(
        fleet_df, records_df, range(2016, 2024), range(-2, 3)
    )
    # Two series of length n, each with a single peak at a different position, have correlation -1 / (n - 1).
    assert collect_sorted(result_df) == close(
        [(-2, 6, -1 / 5), (-1, 7, -1 / 6), (0, 8, -1 / 7), (1, 7, 1), (2, 6, -1 / 5)]
    )


def test_fitted_sales_curve_matches_observed_share(spark, tmp_path):
    other_municipality_specs = (2, 2010, PHEV), (2, 2022, BEV)
    fleet = cars(
        *((1, 2020, powertrain) for powertrain in (BEV, PHEV, PETROL, PETROL)),
        (1, 2009, BEV),
        *other_municipality_specs,
    )
    input_dir = write_input_tables(
        tmp_path, vehicles=fleet, residence=[(1, "0100A1", 0, 0), (2, "0200A1", 0, 0)]
    )
    # The curve reaches a 25% share 2.5 * ln(3) years before its midpoint.
    assert collect_sorted(learning.fit_sales_curve(spark, input_dir)) == close(
        [
            ("0100", "BEV", 4, 1, 2022.7465),
            ("0100", "PLUGIN", 4, 2, 2020),
            ("0200", "BEV", 2, 1, 2016),
            ("0200", "PLUGIN", 2, 2, None),
        ]
    )


def test_vehicle_demand_is_assigned_only_to_nearest_station_within_walking_distance(
    spark, tmp_path
):
    car_columns = PETROL | {"distance_10km": 1000}
    stations = [(1, 0, 10), (2, 800, 10), (3, None, 0)]
    input_dir = write_input_tables(
        tmp_path,
        vehicles=cars((1, 2015, car_columns), (2, 2015, car_columns)),
        residence=[(1, "0100A1", 400, 0), (2, "0100A1", 1201, 0)],
        housing=[(1, 1, 1, "Fler", 1940), (2, 2, 2, "Fler", 1940)],
        areas=[("0100A1", 500, 0, 0)],
        population=[("0100", 2022, 100), ("0100", 2025, 100), ("0100", 2035, 200)],
        municipalities=[("0100", "Town", "County")],
        county_temperatures=[("County", "21", "21", "21")],
        outlet_records=[
            record(n, n, at(2020, 1, 1), station=n, x=x, kw=kw) for n, x, kw in stations
        ],
    )
    # The first car is equidistant from two stations and parks in public with probability 1 - 0.2 * 0.9 * 0.85 = 0.847.
    # In 2035 its projected model year is 2026, with a BEV share of 0.5 and a PHEV share of 0.18997 (weighted by 0.5).
    # It uses 10,000 * 0.1757 * 0.995**3 / 1.15 = 1505.02 kWh, and the population has doubled.
    # In 2025 its plug-in share is zero.
    assert collect_sorted(chargers.station_catchment_demand(spark, input_dir)) == close(
        [
            (1, 2025, 1, 0, 0),
            (1, 2035, 1, 4.1560, 0.01732),
            (2, 2025, 0, 0, 0),
            (2, 2035, 0, 0, 0),
            (3, 2025, 0, 0, None),
            (3, 2035, 0, 0, None),
        ]
    )


def test_backtest_does_not_leak_holdout_years(spark, tmp_path):
    def run_backtest(name, bev_owner_id):
        base_specs = [
            (1, 2021, BEV),
            (2, 2021, PETROL),
            (1, 2024, BEV),
            (None, 2022, BEV),
        ]
        holdout_specs = [
            (owner_id, year, BEV if owner_id == bev_owner_id else PETROL)
            for owner_id in (1, 2)
            for year in (2022, 2023)
        ]
        residences = [(1, "0100A1", 0, 0), (2, "0100A2", 0, 0)]
        input_dir = write_input_tables(
            tmp_path / name,
            vehicles=cars(*base_specs, *holdout_specs),
            residence=residences,
            income=[(1, 100, 0)],
        )
        result_df = adoption.adoption_backtest(spark, input_dir).filter(
            "powertrain = 'BEV'"
        )
        return collect_sorted(
            result_df, "model_year", "cars", "national_error", "local_error"
        )

    # The fitted ratios are 2 and 0 regardless of who owns the holdout BEVs, so predictions are either exact or reversed.
    assert run_backtest("same", bev_owner_id=1) == [(2022, 2, 1, 0), (2023, 2, 1, 0)]
    assert run_backtest("other", bev_owner_id=2) == [(2022, 2, 1, 2), (2023, 2, 1, 2)]


def test_added_outlets_carry_over_to_later_years(spark):
    demand = [
        ("A", 2030 + n, kwh, 1, 22) for n, kwh in enumerate([-5, 200, None, 198, 330])
    ]
    gap_df = create_df(
        spark,
        "area_id STRING, calendar_year INT, kwh_per_day DOUBLE, outlets BIGINT, total_kw DOUBLE",
        demand,
    )
    result_df = reports.outlets_needed(gap_df, 0.25, 11)
    assert collect_sorted(
        result_df, "calendar_year", "kw_needed", "more_outlets", "outlets_to_add"
    ) == close(
        [
            (2030, 0, 0, 0),
            (2031, 33.333, 2, 2),
            (2032, None, None, None),
            (2033, 33, 1, 0),
            (2034, 55, 3, 1),
        ]
    )


def test_nearest_fast_station_minimizes_total_route_distance(spark):
    links = [
        (1, 1, 2, 1000, 0, 0, 0, 1000, 0),
        (2, 2, 3, 1000, 0, 1000, 0, 2000, 0),
        (3, 3, 4, 9, 0, 2000, 0, 9000, 0),
    ]
    stations = [(1, 1000, 5000, "high"), (2, 2000, 30, "high"), (3, 0, 0, "middle")]
    routes_df = alternatives.with_fast_routes(
        create_df(
            spark,
            "vehicle_id BIGINT, x_m DOUBLE, y_m DOUBLE",
            [(1, 500, 0), (2, 9000, 0), (3, None, 0)],
        ),
        create_df(
            spark,
            "station_id BIGINT, x_m DOUBLE, y_m DOUBLE, power_band STRING",
            stations,
        ),
        create_df(spark, ROAD_LINKS.ddl, links),
    )
    assert collect_sorted(routes_df, "vehicle_id", "route_m") == [
        (1, 2530),
        (2, None),
        (3, None),
    ]


def test_destination_is_longest_stop_away_from_home_with_earliest_as_tiebreaker(spark):
    links = [
        {"link_id": n, "length_m": 1000, "to_x_m": x, "to_y_m": 0}
        for n, x in enumerate([None, 5000, 7000, 1000])
    ]
    itinerary = [(1, 0), (0, 1), (2, 6), (3, 11), (1, 23)]
    traversals = [
        (1, 5000 * step, link_id, at(2023, 5, 1, hour), 0, 0, 1)
        for step, (link_id, hour) in enumerate(itinerary)
    ]
    network = build_road_network(create_df(spark, ROAD_LINKS.ddl, links))
    result_df = alternatives.destinations(
        create_df(spark, TRAVERSALS.ddl, traversals * 2),
        network,
        min_hours=4,
        away_m=1000,
    )
    assert collect_sorted(result_df) == [(1, 5000, 0, 5, 5)]


def test_vehicle_inactive_for_one_year_counts_as_retired(spark):
    def make_row(vehicle_id, year, model_year, status=2):
        return (vehicle_id, year, 1, status, "PB", model_year, None, 1, 0)

    rows = [
        make_row(1, 2019, 2019),
        make_row(2, 2019, 2019),
        make_row(3, 2019, 2015),
        make_row(4, 2019, None),
    ]
    rows += [
        make_row(1, 2020, 2019),
        make_row(2, 2020, 2019, status=1),
        make_row(4, 2020, None),
    ]
    result_df = history.fleet_turnover(
        create_df(spark, VEHICLE_HISTORY.ddl, rows * 2)
    ).drop("vehicle_class", "powertrain")
    assert collect_sorted(result_df) == close(
        [
            (2019, None, 1, 0.25, 0, 0, None),
            (2019, 1, 2, 0.5, 1, 1, 0.5),
            (2019, 5, 1, 0.25, 1, 1, 0),
        ]
    )
