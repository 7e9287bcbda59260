"""Test the ownership panel for people who live in the same home across multiple years."""

from kerbwatt.operators import history
from tests.support import arrow, assert_same_rows, create_df

HOMES_SCHEMA = "person_id BIGINT, register_year INT, area_id STRING, property_id BIGINT, x_m DOUBLE, y_m DOUBLE"


def test_ownership_panel_deduplicates_home_lookups_and_keeps_per_year_results(
    spark, monkeypatch
):
    lookup_row_counts = []

    def record_row_count(func):
        def wrapper(df, *args, **kwargs):
            lookup_row_counts.append(df.count())
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(history, "within_reach", record_row_count(history.within_reach))
    monkeypatch.setattr(history, "lookup", record_row_count(history.lookup))
    apartment = ("A", 1, 0, 0)
    house = ("A", 2, 5000, 0)
    unknown_home = (None,) * 4
    expected = [
        (1, 1954, *apartment, 0, 0, 0, 1),
        (1, 2017, *apartment, 0, 0, 0, 1),
        (1, 2018, *apartment, 2, 1, 1, 1),
        (1, 2019, *house, 1, 0, 0, 0),
        (1, 2020, *apartment, 0, 0, 0, 1),
        (1, 2047, *apartment, 0, 0, 1, 1),
        (2, 2018, *unknown_home, 0, 0, None, 0),
        *[(2, 2019, *unknown_home, 1, 1, None, 0)] * 2,
    ]
    cars = [
        (1, 2018, "BEV"),
        (1, 2018, "ICEV"),
        (1, 2019, "ICEV"),
        (1, None, "BEV"),
        (2, 2019, "PHEV"),
    ]
    stations = [(2018, 400, 0), (2019, 400, 0), (2020, 401, 0), (2047, 0, -1)]
    panel_df = history.ownership_panel(
        create_df(spark, HOMES_SCHEMA, [row[:6] for row in expected]),
        create_df(
            spark, "person_id BIGINT, register_year INT, powertrain STRING", cars
        ),
        create_df(spark, "calendar_year INT, x_m DOUBLE, y_m DOUBLE", stations),
        create_df(
            spark,
            "area_id STRING, property_id BIGINT, public_cars DOUBLE",
            [("A", 1, 0.5), ("A", 2, 0)],
        ),
        400,
    )
    assert_same_rows(
        panel_df,
        arrow(
            f"{HOMES_SCHEMA}, cars BIGINT, plugins BIGINT, covered INT, public_parking INT",
            expected,
        ),
    )
    assert lookup_row_counts == [4, 4]
