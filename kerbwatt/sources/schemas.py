"""Schemas and primary keys of the input tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """An input table definition. Keys must be non-null, and rows that share a key must be exact duplicates."""

    name: str
    key: tuple[str, ...]
    ddl: str
    # String columns where case and leading or trailing spaces are insignificant.
    labels: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)


VEHICLES = Table(
    "vehicles",
    ("vehicle_id",),
    "vehicle_id BIGINT, owner_id BIGINT, owner_org_id BIGINT, status INT, vehicle_class STRING, "
    "model_year INT, ev_label STRING, fuel1 INT, fuel2 INT, leased INT, first_registered DATE, "
    "distance_10km DOUBLE, wh_per_km DOUBLE, wh_per_km_wltp STRING, range_km_wltp DOUBLE, "
    "kerb_weight_kg INT, municipality_id STRING",
    labels=("vehicle_class", "ev_label"),
)
PERSONS = Table(
    "persons",
    ("person_id", "register_year"),
    "person_id BIGINT, register_year INT, municipality_id STRING",
)
RESIDENCE = Table(
    "residence",
    ("person_id",),
    "person_id BIGINT, area_id STRING, x_m DOUBLE, y_m DOUBLE",
)
INCOME = Table(
    "income",
    ("person_id",),
    "person_id BIGINT, car_benefit BIGINT, earned_income BIGINT",
)
HOUSING = Table(
    "housing",
    ("person_id",),
    "person_id BIGINT, property_id BIGINT, dwelling_id BIGINT, dwelling_type STRING, build_year INT",
    labels=("dwelling_type",),
)

AREAS = Table(
    "areas", ("area_id",), "area_id STRING, pop_density DOUBLE, x_m DOUBLE, y_m DOUBLE"
)
POPULATION = Table(
    "population",
    ("municipality_id", "calendar_year"),
    "municipality_id STRING, calendar_year INT, population BIGINT",
)
MUNICIPALITIES = Table(
    "municipalities",
    ("municipality_id",),
    "municipality_id STRING, municipality_name STRING, county STRING",
)
COUNTY_TEMPERATURES = Table(
    "county_temperatures",
    ("county",),
    "county STRING, annual_text STRING, january_text STRING, july_text STRING",
)

OUTLET_RECORDS = Table(
    "outlet_records",
    ("record_id",),
    "record_id BIGINT, outlet_id BIGINT, station_id BIGINT, area_id STRING, x_m DOUBLE, y_m DOUBLE, "
    "power_kw DOUBLE, in_service INT, updated_at TIMESTAMP_LTZ, received_at TIMESTAMP_LTZ, remarks STRING",
)
ROAD_LINKS = Table(
    "road_links",
    ("link_id",),
    "link_id BIGINT, from_node BIGINT, to_node BIGINT, length_m DOUBLE, capacity INT, "
    "from_x_m DOUBLE, from_y_m DOUBLE, to_x_m DOUBLE, to_y_m DOUBLE",
)
TRAVERSALS = Table(
    "traversals",
    ("agent_id", "step_no"),
    "agent_id BIGINT, step_no INT, link_id BIGINT, entered_at TIMESTAMP_LTZ, "
    "home_x_m DOUBLE, home_y_m DOUBLE, is_mud INT",
)

RESIDENCE_HISTORY = Table(
    "residence_history",
    ("person_id", "register_year"),
    "person_id BIGINT, register_year INT, area_id STRING, x_m DOUBLE, y_m DOUBLE, property_id BIGINT",
)
VEHICLE_HISTORY = Table(
    "vehicle_history",
    ("vehicle_id", "register_year"),
    "vehicle_id BIGINT, register_year INT, owner_id BIGINT, status INT, vehicle_class STRING, model_year INT, "
    "ev_label STRING, fuel1 INT, fuel2 INT",
)

REGISTER_TABLES = (VEHICLES, PERSONS, RESIDENCE, INCOME, HOUSING)
LOOKUP_TABLES = (AREAS, POPULATION, MUNICIPALITIES, COUNTY_TEMPERATURES)
HISTORY_TABLES = (RESIDENCE_HISTORY, VEHICLE_HISTORY)
TABLES = {
    table.name: table
    for table in (
        *REGISTER_TABLES,
        *LOOKUP_TABLES,
        *HISTORY_TABLES,
        OUTLET_RECORDS,
        ROAD_LINKS,
        TRAVERSALS,
    )
}
