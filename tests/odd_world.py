"""Generate a small synthetic dataset that covers edge cases in the input tables.

Non-key columns can be null, foreign keys can be unmatched, rows are duplicated, and values fall on bucket
boundaries. Keys are skewed: one owner, area, property, outlet, link and agent each account for about a third
of their table. Homes and stations lie on a coarse grid, so distances tie and fall exactly on the walking limit.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

# 0300 has no base population, 0400 has an unknown county and a forecast that ends early, 0500 has an unparseable
# temperature and null populations in some years, 0600 has a base population of zero, and 0700 is in no lookup.
MUNICIPALITIES = ("0100", "0200", "0300", "0400", "0500", "0600", "0700")
AREAS = (
    *(f"0100A{n}" for n in range(8)),
    *(f"{code}B1" for code in MUNICIPALITIES[1:]),
    "0200Å2",
    "02",
)
DWELLING_TYPES = (
    " flerbostadshus",
    "Flerbostadshus, andel",
    "FLER",
    "Specialbostad ",
    "Smahus",
    "Småhus",
    "",
)
NUM_PEOPLE = 700


class RandomDataGenerator(random.Random):
    def pick(self, *values, null=0.05):
        return None if self.random() < null else self.choice(values)

    def hot(self, values):
        """Simulate a hot key: return the first value a third of the time, otherwise a random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def place(self):
        return self.pick(*range(-2400, 2401, 80), null=0.02), self.pick(
            *range(-1600, 1601, 80), null=0.02
        )

    def repeat(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 40
        self.shuffle(rows)
        return rows


def write(folder: Path, seed: int = 1) -> str:
    rng = RandomDataGenerator(seed)
    tables = {
        **generate_lookup_tables(rng),
        **generate_register_tables(rng),
        **vehicles(rng),
        **chargers(rng),
        **generate_travel_tables(rng),
    }
    return write_tables(
        folder, **tables, **generate_history_tables(rng, tables["vehicles"])
    )


def generate_lookup_tables(rng: RandomDataGenerator) -> dict:
    population = [
        (
            code,
            year,
            (
                0
                if code == "0600" and year == 2022
                else 1009 + int(code) * (year - 2022) // 37
            ),
        )
        for code in MUNICIPALITIES[:-1]
        for year in range(2020, 2041 if code == "0400" else 2071)
        if (code, year) != ("0300", 2022)
    ]
    densities = (199, 200, 1000, 2000, 4999, 5000, 10000, None)
    return {
        "areas": [
            (area, densities[n % 8], *rng.place())
            for n, area in enumerate(AREAS)
            if n != 3
        ],
        "population": [
            (code, year, None if code == "0500" and year % 5 == 0 else n)
            for code, year, n in population
        ],
        "municipalities": [
            ("0100", ' Övre "Ån", väst ', "Norr"),
            ("0200", "", "Söder"),
            ("0300", None, "Norr"),
            ("0400", "Two\nlines", "norr"),
            ("0500", "Fem", "Öst"),
            ("0600", "Sex", "Söder"),
            ("0800", "Åtta", None),
        ],
        "county_temperatures": [
            ("Norr", " 1.5 ", "-12.0", "+14"),
            ("Söder", "8", "..", None),
            ("Öst", "6,5", "1e1", "17.\n"),
        ],
    }


def generate_register_tables(rng: RandomDataGenerator) -> dict:
    properties = [
        (n, rng.hot(AREAS), rng.choice(DWELLING_TYPES), rng.place()) for n in range(160)
    ]
    properties[0] = (0, AREAS[0], DWELLING_TYPES[0], (0, 0))
    tables = {"persons": [], "residence": [], "income": [], "housing": []}
    for person_id in range(-20, NUM_PEOPLE):
        property_id, area, dwelling_type, coordinates = rng.hot(properties)
        rows_by_table = {
            "persons": [
                (person_id, year, rng.pick(*MUNICIPALITIES))
                for year in (2021, 2022, 2023)
            ],
            "residence": [
                (person_id, rng.pick(*[area] * 20, rng.choice(AREAS)), *coordinates)
            ],
            "income": [
                (
                    person_id,
                    rng.pick(0, 0, 0, -5, 100, 100, 900),
                    rng.pick(0, 250_000, 600_000),
                )
            ],
            "housing": [
                (
                    person_id,
                    rng.pick(property_id),
                    rng.pick(*range(property_id, property_id + 3), null=0.3),
                    rng.pick(*[dwelling_type] * 20, *DWELLING_TYPES),
                    rng.pick(
                        1945, 1946, 1960, 1975, 1976, 1990, 2005, 2020, 2021, null=0.4
                    ),
                )
            ],
        }
        for name, rows in rows_by_table.items():
            tables[name] += [row for row in rows if rng.random() < 0.93]
    return {**tables, "housing": rng.repeat(tables["housing"])}


def vehicles(rng: RandomDataGenerator) -> dict:
    def generate_vehicle(vehicle_id: int) -> dict:
        owner_id = None if rng.random() < 0.2 else rng.hot(range(NUM_PEOPLE + 10))
        year = rng.pick(
            1950,
            2005,
            2010,
            2014,
            2018,
            2019,
            2020,
            2021,
            2022,
            2023,
            2023,
            2024,
            2025,
            2090,
        )
        registered_on = date(min(year or 2015, 2023), rng.randint(1, 12), 15)
        return {
            "vehicle_id": vehicle_id,
            "owner_id": owner_id,
            "owner_org_id": rng.pick(1, 2, 3, null=0.1 if owner_id is None else 0.9),
            "status": rng.pick(*[2] * 8, 1),
            "vehicle_class": rng.pick(*["PB"] * 6, " pb ", "LB", "släp", "\tPB"),
            "model_year": year,
            "ev_label": rng.pick(
                "EL", " el", "LADDHYBRID", "laddhybrid ", "ELHYBRID", "", null=0.5
            ),
            "fuel1": rng.pick(1, 2, 3, 3),
            "fuel2": rng.pick(0, 0, 0, 1, 3),
            "leased": rng.pick(0, 1),
            "first_registered": rng.pick(
                *[registered_on] * 20,
                date(2024, 1, 1),
                date(2024, 2, 1),
                date(1930, 1, 1),
            ),
            "distance_10km": rng.pick(*[round(rng.uniform(100, 3000), 1)] * 20, 0, -40),
            "wh_per_km": rng.pick(17, 150, 183.5, 220, null=0.2),
            "wh_per_km_wltp": rng.pick(
                "160", " 171.5 ", "+1", "17,5", "", "okänd", "1.", "5\n", null=0.7
            ),
            "range_km_wltp": rng.pick(90, 310, 455.5, 600, null=0.2),
            "kerb_weight_kg": rng.pick(1200, 1900),
            "municipality_id": rng.pick(*MUNICIPALITIES, "100"),
        }

    return {
        "vehicles": rng.repeat(
            [generate_vehicle(vehicle_id) for vehicle_id in range(-50, 1300)]
        )
    }


def chargers(rng: RandomDataGenerator) -> dict:
    sites = [(rng.pick(*AREAS, "9999Z9"), *rng.place()) for _ in range(28)]
    sites += [sites[1], (AREAS[1], 90_000, -70_000)]
    cutoff = datetime(2025, 8, 20, tzinfo=UTC)
    timestamps = [
        datetime(year, 12, 31, 23, 30, tzinfo=UTC) for year in range(2015, 2025)
    ] + [cutoff]
    records = []
    for record_id in range(330):
        outlet_id = rng.hot(range(70))
        updated_at = rng.choice(timestamps) + timedelta(
            minutes=rng.choice([-20, -1, 0, 0, 5, 10, 45])
        )
        station_id = rng.choice([outlet_id % len(sites)] * 9 + [0])
        records.append(
            (
                record_id,
                outlet_id,
                station_id,
                *sites[station_id],
                rng.pick(*[(0, 11, 22, 100, 150)[outlet_id % 5]] * 5, 50),
                rng.pick(1, 1, 1, 1, 0),
                updated_at,
                updated_at + timedelta(days=rng.choice([0, 0, 0, 900])),
                rng.pick('line one\n"two" ⚡', "", null=0.5),
            )
        )
    return {"outlet_records": rng.repeat(records)}


def generate_travel_tables(rng: RandomDataGenerator) -> dict:
    links = [(0, None, None, 500, 300, None, None, None, None)]
    for link_id in range(1, 170):
        start_node = rng.randrange(70)
        endpoints = rng.pick(start_node), rng.pick(
            *range(start_node - 2, start_node + 3)
        )
        length = rng.pick(*[round(rng.uniform(50, 3000), 1)] * 15, 0, -5)
        capacity = rng.pick(600, 1200, 2000, 2000, 2000, 2001, 4000)
        links.append(
            (link_id, *endpoints, length, capacity, *rng.place(), *rng.place())
        )
    agents = [
        (agent_id, *rng.place(), rng.pick(0, 1, 1, null=0.1)) for agent_id in range(120)
    ]
    steps = rng.sample(range(-100_000, 300_000), 1500)
    midnight = datetime(2023, 10, 11, tzinfo=UTC)
    traversals = []
    for step in steps:
        agent_id, *home = rng.hot(agents)
        entered_at = midnight + timedelta(minutes=15 * rng.randrange(110))
        traversals.append((agent_id, step, rng.hot(range(175)), entered_at, *home))
    return {"road_links": links, "traversals": rng.repeat(traversals)}


def generate_history_tables(rng: RandomDataGenerator, vehicle_rows: list[dict]) -> dict:
    """Generate the register history tables, with a missing 2020 snapshot and a spurious 2023 snapshot."""
    years = (2018, 2019, 2021, 2022, 2023)
    residence_history = [
        (
            person_id,
            year,
            rng.pick(rng.hot(AREAS)),
            *rng.place(),
            rng.pick(rng.hot(range(160))),
        )
        for person_id in range(-30, NUM_PEOPLE)
        for year in years
        if rng.random() < 0.9
    ]
    vehicles_by_id = {row["vehicle_id"] + 40: row for row in vehicle_rows}
    vehicle_history = [
        row
        | {
            "vehicle_id": vehicle_id,
            "register_year": year,
            "status": rng.pick(*[2] * 8, 1),
        }
        for vehicle_id, row in vehicles_by_id.items()
        for year in years
        if rng.random() < 0.9
    ]
    return {
        "residence_history": residence_history,
        "vehicle_history": rng.repeat(vehicle_history),
    }
