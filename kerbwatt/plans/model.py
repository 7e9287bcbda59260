"""The pipeline from registers to demand, as model classes that each add stages to their parent.

The person registers are joined to each other once, and to the vehicles once. The required home columns
are denormalized onto each vehicle, so downstream stages never re-read a register.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.functions.geometry import POSITION
from kerbwatt.operators import (
    access,
    adoption,
    benefit,
    demand,
    energy,
    fleet,
    outlets,
    parking,
    people,
    quality,
    roads,
    vehicles,
)
from kerbwatt.operators.proximity import Sites
from kerbwatt.operators.relational import add_columns, quoted
from kerbwatt.plans.stages import Stages, stage
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import VEHICLES
from kerbwatt.sources.store import cluster_by_range

# Vehicle columns required by the benefit car draw and the sales curve.
CORE_COLUMNS = (
    "vehicle_id",
    "owner_id",
    "status",
    "leased",
    "vehicle_class",
    "model_year",
)
# Additional vehicle columns required by the demand stages, followed by those that no stage reads.
USAGE_COLUMNS = ("first_registered", "distance_10km", "wh_per_km")
DESCRIPTIVE_COLUMNS = tuple(
    name for name in VEHICLES.columns if name not in CORE_COLUMNS + USAGE_COLUMNS
)
# Struct column that holds all vehicle register columns outside the schema.
EXTRA_ATTRIBUTES_COLUMN = "further"
# Columns describing the user's home that can be joined onto a vehicle, from the residence and housing registers.
RESIDENCE_COLUMNS = ("area_id", *POSITION, "has_residence")
HOUSING_COLUMNS = ("property_id", "in_flat", "has_housing")

FLEET_ORDER = ("owner_id", "benefit_user_id", "owner_org_id", "vehicle_id")


class RegisterModel(Stages):
    """Joins the registers and derives national and per-area plug-in adoption.

    Column pruning cannot be pushed down through materialized stages, so they include only the columns that
    the model needs, plus the vehicle or home columns named in ``carry``.
    """

    KEEP = frozenset({"register"})
    CARRY = frozenset({*CORE_COLUMNS, "area_id"})
    DWELLING_COLUMNS: tuple[str, ...] = ()

    def __init__(
        self,
        inputs: Inputs,
        assumptions: Assumptions = DEFAULT,
        *,
        carry: Iterable[str] = (),
        keep: Iterable[str] = (),
    ) -> None:
        super().__init__(inputs, assumptions, keep)
        selected_columns = self.CARRY.union(carry)
        self._vehicle_columns = [
            name for name in VEHICLES.columns if name in selected_columns
        ]
        self._home_columns = [
            name
            for name in (*RESIDENCE_COLUMNS, *HOUSING_COLUMNS)
            if name in selected_columns
        ]
        if unknown := selected_columns.difference(
            self._vehicle_columns, self._home_columns, [EXTRA_ATTRIBUTES_COLUMN]
        ):
            raise ValueError(f"cannot carry {', '.join(sorted(unknown))}")
        self._further_columns = (
            inputs.further_columns("vehicles")
            if EXTRA_ATTRIBUTES_COLUMN in selected_columns
            else []
        )
        if self._further_columns:
            self._vehicle_columns.append(EXTRA_ATTRIBUTES_COLUMN)

    @stage()
    def classified(self) -> DataFrame:
        """One row per vehicle, with its powertrain."""
        register = self.inputs["vehicles"]
        if self._further_columns:
            extra_struct = f"struct({', '.join(map(quoted, self._further_columns))}) AS {EXTRA_ATTRIBUTES_COLUMN}"
            register = self.inputs.checked("vehicles").selectExpr(
                *VEHICLES.columns, extra_struct
            )
        return vehicles.deduplicate_vehicles(
            register, [*self._vehicle_columns, "powertrain"]
        )

    @stage()
    def homes(self) -> DataFrame:
        """One row per person with a residence. The housing register is read only if a housing column is selected."""
        needs_housing = set(HOUSING_COLUMNS).intersection(self._home_columns)
        homes = people.homes(
            self.inputs["residence"], self.inputs["housing"] if needs_housing else None
        )
        return homes.selectExpr(
            "person_id", *self._home_columns, *self.DWELLING_COLUMNS
        )

    @stage()
    def residents(self) -> DataFrame:
        """The ``homes`` rows, flagged by whether the person is in the population register."""
        return people.with_registration(
            self.homes, self.inputs["persons"], self.assumptions
        )

    @stage()
    def register(self) -> DataFrame:
        """All classified vehicles, joined to their owners' home columns."""
        classified, residents = self.together("classified", "residents")
        return vehicles.with_owner(classified, residents.drop(*self.DWELLING_COLUMNS))

    @stage()
    def model_year_mix(self) -> DataFrame:
        """National plug-in shares by class and model year."""
        return vehicles.model_year_mix(self.register)

    @stage()
    def adoption_ratios(self) -> DataFrame:
        """Age-standardized plug-in ratios of private cars. Unregistered owners are grouped under a null area."""
        cars = self.register.filter(vehicles.IS_PRIVATE_CAR)
        counts = vehicles.count_powertrains(
            cars, ["if(in_snapshot_year, area_id, NULL) AS area_id", "model_year"]
        )
        return vehicles.standardized_adoption_ratio(counts, self.model_year_mix)

    @stage("draw")
    def benefit_car_mix(self) -> DataFrame:
        """Powertrain shares of each area's benefit cars."""
        leased_mix = vehicles.leased_fleet_mix(self.register)
        return benefit.benefit_car_mix(
            self.adoption_ratios, leased_mix, self.assumptions.draw
        )

    @stage()
    def recipients(self) -> DataFrame:
        """People taxed for a car benefit, joined to their home columns."""
        car_benefits = people.car_benefits(
            self.inputs["income"], self.inputs["persons"], self.assumptions
        )
        homes = self.residents if self.is_kept("residents") else self.homes
        return car_benefits.join(homes, "person_id").selectExpr(
            *car_benefits.columns, *self._home_columns
        )

    @stage("draw")
    def quotas(self) -> DataFrame:
        """Expected benefit cars per area and stratum."""
        mix, recipients = self.together("benefit_car_mix", "recipients")
        return benefit.benefit_quotas(mix, benefit.recipient_counts(recipients))


class FleetModel(RegisterModel):
    """Adds stages that build the household fleet and forecast its powertrain mix."""

    KEEP = RegisterModel.KEEP | {"recipients", "pool", "sales_history"}
    _seeds: Sequence[int] = ()

    @classmethod
    def for_seeds(
        cls, inputs: Inputs, assumptions: Assumptions, seeds: Sequence[int]
    ) -> Self:
        """Create a model with one random draw per seed. Its fleet, parking and demand have a ``seed`` column."""
        model = cls(inputs, assumptions)
        model._seeds = seeds
        return model

    @property
    def _draw_seeds(self) -> Sequence[int]:
        return self._seeds or [self.assumptions.draw.seed]

    @property
    def _by(self) -> Sequence[str]:
        return ["seed"] if self._seeds else []

    @stage("draw")
    def drawn(self) -> DataFrame:
        """Recipients with their home columns and a random rank within their area."""
        recipients = self.recipients.selectExpr(
            "person_id", "car_benefit", *self._home_columns
        )
        return benefit.shuffle_recipients(recipients, self._draw_seeds)

    @stage("draw")
    def assigned(self) -> DataFrame:
        """Recipients with their stratum and national rank."""
        return benefit.assign_powertrain_by_quota(*self.together("drawn", "quotas"))

    @stage("draw")
    def pool(self) -> DataFrame:
        """Company cars with their stratum and national rank."""
        cars = self.register.filter(benefit.is_in_pool(self.assumptions.draw))
        return benefit.shuffle_company_pool(
            cars.selectExpr(*self._vehicle_columns, "powertrain"), self._draw_seeds
        )

    @stage("draw")
    def matches(self) -> DataFrame:
        """Benefit cars matched to their users, with the users' home columns."""
        return benefit.match_benefit_cars(*self.together("assigned", "pool"))

    @stage("draw")
    def fleet(self) -> DataFrame:
        """The vehicles that households use."""
        return fleet.household_fleet(*self.together("register", "matches"), self._seeds)

    @stage("draw")
    def checked_fleet(self) -> DataFrame:
        """The validated fleet. Raises ``DataError`` if it contains duplicate vehicles."""
        quality.require_unique(
            self.fleet, [*self._by, *VEHICLES.key], "the household fleet"
        )
        return self.fleet

    @stage("draw")
    def household_fleet(self) -> DataFrame:
        """The validated fleet, clustered by owner for writing. Requires ``owner_org_id`` in ``carry``.

        Extra attributes are flattened back to their original names, prefixed with ``vehicle_`` on a name collision.
        """
        fleet_columns = self.checked_fleet.drop(EXTRA_ATTRIBUTES_COLUMN).columns
        extra_exprs = (
            f"{EXTRA_ATTRIBUTES_COLUMN}.{quoted(name)} AS {quoted(f'vehicle_{name}' if name.lower() in fleet_columns else name)}"
            for name in self._further_columns
        )
        return cluster_by_range(
            self.checked_fleet.selectExpr(*fleet_columns, *extra_exprs), *FLEET_ORDER
        )

    @stage("draw")
    def area_counts(self) -> DataFrame:
        """Fleet counts by area, class and model year."""
        return fleet.area_fleet_counts(
            vehicles.count_powertrains(self.fleet, fleet.COHORT)
        )

    @stage()
    def sales_history(self) -> DataFrame:
        """Observed national shares per model year."""
        return adoption.historic_sales_shares(self.register, self.assumptions)

    @stage("sales")
    def sales_curve(self) -> DataFrame:
        """Observed and assumed national shares per model year."""
        return adoption.sales_share_curve(self.sales_history, self.assumptions)

    @stage("adoption")
    def population(self) -> DataFrame:
        """Municipal population relative to the base year."""
        return adoption.population_index(self.inputs["population"], self.assumptions)

    @stage("draw", "sales")
    def calibration(self) -> DataFrame:
        """Local plug-in ratios per area and class."""
        return adoption.local_calibration(*self.together("area_counts", "sales_curve"))

    @stage("draw", "sales", "adoption")
    def adoption_forecast(self) -> DataFrame:
        """Plug-in shares and counts per cohort and year."""
        counts, sales_curve, population = self.together(
            "area_counts", "sales_curve", "population"
        )
        return adoption.adoption_forecast(
            counts, sales_curve, population, self.assumptions
        )

    @stage("climate")
    def climate(self) -> DataFrame:
        """Energy multipliers per municipality."""
        temperatures = energy.parse_temperatures(self.inputs["county_temperatures"])
        return energy.climate_multipliers(
            self.inputs["municipalities"], temperatures, self.assumptions.climate
        )

    @stage("draw", "usage", "climate")
    def consumption(self) -> DataFrame:
        """Mean consumption per area. Requires ``wh_per_km`` in ``CARRY`` or ``carry``."""
        return energy.area_consumption(
            *self.together("fleet", "climate"), self.assumptions.usage
        )


class ParkingModel(FleetModel):
    """Adds stages that split the fleet between private and public parking."""

    KEEP = FleetModel.KEEP | {"residents", "matches", "properties"}
    CARRY = FleetModel.CARRY | {"property_id", "in_flat"}
    DWELLING_COLUMNS = ("dwelling_id", "build_year", "in_multi_unit", "in_house")

    @stage()
    def properties(self) -> DataFrame:
        """The profile of each property in a known area."""
        return parking.property_profile(
            self.residents.filter(parking.HAS_PROPERTY), self.inputs["areas"]
        )

    @stage("parking")
    def supply(self) -> DataFrame:
        """Private parking spaces per property."""
        return parking.private_parking_supply(self.properties, self.assumptions.parking)

    @stage("draw", "parking")
    def overflow(self) -> DataFrame:
        """Privately and publicly parked vehicles per property."""
        return parking.parking_overflow(*self.together("fleet", "supply"), self._by)

    @stage("draw", "parking")
    def parked(self) -> DataFrame:
        """The fleet with ``p_public`` and ``is_mud``."""
        overflow = self.overflow
        pruned_fleet = self.fleet.drop(*DESCRIPTIVE_COLUMNS, EXTRA_ATTRIBUTES_COLUMN)
        return add_columns(
            parking.with_public_parking(pruned_fleet, overflow, self._by),
            is_mud="int(in_flat IS TRUE)",
        )


class DemandModel(ParkingModel):
    """Adds stages that forecast the fleet's charging demand."""

    KEEP = ParkingModel.KEEP | {"climate"}
    CARRY = ParkingModel.CARRY.union(USAGE_COLUMNS)
    _EVERYTHING = (
        "draw",
        "parking",
        "usage",
        "sales",
        "adoption",
        "climate",
        "charging",
        "output_years",
    )

    @stage("draw", "parking", "usage")
    def driven(self) -> DataFrame:
        """Per-vehicle demand inputs, plus the home coordinates if those columns are selected."""
        position_columns = [
            column for column in POSITION if column in self._home_columns
        ]
        vehicle_usage = demand.with_usage(self.parked, self.assumptions)
        return vehicle_usage.selectExpr(
            *self._by, *demand.VEHICLE_COLUMNS, *position_columns
        )

    @stage("draw", "parking", "usage")
    def cohorts(self) -> DataFrame:
        """The fleet aggregated by area, class and model year."""
        return demand.sum_cohorts(self.driven, self.assumptions, by=self._by)

    def with_trends(self, *stage_names: str) -> list[DataFrame]:
        """Return the named stages, built concurrently with the lookups that ``localize`` and ``project`` need."""
        return self.together(*stage_names, "sales_curve", "population", "climate")[
            : len(stage_names)
        ]

    def localize(self, cohorts: DataFrame) -> DataFrame:
        """Add the local factors to aggregated cohorts."""
        return demand.with_local_factors(
            cohorts, self.sales_curve, self.climate, self.assumptions, self._by
        )

    def project(self, df: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
        """Project rows that have local factors over ``years``, which defaults to the output years."""
        years = years or self.assumptions.output_years
        return demand.project(
            df, self.sales_curve, self.population, years, self.assumptions
        )

    @stage("draw", "parking", "usage", "sales", "climate")
    def local_cohorts(self) -> DataFrame:
        """The cohorts with their local factors, before national trends and population growth are applied."""
        cohorts, *_ = self.together("cohorts", "sales_curve", "climate")
        return self.localize(cohorts)

    @stage(*_EVERYTHING)
    def demand(self) -> DataFrame:
        """Unrounded demand per area and year, including rows with a null ``area_id``."""
        projection = self.project(*self.with_trends("local_cohorts"))
        return demand.aggregate_demand(projection, self.assumptions, self._by)

    @stage(*_EVERYTHING)
    def forecast(self) -> DataFrame:
        """Demand per area and year rounded to whole numbers, including rows with a null ``area_id``."""
        return demand.round_demand(self.demand)

    @property
    def area_forecast(self) -> DataFrame:
        """The forecast excluding vehicles whose home area is unknown."""
        return self.forecast.filter("area_id IS NOT NULL")


class PlanningModel(DemandModel):
    """Adds stages for existing charging stations and candidate electric roads."""

    KEEP = DemandModel.KEEP | {"stations", "road_coverage"}

    @stage("chargers")
    def stations(self) -> DataFrame:
        """Charging stations open on the snapshot date."""
        return outlets.station_summary(
            self.inputs["outlet_records"], self.assumptions.chargers.snapshot_date
        )

    @stage("chargers")
    def walkable_stations(self) -> Sites:
        """The open stations as ``Sites``, for proximity searches within walking distance."""
        return access.station_sites(self.stations, self.assumptions.chargers.walk_m)

    @stage("roads")
    def network(self) -> DataFrame:
        """Road links, with the candidates for electrification flagged."""
        return roads.build_road_network(
            self.inputs["road_links"], self.assumptions.roads
        )

    @stage("roads")
    def link_traffic(self) -> DataFrame:
        """Daily traffic per link."""
        return roads.link_traffic(self.inputs["traversals"], self.network)

    @stage("roads")
    def road_coverage(self) -> DataFrame:
        """Potential electric road coverage for the multi-family households in each grid cell."""
        traffic = roads.grid_traffic(
            self.inputs["traversals"], self.network, self.assumptions.roads
        )
        return roads.electric_road_coverage(traffic, self.assumptions.roads)
