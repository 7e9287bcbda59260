"""Spatial index that finds the candidate sites for the points in each grid cell.

A cell at level k is 2**k metres wide, so the levels nest exactly. A cell of points is called a tile
and a cell of sites a box.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from kerbwatt.functions.geometry import (
    POSITION,
    Point,
    cell,
    distance,
    max_box_distance,
    min_box_distance,
)
from kerbwatt.functions.numeric import clamp, double
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    replace_columns,
    union_by_name,
    aggregate_by,
)
from kerbwatt.session import run_concurrently
from kerbwatt.sources.store import materialize

# Each step splits a cell into 8 x 8 children, down to a width of about a millimetre.
LEVELS_PER_STEP = 3
FINEST_LEVEL = -10
# A tile-box pair becomes a leaf once its site count and point-site pair count are within these limits.
MAX_LEAF_SITES = 64
MAX_LEAF_PAIRS = 8192

SITE_COLUMNS = ("site_x", "site_y")
TILE_COLUMNS = ("tile_x", "tile_y")
_TILE_BOUNDS = (("tile_x0", "tile_y0"), ("tile_x1", "tile_y1"))
_BOX_BOUNDS = (("box_x0", "box_y0"), ("box_x1", "box_y1"))


@dataclass(frozen=True)
class Sites:
    """Sites with one row per position and ``by`` key, plus the aggregate expressions that combine their values."""

    rows: DataFrame
    radius_m: float | None
    by: tuple[str, ...]
    totals: Mapping[str, str]

    @property
    def place(self) -> list[str]:
        """The key columns that identify a position."""
        return [*self.by, *POSITION]

    @property
    def reach(self) -> str:
        """The search radius as a SQL expression."""
        return double(self.radius_m)


def grid_level_for_distance(distance_m: float) -> int:
    """Return the lowest grid level whose cells are wider than ``distance_m``."""
    return math.frexp(distance_m)[1]


def grid_cell_exprs(name: str, level: int) -> list[str]:
    """Return select expressions ``<name>_x`` and ``<name>_y`` for the cell containing a row's position."""
    return [f"{cell(f'{axis}_m', 2.0**level)} AS {name}_{axis}" for axis in "xy"]


def replicate_sites_to_tiles(sites: Sites, level: int) -> DataFrame:
    """Replicate each site and its values to every tile within the search radius."""
    # Pad the radius to allow for floating-point error when it is added to a coordinate.
    padded_radius = double(sites.radius_m * 1.000001)
    replicated = sites.rows
    for axis in "xy":
        first, last = (
            cell(f"{axis}_m {sign} {padded_radius}", 2.0**level) for sign in "-+"
        )
        replicated = add_columns(
            replicated, **{f"tile_{axis}": f"explode(sequence({first}, {last}))"}
        )
    return _select_candidates(replicated, sites, POSITION)


def join_sites_in_range(
    positions: DataFrame, candidates: DataFrame, sites: Sites, level: int
) -> DataFrame:
    """Join each position to its tile's candidate sites within the radius, adding their values and ``distance_m``."""
    pairs = positions.selectExpr("*", *grid_cell_exprs("tile", level)).join(
        candidates, [*sites.by, *TILE_COLUMNS]
    )
    with_distance = pairs.selectExpr(
        *sites.place, *sites.totals, f"{distance(POSITION, SITE_COLUMNS)} AS distance_m"
    )
    return with_distance.filter(f"distance_m <= {sites.reach}")


def _select_candidates(
    rows: DataFrame, sites: Sites, position: Point, with_values: str = "true"
) -> DataFrame:
    value_exprs = {
        column: f"if({with_values}, {column}, NULL)" for column in sites.totals
    }
    return rows.selectExpr(
        *sites.by,
        *TILE_COLUMNS,
        *alias_exprs(site_x=position[0], site_y=position[1], **value_exprs),
    )


@dataclass(frozen=True)
class DualTreeTraversal:
    """Subdivides tile-box pairs level by level, pruning or resolving each pair as early as possible.

    A box entirely out of the tile's range is pruned, one entirely in range is aggregated into a single
    site, and one that cannot contain the nearest site is not expanded. Child pairs inherit two columns:
    ``uncounted``, which is true while the box still has to be counted, and ``bound_m``, an upper bound on
    the nearest-site distance for every point in the tile that has a site in range.
    """

    points: DataFrame
    sites: Sites
    count: bool
    nearest: bool

    def pairs_in_reach(self) -> DataFrame:
        """Return in-range point-site pairs, descending until every tile-box pair is resolved or a leaf.

        Each step reads only the rows that belong to unresolved pairs.
        """
        level = grid_level_for_distance(self.sites.radius_m)
        traversal = self._over(self.points, self.sites.rows)
        unresolved = traversal._neighbours(level)
        results = []
        while True:
            level -= LEVELS_PER_STEP
            pairs = materialize(
                traversal._sift(traversal._split(unresolved, level)), "tile_pairs"
            )
            within_leaf_limit = f"box_sites <= {clamp(f'{MAX_LEAF_PAIRS} / tile_points', '1', str(MAX_LEAF_SITES))}"
            is_leaf = "true" if level <= FINEST_LEVEL else within_leaf_limit
            candidates = traversal._open(pairs.filter(f"is_open AND {is_leaf}"), level)
            if self.count:
                candidates = candidates.union(
                    _select_candidates(
                        pairs.filter("counts_whole"), self.sites, SITE_COLUMNS
                    )
                )
            results.append(
                join_sites_in_range(traversal.points, candidates, self.sites, level)
            )
            if (unresolved := pairs.filter(f"is_open AND NOT {is_leaf}")).isEmpty():
                return union_by_name(results)
            traversal = self._over(
                self._under(traversal.points, unresolved, "tile", level),
                self._under(traversal.sites.rows, unresolved, "box", level),
            )

    def _over(self, points: DataFrame, sites: DataFrame) -> DualTreeTraversal:
        """Materialize the given points and sites, and return a copy of this traversal that uses them."""
        points, sites = run_concurrently(
            points.sparkSession,
            lambda rows: materialize(rows, "undecided"),
            [points, sites],
        )
        return replace(self, points=points, sites=replace(self.sites, rows=sites))

    def _under(
        self, rows: DataFrame, pairs: DataFrame, name: str, level: int
    ) -> DataFrame:
        """Keep the rows whose tile or box, depending on ``name``, appears in ``pairs``."""
        join_keys = [*self.sites.by, f"{name}_x", f"{name}_y"]
        return (
            rows.selectExpr("*", *grid_cell_exprs(name, level))
            .join(pairs, join_keys, "semi")
            .select(*rows.columns)
        )

    @property
    def _limit(self) -> str:
        """SQL expression for the distance from a pair's tile beyond which the box's sites can be pruned."""
        return f"if(uncounted, {self.sites.reach}, bound_m)"

    def _neighbours(self, level: int) -> DataFrame:
        """Pair each non-empty box with the tiles in its 3 x 3 neighbourhood."""
        boxes = self.sites.rows.selectExpr(
            *self.sites.by, *grid_cell_exprs("box", level)
        ).distinct()
        return add_columns(
            add_columns(boxes, tile_x="explode(sequence(box_x - 1, box_x + 1))"),
            tile_y="explode(sequence(box_y - 1, box_y + 1))",
            uncounted=str(self.count),
            bound_m=self.sites.reach,
        )

    def _split(self, pairs: DataFrame, level: int) -> DataFrame:
        """Split each pair into pairs of non-empty child cells. ``site_x``, ``site_y`` is a representative site of the box."""
        by = self.sites.by
        parent_exprs = (
            f"{name}_{axis} AS parent_{name}_{axis}"
            for name in ("tile", "box")
            for axis in "xy"
        )
        representative_site = {"site_x": "min(x_m)", "site_y": "min_by(y_m, x_m)"}
        boxes = self._outline(
            self.sites.rows,
            "box",
            level,
            box_sites="count(*)",
            **representative_site,
            **self.sites.totals,
        )
        tiles = self._outline(self.points, "tile", level, tile_points="count(*)")
        return (
            pairs.selectExpr(*by, "uncounted", "bound_m", *parent_exprs)
            .join(boxes, [*by, "parent_box_x", "parent_box_y"])
            .join(tiles, [*by, "parent_tile_x", "parent_tile_y"])
        )

    def _outline(
        self, rows: DataFrame, name: str, level: int, **agg_exprs: str
    ) -> DataFrame:
        """Aggregate rows by grid cell at ``level``, adding each cell's bounding box and parent cell."""
        for axis in "xy":
            agg_exprs |= {
                f"{name}_{axis}0": f"min({axis}_m)",
                f"{name}_{axis}1": f"max({axis}_m)",
            }
        parent_exprs = {
            f"parent_{name}_{axis}": f"shiftright({name}_{axis}, {LEVELS_PER_STEP})"
            for axis in "xy"
        }
        return add_columns(
            aggregate_by(
                rows, [*self.sites.by, *grid_cell_exprs(name, level)], **agg_exprs
            ),
            **parent_exprs,
        )

    def _sift(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose box is counted in full (``counts_whole``), needs expanding (``is_open``), or both."""
        pairs = pairs.filter(
            f"{min_box_distance(_TILE_BOUNDS, _BOX_BOUNDS)} <= {self._limit}"
        )
        may_contain_nearest = "false"
        if self.nearest:
            nearest_upper_bound = f"min({max_box_distance(_TILE_BOUNDS, (SITE_COLUMNS, SITE_COLUMNS))}) {window_clause(*self.sites.by, 'tile_x', 'tile_y')}"
            pairs = replace_columns(
                pairs, bound_m=f"least(bound_m, {nearest_upper_bound})"
            )
            may_contain_nearest = (
                f"{min_box_distance(_TILE_BOUNDS, _BOX_BOUNDS)} <= bound_m"
            )
        fully_in_range = (
            f"({max_box_distance(_TILE_BOUNDS, _BOX_BOUNDS)} <= {self.sites.reach})"
        )
        flagged = replace_columns(
            pairs,
            counts_whole=f"uncounted AND {fully_in_range}",
            uncounted=f"uncounted AND NOT {fully_in_range}",
        )
        return add_columns(
            flagged, is_open=f"uncounted OR {may_contain_nearest}"
        ).filter("counts_whole OR is_open")

    def _open(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand each pair's box into candidate sites for its tile, with null values for sites already counted."""
        sites = self.sites
        sites_with_box = sites.rows.selectExpr(
            *sites.by, *POSITION, *sites.totals, *grid_cell_exprs("box", level)
        )
        candidates = pairs.drop(*sites.totals).join(
            sites_with_box, [*sites.by, "box_x", "box_y"]
        )
        in_range = candidates.filter(
            f"{min_box_distance(_TILE_BOUNDS, (POSITION, POSITION))} <= {self._limit}"
        )
        return _select_candidates(
            in_range, sites, POSITION, with_values="uncounted" if self.count else "true"
        )
