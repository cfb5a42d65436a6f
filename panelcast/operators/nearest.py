"""An exact geospatial nearest-neighbour join that avoids a cross join.

Sites are indexed in a hierarchical grid. The search for each position starts from a few coarse cells
and, at each level, prunes those that cannot contain its nearest site. This keeps the number of
candidates per position small, regardless of how the sites cluster or how far away the nearest one is.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    shiftleft,
    struct,
)

from panelcast.functions.geo import haversine, unit_vector
from panelcast.operators.joins import fits_broadcast, join_lookup
from panelcast.sources.storage import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]

# Each level splits a cell 8 by 8. Starting from the whole globe, cells are about a kilometre wide
# at level five and about four centimetres wide at level ten.
_GRID_SPLIT_FACTOR = 8
_DEFAULT_LEVELS = 5
_MAX_LEVELS = 10
_AXES = ("x", "y", "z")

# Keeps floating-point error from pruning a tied site. This unit-sphere distance is a few micrometres on Earth.
_DISTANCE_TOLERANCE = 1e-12

# 3D Euclidean distances from a position to a site and to a cell's bounding box.
_SITE_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(f"pow({a} - site_{a}, 2)" for a in _AXES)
)
_BOX_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES)
)


@dataclass(frozen=True)
class _GridLevel:
    """The non-empty cells of one grid level, with cell and point counts."""

    number: int
    cell_count: int
    point_count: int
    fullest: int
    cells: DataFrame


def find_nearest_sites(
    positions: DataFrame, sites: DataFrame, leaf_size: int = 256
) -> DataFrame:
    """Find the nearest site to each distinct position by great-circle distance.

    Both DataFrames need ``latitude`` and ``longitude``; rows missing either are ignored. ``sites`` also
    needs an orderable ``site`` column, which is returned. Ties are broken by the smallest ``site``. The
    grid is refined until no cell contains more than ``leaf_size`` points.
    """
    points = (
        sites.dropna(subset=COORDINATE_COLUMNS)
        .groupBy(COORDINATE_COLUMNS)
        .agg(F.min("site").alias("site"))
    )
    site_vectors = points.withColumns(
        {
            f"site_{axis}": value
            for axis, value in unit_vector(*COORDINATE_COLUMNS).items()
        }
    )
    levels = _build_grid(site_vectors, leaf_size)
    if not levels:
        return points

    root_cells = levels[0].cells.agg(collect_set("parent")).scalar()
    candidates = (
        positions.select(COORDINATE_COLUMNS)
        .dropna()
        .distinct()
        .withColumns(
            {
                **unit_vector(*COORDINATE_COLUMNS),
                "bound": lit(float("inf")),
                "cell": root_cells,
            }
        )
        .withColumn("cell", explode("cell"))
    )
    for level in levels:
        candidates = _descend(candidates, level)

    leaf_sites = site_vectors.withColumns(
        {"cell": _cell_id(lit(levels[-1].number)), "place": struct(*COORDINATE_COLUMNS)}
    )
    pairs = _join_candidates(
        candidates, leaf_sites.drop(*COORDINATE_COLUMNS), "cell", levels[-1].point_count
    )
    distance = haversine(
        *map(col, [*COORDINATE_COLUMNS, "place.latitude", "place.longitude"])
    )
    nearest_site = min_by("site", struct(distance, "site"))
    return (
        pairs.filter(f"{_SITE_DISTANCE_SQL} <= bound")
        .groupBy(COORDINATE_COLUMNS)
        .agg(nearest_site.alias("site"))
    )


def _cell_id(level: Column) -> Column:
    """Return the ID of the grid cell that contains the row's coordinates at ``level``."""
    grid_row, grid_col = (
        floor(col(axis) % 360 / 360 * F.pow(lit(_GRID_SPLIT_FACTOR), level))
        for axis in COORDINATE_COLUMNS
    )
    return shiftleft(grid_row, 32) + grid_col


def _build_grid(points: DataFrame, leaf_size: int) -> list[_GridLevel]:
    """Build the levels to search, from the last with few cells to the first whose cells fit ``leaf_size``."""
    levels = _materialize_levels(points, 1, _DEFAULT_LEVELS)
    while levels and levels[-1].fullest > leaf_size and len(levels) < _MAX_LEVELS:
        levels += _materialize_levels(points, len(levels) + 1, len(levels) + 1)
    while len(levels) > 1 and levels[1].cell_count <= _GRID_SPLIT_FACTOR**2:
        levels.pop(0)
    while len(levels) > 1 and levels[-2].fullest <= leaf_size:
        levels.pop()
    return levels


def _materialize_levels(
    points: DataFrame, first_level: int, last_level: int
) -> list[_GridLevel]:
    """Materialize the cells for a range of levels, each with its parent, bounding box and an arbitrary site in it."""
    level = col("level")
    exploded = points.withColumn(
        "level", explode(sequence(lit(first_level), lit(last_level)))
    )
    cells = exploded.groupBy(
        level, _cell_id(level).alias("cell"), _cell_id(level - 1).alias("parent")
    ).agg(
        count("*").alias("points"),
        *(expr(f"min(site_{axis}) AS low_{axis}") for axis in _AXES),
        *(expr(f"max(site_{axis}) AS high_{axis}") for axis in _AXES),
        *(expr(f"first(site_{axis}) AS site_{axis}") for axis in _AXES),
    )
    cells = materialize(cells, "grid-cells")
    level_stats = (
        cells.groupBy(level).agg(count("*"), F.sum("points"), F.max("points")).collect()
    )
    return [
        _GridLevel(*stats, cells.filter(level == stats.level))
        for stats in sorted(level_stats)
    ]


def _descend(candidates: DataFrame, level: _GridLevel) -> DataFrame:
    """Replace each position's candidate cells with the child cells that may contain its nearest site.

    ``bound`` is the distance to the nearest site seen so far; cells entirely beyond it are pruned.
    """
    pairs = _join_candidates(
        candidates.withColumnRenamed("cell", "parent"),
        level.cells,
        "parent",
        level.cell_count,
    )
    within_bound = col("to_box") <= col("bound")
    return (
        pairs.selectExpr(
            *candidates.columns,
            f"{_BOX_DISTANCE_SQL} AS to_box",
            f"{_SITE_DISTANCE_SQL} AS to_site",
        )
        .filter(within_bound)
        .withColumn(
            "bound",
            F.min("to_site").over(Window.partitionBy(COORDINATE_COLUMNS))
            + _DISTANCE_TOLERANCE,
        )
        .filter(within_bound)
        .selectExpr(*candidates.columns)
    )


def _join_candidates(
    candidates: DataFrame, lookup: DataFrame, join_key: str, lookup_row_count: int
) -> DataFrame:
    if not fits_broadcast(lookup, lookup_row_count):
        # A salted join scans the fact side twice, so materialize it to avoid recomputing all previous levels.
        candidates = materialize(candidates, "candidate-cells")
    return join_lookup(candidates, lookup, [join_key], "inner", lookup_row_count)
