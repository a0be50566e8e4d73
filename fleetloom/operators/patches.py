"""Label connected components (patches) of grid cells in a fixed number of steps, regardless of component size.

Cells are first labelled within small tiles. Only boundary cells can connect to another tile, so only
those are passed on to the next tile size, and so on up to the whole map. A task processes at most
the cells of one small tile or the boundary cells within one larger tile. On a world map at
0.001-degree resolution, that is a few million cells even if every cell were visited.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.times import floor_div

# Tile side length in cells for each step except the last. Each is a multiple of the previous one.
TILE_SIDES = (512, 8_192, 65_536)

_CELL = ["cell_y", "cell_x"]
_AREA = ["area_y", "area_x"]
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _label_tile(tile: pa.Table) -> pa.Table:
    """Merge the labels of adjacent cells using union-find, and append the smallest label in each cell's component."""
    cells, labels = (
        list(zip(*(tile[name].to_pylist() for name in names)))
        for names in (_CELL, _AREA)
    )
    label_by_cell = dict(zip(cells, labels))
    parent = {label: label for label in labels}

    def find_root(label: tuple[int, int]) -> tuple[int, int]:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for (y, x), label in label_by_cell.items():
        for dy, dx in _FORWARD_NEIGHBOURS:
            if neighbour_label := label_by_cell.get((y + dy, x + dx)):
                min_root, max_root = sorted(
                    (find_root(label), find_root(neighbour_label))
                )
                parent[max_root] = min_root

    for name, values in zip(("joined_y", "joined_x"), zip(*map(find_root, labels))):
        tile = tile.append_column(name, pa.array(values, pa.int32()))
    return tile


def _label_within_tiles(cells: DataFrame, tile: Sequence[Column]) -> DataFrame:
    schema = ", ".join(
        f"{name} int" for name in (*_CELL, *_AREA, "joined_y", "joined_x")
    )
    return cells.groupBy(*tile).applyInArrow(_label_tile, schema)


def label_patches(
    cells: DataFrame, tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Label each distinct (cell_y, cell_x) with the smallest cell in its connected component as (area_y, area_x).

    Uses 8-connectivity: cells are adjacent if they share an edge or a corner.
    """
    labelled_df = boundary_df = cells.select(
        *_CELL, F.col("cell_y").alias("area_y"), F.col("cell_x").alias("area_x")
    )
    label_updates = {
        "area_y": F.coalesce("joined_y", "area_y"),
        "area_x": F.coalesce("joined_x", "area_x"),
    }
    for step, side in enumerate([*tile_sides, None]):
        tile = (
            [floor_div(F.col(axis), side) for axis in _CELL] if side else [F.lit("map")]
        )
        components_df = _label_within_tiles(boundary_df, tile)
        labelled_df = (
            labelled_df.join(components_df.drop(*_CELL).distinct(), _AREA, "left")
            if step
            else components_df
        )
        labelled_df = labelled_df.withColumns(label_updates).select(*_CELL, *_AREA)
        if side:
            on_boundary = [
                F.pmod(F.col(axis), F.lit(side)).isin(0, side - 1) for axis in _CELL
            ]
            boundary_df = (
                components_df.where(on_boundary[0] | on_boundary[1])
                .withColumns(label_updates)
                .select(*_CELL, *_AREA)
            )
    return labelled_df
