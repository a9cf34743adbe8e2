"""Latitude/longitude grids: fine-grained cells for traffic and coarser zones for ports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 128
ZONES_PER_DEGREE = 48

CELL_COLUMNS = ("cell_row", "cell_col")
ZONE_COLUMNS = ("zone_row", "zone_col")
SQUARE_COLUMNS = ("lat_degree", "lon_degree")

# Exceeds the number of cells in any grid row, so encoded keys cannot collide.
_ROW_STRIDE = 2**20


def grid_index(coord_col: str, per_degree: Column | int) -> Column:
    return F.floor(F.col(coord_col) * per_degree).cast("int")


def wrap_column(index: Column, per_degree: int) -> Column:
    """Wrap a grid column index into the longitude range [-180, 180)."""
    half_width = 180 * per_degree
    return F.pmod(index + half_width, F.lit(2 * half_width)) - half_width


def cell(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return the indices of a point's traffic cell (about 870 m from south to north)."""
    return {
        "cell_row": grid_index(lat, CELLS_PER_DEGREE),
        "cell_col": grid_index(lon, CELLS_PER_DEGREE),
    }


def cell_centre() -> dict[str, Column]:
    return {
        "centre_lat": (F.col("cell_row") + 0.5) / CELLS_PER_DEGREE,
        "centre_lon": (F.col("cell_col") + 0.5) / CELLS_PER_DEGREE,
    }


def zone_indices(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return the indices of a point's port zone (about 2.3 km tall). Columns wrap at the antimeridian."""
    return {
        "zone_row": grid_index(lat, ZONES_PER_DEGREE),
        "zone_col": wrap_column(grid_index(lon, ZONES_PER_DEGREE), ZONES_PER_DEGREE),
    }


def square_indices() -> dict[str, Column]:
    """Return the indices of a point's one-degree grid square."""
    return {"lat_degree": grid_index("lat", 1), "lon_degree": grid_index("lon", 1)}


def equal_area_column_count(cell_row: Column) -> Column:
    """Return the number of grid columns that keeps a latitude band's cells roughly square."""
    band_centre = F.radians((cell_row + 0.5) / CELLS_PER_DEGREE)
    n_cols = F.floor(360 * CELLS_PER_DEGREE * F.cos(band_centre) + 0.5)
    return F.greatest(n_cols, F.lit(1)).cast("int")


def equal_area_column_index(lon: Column, n_cols: Column) -> Column:
    return F.pmod(F.floor((lon + 180) * n_cols / 360), n_cols).cast("int")


def encode_grid_key(row: Column | str, col: Column | str) -> Column:
    """Encode a cell or zone as a single long key that preserves (row, column) sort order."""
    row, col = (
        F.col(index) if isinstance(index, str) else index for index in (row, col)
    )
    return row.cast("long") * _ROW_STRIDE + col


def decode_grid_key(key: Column, prefix: str = "") -> tuple[Column, Column]:
    """Decode a key from ``encode_grid_key`` into its cell row and column."""
    row = F.floor(key / _ROW_STRIDE + 0.5)
    col = key - row * _ROW_STRIDE
    return row.cast("int").alias(f"{prefix}cell_row"), col.cast("int").alias(
        f"{prefix}cell_col"
    )


def explode_offsets(offsets: list[tuple[int, int]]) -> Column:
    """Return a generator column that emits one (row_step, col_step) row per offset."""
    structs = ", ".join(
        f"named_struct('row_step', {row}, 'col_step', {col})" for row, col in offsets
    )
    return F.inline(F.expr(f"array({structs})"))
