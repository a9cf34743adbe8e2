"""Compute standard H3 cell ids in pure Spark SQL, without UDFs or native libraries.

Each point is projected onto its icosahedron face and snapped to that face's lattice. Reducing the
lattice point to the coarsest resolution yields one direction per resolution. These directions,
rotated into the base cell's coordinate frame, form the digits of the id.

Intermediate columns, all dropped from the output:

- ``hex_x``, ``hex_y``, ``hex_z``: the point as a 3D direction vector
- ``hex_face``, ``hex_frame``: the face index, and that face's centre, axes and lattice spacing
- ``hex_u``, ``hex_v``: coordinates projected onto the face plane
- ``hex_a``, ``hex_b``: lattice coordinates at the current resolution
- ``hex_slot_<n>``: index of the resolution-n lattice point among its grandparent's 49 grandchildren
- ``hex_base``, ``hex_turns``: the base cell, and the number of 60-degree rotations into its frame
"""

import math
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.geo import unit_vector
from vesselflow.functions.icosahedron import (
    BASE_SPACING,
    base_cell_at,
    faces,
    compute_grandchildren,
)

MAX_RESOLUTION = 14

_DIGITS_PER_ID = 15

# Odd resolutions are rotated by this angle relative to even ones.
_ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))

# Lattice coordinates of base cells range from -2 to 2 on every face.
_BASE_RANGE = range(-2, 3)

# Twelve sample points at 0.8 of the lattice spacing hit all adjacent cells and none further out,
# even when the ring crosses a face boundary or surrounds a pentagon.
_RING_SAMPLE_OFFSETS = [(0.0, 0.0)] + [
    (0.8 * math.cos(math.tau * k / 12), 0.8 * math.sin(math.tau * k / 12))
    for k in range(12)
]


def with_hex_cell(
    df: DataFrame, lat: str, lon: str, resolution: int, output_col: str
) -> DataFrame:
    """Add each point's H3 cell id as a long. Use ``hex_id_to_string`` for the standard string form."""
    lattice_df = _project_to_lattice(
        df.withColumns(_unit_vector_columns(lat, lon)), df.columns, resolution
    )
    return _with_pushdown_barrier(
        _with_hex_id(lattice_df, resolution),
        df.columns,
        F.col("hex_id").alias(output_col),
    )


def with_hex_ring(
    df: DataFrame, lat: str, lon: str, resolution: int, output_col: str
) -> DataFrame:
    """Explode each distinct row into one row for its point's cell and one per adjacent cell."""
    offsets_sql = _array_sql(
        f"named_struct('hex_dx', {dx!r}D, 'hex_dy', {dy!r}D)"
        for dx, dy in _RING_SAMPLE_OFFSETS
    )
    lattice_df = _project_to_lattice(
        df.withColumns(_unit_vector_columns(lat, lon)), df.columns, resolution
    )
    samples_df = _unproject_from_lattice(
        lattice_df.selectExpr("*", f"inline({offsets_sql})"),
        resolution,
        "hex_dx",
        "hex_dy",
    )
    cells_df = _with_hex_id(
        _project_to_lattice(samples_df, df.columns, resolution), resolution
    )
    return _with_pushdown_barrier(
        cells_df, df.columns, F.col("hex_id").alias(output_col)
    ).distinct()


def with_hex_centre(df: DataFrame, lat: str, lon: str, resolution: int) -> DataFrame:
    """Add the ``centre_lat`` and ``centre_lon`` of each point's cell. Requires an even resolution.

    At odd resolutions a cell's centre can lie on a different face from the point.
    """
    if resolution % 2:
        raise ValueError("cell centres are available at even resolutions only")
    lattice_df = _project_to_lattice(
        df.withColumns(_unit_vector_columns(lat, lon)), df.columns, resolution
    )
    return _with_pushdown_barrier(
        _unproject_from_lattice(lattice_df, resolution, "0", "0"),
        df.columns,
        F.degrees(F.atan2("hex_z", F.hypot("hex_x", "hex_y"))).alias("centre_lat"),
        F.degrees(F.atan2("hex_y", "hex_x")).alias("centre_lon"),
    )


def hex_parent(col_name: str, resolution: int) -> Column:
    """Return the parent cell id by decrementing the resolution and marking the last digit unused."""
    return (F.col(col_name) - (1 << 52)).bitwiseOR(7 << _digit_shift(resolution))


def hex_id_to_string(col_name: str) -> Column:
    """Format a cell id as the lowercase hexadecimal string that mapping tools expect."""
    # Avoid ``lower``: initialising its Unicode case tables takes a second in every JVM.
    return F.when(F.col(col_name).isNotNull(), F.format_string("%x", col_name)).alias(
        col_name
    )


def _unit_vector_columns(lat: str, lon: str) -> dict[str, Column]:
    return {f"hex_{axis}": value for axis, value in unit_vector(lat, lon).items()}


def _with_staged_columns(df: DataFrame, *stages: dict[str, str]) -> DataFrame:
    """Add columns from SQL expressions in successive projections, so each value is computed once."""
    for stage in stages:
        df = df.withColumns({name: F.expr(sql) for name, sql in stage.items()})
    return df


def _with_pushdown_barrier(
    df: DataFrame, keep_cols: list[str], *result_cols: Column | str
) -> DataFrame:
    """Drop the intermediate columns and emit ``result_cols`` through a single-row generator.

    The generator blocks predicate pushdown. Without it, Spark would push a downstream filter or join
    condition through every projection, inlining each one and growing the expression exponentially.
    It also starts a new method in the generated Java, keeping each small enough for the JIT compiler.
    """
    return df.select(*keep_cols, F.inline(F.array(F.struct(*result_cols))))


def _array_sql(items: Iterable) -> str:
    return f"array({', '.join(map(str, items))})"


def _table(values: Iterable, sql_type: str) -> str:
    """Return SQL for a constant array, as one string literal so Spark analyses one node, not hundreds."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{sql_type}>)"


def _double_literals(values: Iterable[float]) -> list[str]:
    return [f"{float(value)!r}D" for value in values]


def _dot_product_sql(vector: list[str]) -> str:
    return f"(hex_x * {vector[0]} + hex_y * {vector[1]} + hex_z * {vector[2]})"


def _frame_vector_sql(index: int) -> list[str]:
    return [f"hex_frame[{3 * index + axis}]" for axis in range(3)]


@cache
def _face_frames_sql(resolution: int) -> str:
    """Return a SQL array of each face's centre, two lattice axes and lattice spacing at ``resolution``."""
    angle = _ODD_RESOLUTION_ROTATION * (resolution % 2)
    spacing = BASE_SPACING / math.sqrt(7) ** resolution
    frames = []
    for face in faces():
        x_axis = math.cos(angle) * face.x_axis + math.sin(angle) * face.y_axis
        y_axis = math.cos(angle) * face.y_axis - math.sin(angle) * face.x_axis
        frames.append(_table([*face.centre, *x_axis, *y_axis, spacing], "DOUBLE"))
    return _array_sql(frames)


@cache
def _base_cell_lookup_sql() -> str:
    """Return a SQL lookup by face and base lattice point: the base cell, with 3-bit rotation counts packed above."""
    cells = (
        base_cell_at(face, a, b)
        for face in range(20)
        for a in _BASE_RANGE
        for b in _BASE_RANGE
    )
    packed = (
        cell + sum(count << (7 + 3 * d) for d, count in enumerate(rotations))
        for cell, rotations in cells
    )
    return _table(packed, "INT")


def _project_to_lattice(
    df: DataFrame, keep_cols: list[str], resolution: int
) -> DataFrame:
    """Project a 3D direction vector onto its face and snap it to the nearest lattice point (hex_a, hex_b)."""
    centre, x_axis, y_axis = (
        _dot_product_sql(_frame_vector_sql(index)) for index in range(3)
    )
    projected_df = _with_staged_columns(
        df,
        {
            "hex_closeness": _array_sql(
                _dot_product_sql(_double_literals(face.centre)) for face in faces()
            )
        },
        {
            "hex_face": "int(array_position(hex_closeness, array_max(hex_closeness))) - 1"
        },
        {"hex_frame": f"{_face_frames_sql(resolution)}[hex_face]"},
        {
            "hex_u": f"{x_axis} / ({centre} * hex_frame[9])",
            "hex_v": f"{y_axis} / ({centre} * hex_frame[9]) * sqrt(3)",
        },
        # Hexagon edges lie on three families of parallel lines; the strips between them determine the cell.
        {
            "hex_a": "floor((floor(2 * hex_u) + floor(hex_u + hex_v) + 2) / 3)",
            "hex_b": "floor((floor(hex_v - hex_u) + floor(hex_u + hex_v) + 2) / 3)",
        },
    )
    return _with_pushdown_barrier(projected_df, keep_cols, "hex_face", "hex_a", "hex_b")


def _unproject_from_lattice(
    df: DataFrame, resolution: int, dx: str, dy: str
) -> DataFrame:
    """Convert a lattice point, offset by (dx, dy) lattice spacings, back to a 3D direction vector."""
    components = zip("xyz", *(_frame_vector_sql(index) for index in range(3)))
    return _with_staged_columns(
        df,
        {
            "hex_frame": f"{_face_frames_sql(resolution)}[hex_face]",
            "hex_u": f"hex_a - hex_b / 2 + {dx}",
            "hex_v": f"hex_b * sqrt(3) / 2 + {dy}",
        },
        {
            f"hex_{axis}": f"{c} + hex_frame[9] * (hex_u * {u} + hex_v * {v})"
            for axis, c, u, v in components
        },
    )


@cache
def _grandchild_lookups_sql() -> dict[str, str]:
    """Return SQL lookup arrays for the attributes of a cell's 49 grandchildren, ordered by slot."""
    grandchildren = compute_grandchildren()
    return {
        "a": _table((cell.a for cell in grandchildren), "BIGINT"),
        "b": _table((cell.b for cell in grandchildren), "BIGINT"),
        "leading": _array_sql(
            "NULL" if cell.leading is None else cell.leading for cell in grandchildren
        ),
        "digits": _table(
            (
                cell.digits(rotations)
                for cell in grandchildren
                for rotations in range(6)
            ),
            "BIGINT",
        ),
    }


def _with_hex_id(df: DataFrame, resolution: int) -> DataFrame:
    """Add ``hex_id`` from the face and lattice point, moving up the hierarchy two resolutions at a time."""
    if not 1 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"resolution must be from 1 to {MAX_RESOLUTION}")
    if resolution % 2:
        centre_child_df = _with_staged_columns(
            df, {"hex_a": "3 * hex_a - hex_b", "hex_b": "hex_a + 2 * hex_b"}
        )
        child_ids_df = _with_hex_id(centre_child_df, resolution + 1)
        return child_ids_df.withColumn("hex_id", hex_parent("hex_id", resolution + 1))
    lookups = _grandchild_lookups_sql()
    levels = range(2, resolution + 1, 2)
    for level in reversed(levels):
        df = _with_staged_columns(
            df,
            {f"hex_slot_{level}": "int(pmod(hex_a, 7) * 7 + pmod(hex_b, 7))"},
            {
                f"hex_{axis}": f"(hex_{axis} - {lookups[axis]}[hex_slot_{level}]) DIV 7"
                for axis in "ab"
            },
        )
    width = len(_BASE_RANGE)
    min_coord = _BASE_RANGE.start
    base_slot = f"int((hex_face * {width} + hex_a - {min_coord}) * {width} + hex_b - {min_coord})"
    leading = ", ".join(f"{lookups['leading']}[hex_slot_{level}]" for level in levels)
    digits = [
        f"shiftleft({lookups['digits']}[hex_slot_{level} * 6 + hex_turns], {_digit_shift(level)})"
        for level in levels
    ]
    # Cell mode and resolution go in the high bits; unused digits have all bits set.
    fixed_bits = 1 << 59 | resolution << 52 | (1 << _digit_shift(resolution)) - 1
    return _with_staged_columns(
        df,
        {"hex_base": f"{_base_cell_lookup_sql()}[{base_slot}]"},
        {"hex_turns": f"shiftright(hex_base, 7 + 3 * coalesce({leading}, 0)) & 7"},
        {
            "hex_id": " | ".join(
                [f"{fixed_bits}L", "shiftleft(bigint(hex_base & 127), 45)", *digits]
            )
        },
    )


def _digit_shift(resolution: int) -> int:
    return 3 * (_DIGITS_PER_ID - resolution)
