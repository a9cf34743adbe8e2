"""Geometry of the H3 grid at resolution 0, derived from the grid's orientation.

H3 projects the globe onto the 20 faces of an icosahedron and overlays a hexagonal lattice on each.
A lattice point (a, b) lies a steps along the face's x-axis and b steps along the axis 120
degrees counter-clockwise from it. Directions are measured in 60-degree steps from the x-axis.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np

# Orientation of the standard grid, in radians: centre of face 0 and azimuth of its x-axis.
FACE_0_LAT = 0.803582649718989942
FACE_0_LON = 1.248397419617396099
FACE_0_AZIMUTH = 5.619958268523939882

# Lattice spacing at resolution 0 on a face tangent to the unit sphere.
BASE_SPACING = (3 - math.sqrt(5)) / 2

# Offsets to the six neighbours of a lattice point, and the H3 index digit for each.
UNIT_STEPS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
DIGITS = (4, 6, 2, 3, 1, 5)

# The faces form four bands of five. Each is home to four inner base cells and its band's boundary cells.
_INNER_CELLS = ((0, 0), (1, 0), (0, 1), (-1, -1))
_RIM_CELLS = (
    ((1, 1), (-1, 0)),
    ((0, -1), (2, 0)),
    ((1, 1), (2, 0)),
    ((-1, 0), (0, -1)),
)
_POLAR_PENTAGON_FACES = (0, 19)
_CORNER = (2, 0)

# Directions of a pentagon's five sectors, counter-clockwise from its home face.
_PENTAGON_SECTORS = (3, 5, 0, 1, 2)


class Face(NamedTuple):
    """Orthonormal frame of an icosahedron face: its centre, x-axis and y-axis."""

    centre: np.ndarray
    x_axis: np.ndarray
    y_axis: np.ndarray

    def point(self, a: int, b: int) -> np.ndarray:
        offset = (a - b / 2) * self.x_axis + b * math.sqrt(3) / 2 * self.y_axis
        point = self.centre + BASE_SPACING * offset
        return point / np.linalg.norm(point)


class BaseCell(NamedTuple):
    centre: np.ndarray
    home_face: int
    is_pentagon: bool


class Grandchild(NamedTuple):
    """A cell two resolutions finer: its offset from the grandparent's centre and the direction at each level.

    A direction of None denotes the centre child.
    """

    a: int
    b: int
    first: int | None
    second: int | None

    @property
    def leading(self) -> int | None:
        return self.second if self.first is None else self.first

    def digits(self, rotations: int) -> int:
        """Return the two packed 3-bit digits after rotating both directions by ``rotations`` * 60 degrees."""
        high, low = (
            0 if d is None else DIGITS[(d + rotations) % 6]
            for d in (self.first, self.second)
        )
        return high << 3 | low


def compute_grandchildren() -> list[Grandchild]:
    """Return the 49 grandchildren of an even-resolution cell, sorted by offset modulo 7.

    Two resolutions down, the lattice has the same orientation and is seven times finer, so a lattice
    point's coordinates modulo 7 identify the grandchild.
    """
    steps = [(None, (0, 0)), *enumerate(UNIT_STEPS)]
    grandchildren = [
        Grandchild(3 * a - b + fine_a, a + 2 * b + fine_b, first, second)
        for first, (a, b) in steps
        for second, (fine_a, fine_b) in steps
    ]
    return sorted(grandchildren, key=lambda cell: (cell.a % 7, cell.b % 7))


@cache
def faces() -> tuple[Face, ...]:
    """Return the 20 faces in standard H3 order: band by band around the northernmost vertex."""
    lat, lon = FACE_0_LAT, FACE_0_LON
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    axis = (
        math.cos(FACE_0_AZIMUTH) * np.cross(centre, east)
        + math.sin(FACE_0_AZIMUTH) * east
    )
    vertex_angle = math.atan(2 * BASE_SPACING)
    edge_angle = math.atan(BASE_SPACING)
    vertex = math.cos(vertex_angle) * centre + math.sin(vertex_angle) * axis
    outward = math.sin(vertex_angle) * centre - math.cos(vertex_angle) * axis
    band_angles = (
        vertex_angle,
        vertex_angle + 2 * edge_angle,
        math.pi - vertex_angle - 2 * edge_angle,
        math.pi - vertex_angle,
    )
    result = []
    for band, polar_angle in enumerate(band_angles):
        for position in range(5):
            azimuth = math.tau * (position + band // 2 / 2) / 5
            radial = math.cos(azimuth) * outward + math.sin(azimuth) * np.cross(
                vertex, outward
            )
            normal = math.cos(polar_angle) * vertex + math.sin(polar_angle) * radial
            x_axis = (
                math.sin(polar_angle) * vertex - math.cos(polar_angle) * radial
            ) * (-1) ** band
            result.append(Face(normal, x_axis, np.cross(normal, x_axis)))
    return tuple(result)


@cache
def base_cells() -> tuple[BaseCell, ...]:
    """Return the 122 base cells, numbered from north to south."""
    cells = [
        BaseCell(face.point(*coords), face_index, coords == _CORNER)
        for face_index, face in enumerate(faces())
        for coords in _INNER_CELLS
        + _RIM_CELLS[face_index // 5]
        + ((_CORNER,) if face_index in _POLAR_PENTAGON_FACES else ())
    ]
    return tuple(sorted(cells, key=lambda cell: -cell.centre[2]))


def base_cell_at(face_index: int, a: int, b: int) -> tuple[int, list[int]]:
    """Return the base cell number at a face's lattice point and, for each leading direction, the
    number of 60-degree rotations from this face's frame to that of the cell's home face.
    """
    face = faces()[face_index]
    cell_index = int(np.argmax(_base_centres() @ face.point(a, b)))
    cell = base_cells()[cell_index]
    home = faces()[cell.home_face]
    inward = (-a / 2, -b / 2)
    if cell.is_pentagon and inward in UNIT_STEPS:
        sector = round(
            _counterclockwise_angle(home.centre, face.centre, cell.centre)
            / math.tau
            * 5
        )
        sector_offsets = [
            (direction - UNIT_STEPS.index(inward) + 3) % 6 - 3 for direction in range(6)
        ]
        return cell_index, [
            (_PENTAGON_SECTORS[(sector + sector_offsets[d]) % 5] - d) % 6
            for d in range(6)
        ]
    # When two faces are unfolded along their shared edge, their axes differ by a multiple of 60 degrees.
    bisector = face.centre + home.centre
    unfolded = face.x_axis - bisector * (face.x_axis @ home.centre) / (
        bisector @ home.centre
    )
    return (
        cell_index,
        [
            round(
                _counterclockwise_angle(home.x_axis, unfolded, home.centre)
                / math.tau
                * 6
            )
            % 6
        ]
        * 6,
    )


@cache
def _base_centres() -> np.ndarray:
    return np.array([cell.centre for cell in base_cells()])


def _counterclockwise_angle(
    start: np.ndarray, end: np.ndarray, axis: np.ndarray
) -> float:
    """Return the counter-clockwise angle from ``start`` to ``end`` about ``axis``, viewed from outside."""
    return math.atan2(
        np.cross(start, end) @ axis, start @ end - (start @ axis) * (end @ axis)
    )
