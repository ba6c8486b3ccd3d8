"""Hilbert curve indexing, which maps 2D points to a locality-preserving sort order."""

from collections.abc import Iterable
from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits per coordinate, and bits of each coordinate processed per table lookup.
CURVE_BITS, _STEP_BITS = 12, 4


def hilbert_index(x: Column, y: Column) -> Column:
    """Return the Hilbert index of a point. Both coordinates are ints of ``CURVE_BITS`` bits."""
    transitions = constant_array(_hilbert_transitions(), "int")
    grid_size = 2**_STEP_BITS
    index = orientation = F.lit(0)
    for shift in reversed(range(0, CURVE_BITS, _STEP_BITS)):
        cell_x, cell_y = (F.shiftright(coord, shift) % grid_size for coord in (x, y))
        entry = F.get(
            transitions, (orientation * grid_size + cell_x) * grid_size + cell_y
        )
        index = index * grid_size**2 + F.shiftright(entry, 2)
        orientation = entry % 4
    return index


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build a large numeric array from one literal. ``lit`` would make a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


@cache
def _hilbert_transitions() -> list[int]:
    """Build the lookup table from (orientation, x, y) to 4 * cell index + next orientation."""
    transitions, coords = [], range(2**_STEP_BITS)
    for swapped, mirrored, cell_x, cell_y in product((0, 1), (0, 1), coords, coords):
        cell_index = 0
        for shift in reversed(range(_STEP_BITS)):
            x_bit, y_bit = (coord >> shift & 1 ^ mirrored for coord in (cell_x, cell_y))
            x_bit, y_bit = (y_bit, x_bit) if swapped else (x_bit, y_bit)
            cell_index = 4 * cell_index + (3 * x_bit ^ y_bit)
            if not y_bit:
                swapped, mirrored = swapped ^ 1, mirrored ^ x_bit
        transitions.append(4 * cell_index + 2 * swapped + mirrored)
    return transitions
