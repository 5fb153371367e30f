"""The Hilbert curve as a column expression (Hamilton, "Compact Hilbert Indices", 2006)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 5


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates ``coords`` lie in [0, 2 ** bits).

    Points with consecutive indices are adjacent in the grid. Bits are processed from most to least
    significant. At each level, the current orientation and the corner containing the point
    determine the next digit of the index and the next orientation.
    """
    num_dims = len(coords)
    if not 1 <= num_dims <= MAX_DIMENSIONS or not 1 <= bits * num_dims <= 62:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 62 bits in all"
        )
    num_corners = 1 << num_dims
    transitions = F.expr(
        f"array({', '.join(map(str, _build_transition_table(num_dims)))})"
    )

    def advance_state(state: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(coord, level) * (1 << axis) for axis, coord in enumerate(coords)
        )
        packed = transitions[state["orientation"] * num_corners + corner]
        return _curve_state(
            state["index"] * num_corners + packed % num_corners,
            F.shiftright(packed, num_dims),
        )

    levels = F.sequence(F.lit(bits - 1), F.lit(0))
    initial_state = _curve_state(F.lit(0).cast("long"), F.lit(0))
    return F.aggregate(
        levels, initial_state, advance_state, lambda state: state["index"]
    )


def _curve_state(index: Column, orientation: Column) -> Column:
    return F.struct(index.alias("index"), orientation.alias("orientation"))


def _build_transition_table(num_dims: int) -> list[int]:
    """Map each orientation (entry corner, axis) and corner to a packed (next orientation, digit)."""
    num_corners = 1 << num_dims
    gray_codes = [digit ^ (digit >> 1) for digit in range(num_corners)]

    def rotate_left(value: int, shift: int) -> int:
        shift %= num_dims
        return (value << shift | value >> (num_dims - shift)) % num_corners

    transitions = []
    for entry, axis, corner in product(
        range(num_corners), range(num_dims), range(num_corners)
    ):
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        inner_entry = gray_codes[(digit - 1) & ~1] if digit else 0
        odd_digit = (digit - 1) | 1
        inner_axis = (odd_digit ^ (odd_digit + 1)).bit_length() - 1 if digit else 0
        next_entry = entry ^ rotate_left(inner_entry, axis + 1)
        transitions.append(
            (next_entry * num_dims + (axis + inner_axis + 1) % num_dims) * num_corners
            + digit
        )
    return transitions
