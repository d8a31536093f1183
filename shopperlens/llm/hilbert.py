"""Hilbert curve index as a column expression.

A state machine traverses the curve from the coarsest level down, following Hamilton, "Compact Hilbert Indices" (2006).
Each state encodes the corner at which the curve enters a hypercube and the axis along which it exits.
"""

import json
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopperlens.llm.frames import let

_MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Column, dimensions: int, bits: int) -> Column:
    """Return the Hilbert index of a grid cell, given as an array of `dimensions` integers below `2 ** bits`.

    Cells with consecutive indices are adjacent, so an index range covers a compact region.
    """
    if not 1 <= dimensions <= _MAX_DIMENSIONS or not 1 <= dimensions * bits <= 63:
        raise ValueError(
            f"A curve has 1 to {_MAX_DIMENSIONS} dimensions and 1 to 63 bits in all."
        )
    num_corners = 2**dimensions
    transitions = F.from_json(
        F.lit(json.dumps(_build_transition_table(dimensions))), "array<int>"
    )

    def make_accumulator(state: Column, index: Column) -> Column:
        return F.struct(state.alias("state"), index.alias("index"))

    def encode_cell(cell: Column) -> Column:
        def apply_transition(acc: Column, level: Column) -> Column:
            corner = sum(
                F.getbit(cell[axis], level) * 2**axis for axis in range(dimensions)
            )
            return let(
                transitions[acc.state + corner],
                lambda x: make_accumulator(
                    x - x % num_corners, acc["index"] * num_corners + x % num_corners
                ),
            )

        levels = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.aggregate(
            levels, make_accumulator(F.lit(0), F.lit(0).cast("long")), apply_transition
        )["index"]

    return let(coordinates, encode_cell)


def _build_transition_table(dimensions: int) -> list[int]:
    """Map each (state, corner) to the next state's table offset plus the corner's rank in traversal order."""
    num_corners = 2**dimensions
    rank_by_gray_code = {_gray_code(rank): rank for rank in range(num_corners)}

    def rotate_left(bits: int, shift: int) -> int:
        shift %= dimensions
        return (bits << shift | bits >> (dimensions - shift)) % num_corners

    transitions = []
    for entry, axis, corner in product(
        range(num_corners), range(dimensions), range(num_corners)
    ):
        rank = rank_by_gray_code[rotate_left(corner ^ entry, -axis - 1)]
        inner_entry, inner_axis = 0, 0
        if rank:
            odd = (rank - 1) | 1
            inner_entry = _gray_code(odd - 1)
            inner_axis = (_gray_code(odd) ^ _gray_code(odd + 1)).bit_length() - 1
        next_state = (entry ^ rotate_left(inner_entry, axis + 1)) * dimensions + (
            axis + inner_axis + 1
        ) % dimensions
        transitions.append(next_state * num_corners + rank)
    return transitions


def _gray_code(number: int) -> int:
    return number ^ number >> 1
