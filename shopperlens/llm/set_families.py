"""Delta encoding of similar sets as one pivot set plus each member's differences from it.

The intersection size of two members is derived from that of their pivots and their few deltas, so comparing a family
of near duplicates costs little more than comparing one set.
"""

from typing import NamedTuple

import numpy as np

from shopperlens.llm import arrays

_COLUMNS_PER_PRODUCT = 2048


class SetFamily(NamedTuple):
    """Delta-encoded sets: member `member[i]` adds or removes element `changed[change[i]]` relative to the pivot."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changed: np.ndarray
    signs: np.ndarray
    member: np.ndarray
    change: np.ndarray

    def packed(self) -> list[bytes]:
        """Serialize the family as an `array<binary>` column value."""
        return [field.astype("<i8").tobytes() for field in self]

    def corrections(self, sorted_set: np.ndarray) -> np.ndarray:
        """Return each member's intersection size with `sorted_set`, minus that of the pivot."""
        contributions = self.signs * arrays.find_in_sorted(sorted_set, self.changed)[0]
        return np.bincount(self.member, contributions[self.change], len(self.ids))

    def differences(self, change_indices: np.ndarray) -> np.ndarray:
        """Build a member-by-change matrix for the given changes: 1 for an added element, -1 for a removed one."""
        is_selected, columns = arrays.find_in_sorted(change_indices, self.change)
        matrix = np.zeros((len(self.ids), len(change_indices)), np.float32)
        matrix[self.member[is_selected], columns] = self.signs[self.change[is_selected]]
        return matrix


def unpack_family(buffers: list[bytes]) -> SetFamily:
    """Deserialize the output of `SetFamily.packed`."""
    return SetFamily(*(np.frombuffer(buffer, "<i8") for buffer in buffers))


def build_family(
    ids: np.ndarray, copies: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]
) -> SetFamily:
    """Delta-encode sets against their medoid, the member that differs least from all others."""
    offsets = arrays.sizes_to_offsets([len(elements) for elements in sets])
    elements, codes, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    pivot_index = arrays.list_sums(2 * frequencies[codes] - len(sets), offsets).argmax()
    encoded_sets = np.split(codes, offsets[1:-1])
    deltas = [
        np.setxor1d(encoded_set, encoded_sets[pivot_index], assume_unique=True)
        for encoded_set in encoded_sets
    ]
    changed_codes, change_indices = np.unique(
        np.concatenate(deltas), return_inverse=True
    )

    pivot = np.sort(sets[pivot_index])
    signs = np.where(arrays.find_in_sorted(pivot, elements[changed_codes])[0], -1, 1)
    member_indices = np.repeat(np.arange(len(sets)), [len(delta) for delta in deltas])
    return SetFamily(
        ids,
        copies,
        sizes,
        pivot,
        elements[changed_codes],
        signs,
        member_indices,
        change_indices,
    )


def pairwise_intersection_sizes(left: SetFamily, right: SetFamily) -> np.ndarray:
    """Compute the exact intersection size of every member of `left` with every member of `right`."""
    pivot_overlap = arrays.find_in_sorted(left.pivot, right.pivot)[0].sum()
    sizes = (
        np.add.outer(
            left.corrections(right.pivot), right.corrections(left.pivot), dtype=float
        )
        + pivot_overlap
    )
    in_both, left_changes = arrays.find_in_sorted(left.changed, right.changed)
    right_changes = np.flatnonzero(in_both)
    for start in range(0, len(left_changes), _COLUMNS_PER_PRODUCT):
        chunk = slice(start, start + _COLUMNS_PER_PRODUCT)
        sizes += (
            left.differences(left_changes[chunk])
            @ right.differences(right_changes[chunk]).T
        )
    return sizes.astype(np.int64)
