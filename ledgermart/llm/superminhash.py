"""Batched SuperMinHash signatures (Ertl, 2017) and their LSH band hashes.

Each element draws its own random permutation of the signature slots and generates a candidate value
between j and j + 1 for the j-th slot. This keeps one element from holding the minimum in many slots
by chance, which lowers the variance, and lets a set stop early once all of its slots are filled.
"""

import numpy as np

from ledgermart.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, assign_buckets

_EMPTY_SLOT = np.uint64(2**64 - 1)


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return `length` values per set; two signatures' match rate estimates Jaccard similarity."""
    signatures = np.full((len(sizes), length), _EMPTY_SLOT)
    set_ids = parent_indices(sizes)
    unfinished = sizes > 0
    for rank, salt in enumerate(np.arange(length, dtype=np.uint64) * GOLDEN_RATIO_64):
        # Advance each element's Fisher-Yates shuffle of the slots by one step.
        hashes = mix64(elements + salt)
        slots = swap_indices = rank + assign_buckets(hashes, length - rank)
        if rank:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        candidates = (hashes & np.uint64(2**32 - 1)) | np.uint64(rank << 32)
        np.minimum.at(signatures.ravel(), set_ids * length + slots, candidates)

        unfinished[unfinished] = (
            signatures[unfinished].max(axis=1, initial=0) == _EMPTY_SLOT
        )
        active = np.flatnonzero(unfinished[set_ids])
        if not len(active):
            break
        if rank:
            offsets = offsets[active]
        else:
            # Large sets finish in the first round, so permutations are only stored for small ones.
            offsets = np.arange(len(active)) * length
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length)), len(active)
            )
            permutations[offsets + swap_indices[active]] = 0
        elements = elements[active]
        set_ids = set_ids[active]
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized bands and hash each band, salted with its index."""
    hashes = np.tile(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64, (len(signatures), 1)
    )
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        hashes = mix64(hashes + values)
    return hashes
