"""PartEnum signature generation. Similar sets are guaranteed to share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Sets are grouped
into size bands, and a pair is compared in the band of its smaller set. That size bounds the Hamming
distance k of a similar pair. Each band hashes the feature domain into more than k / 2 partitions,
so in at least one partition the pair differs by at most one feature. Each partition has three
cells, and each two-cell subset produces a signature: a hash of the set's features in those cells.
The subset that excludes the differing feature has the same signature for both sets.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit, shiftright

from tradehouse.llm.batches import sizes_to_offsets, splitmix64, concat_ranges

CELLS = 3

#: One signature of the set identified by ``tag``.
ENTRY_DTYPE = np.dtype([("signature", "<i8"), ("tag", "<i8")])

_BAND_SHIFT = 57


class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``.

    Each signature encodes its band and partition: the high bits hold the band, and the signature
    modulo the band's partition count is the partition index.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")
        self.percent = percent
        # Bands are wide enough that any smaller similar set is in the same or the previous band.
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(
                    upper_bounds[-1] * 100 // percent,
                    upper_bounds[-1] * 3 // 2,
                    upper_bounds[-1] + 1,
                )
            )
        self.band_tops = np.array(upper_bounds)
        # Extra partitions allow a set's high-frequency signatures to be dropped.
        self.partitions = self._max_distance(self.band_tops) * 5 // 8 + 3

    def entries(
        self, features: np.ndarray, bounds: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Return all signatures of the sets delimited by ``bounds`` in ``features`` (64-bit hashes)."""
        sizes = np.diff(bounds)
        max_band = np.searchsorted(self.band_tops, sizes)
        min_band = np.searchsorted(self.band_tops, -(-sizes * self.percent // 100))
        set_ids = np.repeat(np.arange(len(sizes)), max_band - min_band + 1)
        bands = concat_ranges(min_band, max_band - min_band + 1)
        can_differ = (
            self._max_distance(np.minimum(sizes[set_ids], self.band_tops[bands])) > 0
        )
        set_ids = set_ids[can_differ]
        bands = bands[can_differ]

        sizes = sizes[set_ids]
        partitions = self.partitions[bands]
        members = features[concat_ranges(bounds[set_ids], sizes)]
        cell_bounds = sizes_to_offsets(CELLS * partitions)
        cell_idx = (members >> 32).view(np.int64) * np.repeat(
            CELLS * partitions, sizes
        ) >> 32
        cell_sums = np.zeros(cell_bounds[-1], np.uint64)
        np.add.at(cell_sums, cell_idx + np.repeat(cell_bounds[:-1], sizes), members)
        cell_sums = cell_sums.reshape(-1, CELLS)
        subset_sums = (cell_sums.sum(axis=1, keepdims=True) - cell_sums).ravel()

        set_band_idx = np.repeat(np.arange(len(set_ids)), CELLS * partitions)
        subset_idx = np.arange(len(set_band_idx)) - cell_bounds[set_band_idx]
        band_prefix = bands[set_band_idx] << _BAND_SHIFT
        partitions = partitions[set_band_idx]
        hashes = splitmix64(
            subset_sums + splitmix64((band_prefix + subset_idx).view(np.uint64))
        )
        # Keep hashes away from the band boundaries, so encoding the partition cannot change the band.
        hashes = band_prefix + 2**32 + (hashes >> 65 - _BAND_SHIFT).view(np.int64)
        entries = np.empty(len(set_band_idx), ENTRY_DTYPE)
        entries["signature"] = hashes - hashes % partitions + subset_idx // CELLS
        entries["tag"] = tags[set_ids][set_band_idx]
        return entries

    def describe(self, signature: Column, size: Column) -> dict[str, Column]:
        """Return a signature's ``band`` and ``part``, and the minimum match score ``needed``.

        A set of ``size`` reaches at least that score with any similar set in the band. A partition
        differs by at least two features if none of its signatures match, and by at least one unless
        all do. Each partition therefore scores one point for its first match and one for its last.
        """
        band = shiftright(signature, _BAND_SHIFT).cast("int")
        partitions, upper_bound = (
            lit(lookup.tolist())[band] for lookup in (self.partitions, self.band_tops)
        )
        max_distance = floor(
            least(size, upper_bound) * (100 - self.percent) / self.percent
        )
        min_score = 2 * partitions.cast("long") - max_distance
        return {"band": band, "part": signature % partitions, "needed": min_score}

    def _max_distance(self, smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - self.percent) // self.percent
