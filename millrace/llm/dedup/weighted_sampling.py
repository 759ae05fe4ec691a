"""Weighted MinHash signatures using improved consistent weighted sampling (ICWS).

See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010). Two sets
produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from millrace.llm.common.arrays import mix64, slices_by_count

# A weighted set is an array of these records, sorted by ascending hash.
MEMBER_DTYPE = np.dtype([("hash", "<u8"), ("weight", "<f4")])

_POOL_BITS = 12
_MEMBER_BATCH_SIZE = 1024


class WeightedSampler:
    """Draws `bands * band_size` samples from a weighted set, deterministically across processes.

    A member's random values are looked up in three precomputed pools, each indexed by different
    bits of its hash. This is far cheaper than generating them.
    """

    def __init__(self, bands: int, band_size: int):
        self._bands = bands
        shape = (1 << _POOL_BITS, bands * band_size)
        rng = np.random.default_rng(0)
        self._rates = rng.gamma(2, size=shape).astype(np.float32)
        self._log_costs = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._phases = rng.random(shape, np.float32)

    def samples(self, members: np.ndarray) -> np.ndarray:
        """Return each sample as a hash of the selected member and its quantized log weight."""
        columns = np.arange(self._rates.shape[1])
        min_costs = np.full(len(columns), np.inf, np.float32)
        samples = np.zeros(len(columns), np.uint64)
        for chunk in slices_by_count(len(members), _MEMBER_BATCH_SIZE):
            hashes, weights = members["hash"][chunk], members["weight"][chunk]
            rates, log_costs, phases = (
                pool[(hashes >> pool_index * _POOL_BITS) % len(pool)]
                for pool_index, pool in enumerate(
                    [self._rates, self._log_costs, self._phases]
                )
            )
            steps = np.floor(np.log(weights)[:, None] / rates + phases)
            log_costs -= rates * (steps - phases + 1)
            selected = log_costs.argmin(axis=0)
            costs = log_costs[selected, columns]
            candidates = hashes[selected] + steps[selected, columns].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(costs < min_costs, candidates, samples)
            min_costs = np.minimum(costs, min_costs)
        return samples

    def band_keys(self, members: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        samples = self.samples(members)
        positional_hashes = mix64(
            mix64(samples) + np.arange(len(samples), dtype=np.uint64)
        )
        return positional_hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)
