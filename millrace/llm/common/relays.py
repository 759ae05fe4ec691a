"""Multi-hop shuffle routing that sends packed records to many partitions without tiny batches.

If every task sent a batch to every destination, the number of batches would grow quadratically
with the input, until each held a single record and no longer compressed. Instead, each task sends
to a bounded number of intermediate partitions, each of which re-batches its input for a narrower
range of destinations. An intermediate partition receives as much data as a final one, and the
route depends only on the source and the destination.
"""

from __future__ import annotations

import math

import numpy as np

# At about 8 MB of text per destination, one hop handles 32 GB and two hops handle 130 TB.
FAN_OUT = 4096


def compute_hop_strides(num_destinations: int, fan_out: int) -> list[int]:
    """Return each hop's stride: the number of adjacent destinations per batch. The last is 1."""
    if fan_out < 2:
        raise ValueError(f"a fan-out of {fan_out} reaches only one destination")
    num_hops = 1
    while fan_out**num_hops < num_destinations:
        num_hops += 1
    branching_factor = min(math.ceil(num_destinations ** (1 / num_hops)), fan_out)
    return [branching_factor**hop for hop in reversed(range(num_hops))]


def route_next_hop(
    destinations: np.ndarray, source_partition: int, stride: int
) -> np.ndarray:
    """Return each record's next-hop partition for the given stride, preserving order."""
    return destinations - destinations % stride + source_partition % stride
