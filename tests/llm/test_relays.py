from collections import Counter

import numpy as np
import pytest

from millrace.llm.common.relays import FAN_OUT, compute_hop_strides, route_next_hop


@pytest.mark.parametrize(
    ("destinations", "fan_out"), [(1, 2), (7, 7), (8, 7), (64, 4), (150, 6)]
)
def test_routing_reaches_all_destinations_with_bounded_fan_out_and_load(
    destinations, fan_out
):
    current_nodes, target_nodes = np.divmod(np.arange(destinations**2), destinations)
    for stride in compute_hop_strides(destinations, fan_out):
        next_hops = route_next_hop(target_nodes, current_nodes, stride)
        assert (
            max(
                Counter(
                    sender for sender, _ in set(zip(current_nodes, next_hops))
                ).values()
            )
            <= fan_out
        )
        assert np.bincount(next_hops).max() <= 2 * destinations
        current_nodes = next_hops
    assert np.array_equal(current_nodes, target_nodes)


def test_hop_count_grows_logarithmically_with_destinations():
    sizes = [FAN_OUT, FAN_OUT + 1, FAN_OUT**2, FAN_OUT**2 + 1]
    assert [len(compute_hop_strides(size, FAN_OUT)) for size in sizes] == [1, 2, 2, 3]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        compute_hop_strides(5, 1)
