"""Deterministic pseudo-random sampling based on a hash of a key, a seed and a salt.

Unlike ``F.rand``, the values do not depend on partitioning and stay the same when a task is
retried after executor loss.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Sample uniformly from [0, 1). Samples with different salts are independent."""
    hash_value = F.xxhash64(F.lit(f"{seed}|{salt}"), key)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def normal(key: Column, seed: int, salt: str, stddev: float) -> Column:
    """Sample from a zero-mean normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log1p(-uniform(key, seed, f"{salt} radius")))
    return stddev * radius * F.cos(2 * math.pi * uniform(key, seed, f"{salt} angle"))


def weighted_choice(sample: Column, probabilities: Mapping[object, float]) -> Column:
    """Map a uniform ``sample`` in [0, 1) to an option by cumulative probability."""
    *leading_options, last_option = probabilities
    cumulative_prob, branches = 0.0, []
    for option in leading_options:
        cumulative_prob += probabilities[option]
        branches.append(F.when(sample < cumulative_prob, option))
    return F.coalesce(*branches, F.lit(last_option))
