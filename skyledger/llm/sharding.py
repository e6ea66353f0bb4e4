"""Place rows on shards by a tree of regions, racks and shards with weights.

At each level a row draws a number for every child, an exponential variate
divided by the child's weight, and follows the smallest.  A child is chosen in
proportion to its weight.  When a weight changes, rows move only into or out
of the subtrees whose weights changed; all other draws stay as they were.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, functions as F


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 3, per_rack: int = 4) -> list[Shard]:
    """A tree of equal shards: full racks, full regions, then the next."""
    return [Shard(i // (racks * per_rack), i // per_rack, i) for i in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, as a region of its own: no other subtree changes its weight,
    so rows move into the new shard and nowhere else."""
    return [*tree, Shard(*(max(x[i] for x in tree) + 1 for i in range(3)), weight)]


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key.  Equal keys, null among them, share a shard."""
    children: dict[tuple, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for x in tree:
        if x.weight <= 0:
            raise ValueError("weights must be positive")
        for depth in range(3):
            children[(depth, x[depth - 1] if depth else -1)][x[depth]] += x.weight
    chosen = F.lit(-1)
    for depth in range(3):
        below = {parent: nodes for (d, parent), nodes in children.items() if d == depth}
        options = F.create_map(*(x for parent, nodes in below.items() for x in (
            F.lit(parent), F.array(*(F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in nodes.items())))))
        chosen = F.array_min(F.transform(options[chosen], _draws(key, depth)))["node"]
    return chosen


def _draws(key: Column, depth: int):
    return lambda child: F.struct((-F.log(_uniform(key, F.lit(depth), child["node"])) / child["weight"]).alias("draw"),
                                  child["node"].alias("node"))


def _uniform(*of: Column) -> Column:
    """A number between 0 and 1, both left out, from a hash."""
    return (F.shiftrightunsigned(F.xxhash64(*of), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
