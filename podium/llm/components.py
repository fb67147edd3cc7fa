"""Connected components of a large graph, as DataFrame joins.

Alternating stars: every node hooks its larger neighbours to its smallest one, then its
smaller neighbours likewise, until each component is a star around its smallest id. Hubs
only ever contribute their minimum, which is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from podium.session import written



def _star(pairs: DataFrame, node: str, other: str) -> DataFrame:
    """Each (node, other) pair with the smallest other of its node."""
    low = pairs.groupBy(F.col(node).alias("_node")).agg(F.min(other).alias("low"))
    return pairs.join(low, F.col(node) == F.col("_node")).drop("_node")


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node with a link to another one; the component
    is the smallest node that can be reached. Links with a NULL end are ignored."""
    pairs = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct(),
        "links",
    )
    state = _fingerprint(pairs)
    while state[0]:
        both = pairs.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
            pairs.select(F.col("small").alias("node"), F.col("big").alias("other"))
        )
        large = (
            _star(both, "node", "other")
            .where("other > node")
            .select(F.col("other").alias("big"), F.least("node", "low").alias("small"))
            .distinct()
        )
        hooked = _star(large, "big", "small")
        pairs = written(
            hooked.select(F.explode(F.array(
                F.struct("big", F.col("low").alias("small")), F.struct(F.col("small").alias("big"), F.col("low").alias("small"))
            )).alias("p")).select("p.*").where("big != small").distinct(),
            "links",
        )
        state, before = _fingerprint(pairs), state
        if state == before:
            break
    nodes = pairs.select(F.explode(F.array(F.struct(F.col("big").alias("node"), F.col("small").alias("component")),
                                           F.struct(F.col("small").alias("node"), F.col("small").alias("component")))).alias("n"))
    return nodes.select("n.*").distinct()
