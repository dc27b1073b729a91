"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one type, ``a`` and ``b``; direction, repeats
    and self-links do not matter, and a link with a null end is ignored. Returns ``node`` and ``root`` for
    every node with a link to another one; no links give no rows.

    Each round takes the smallest root among the neighbours and then the root
    of that root, so the distance covered doubles and a chain of n nodes needs
    about log n rounds. Neighbours are reduced by a partial minimum before the
    shuffle, so a node with very many links is spread over the map tasks.
    Every round's table is stored, which keeps plans short and survives lost
    executors.
    """
    ends = links.where("a <> b")
    both = stored(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(
        both.groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("root"), F.lit(True).alias("moved")),
        "roots",
    )
    while not roots.where("moved").isEmpty():
        heard = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("heard"))
        )
        nearer = roots.join(heard, "node").select(
            "node", F.col("root").alias("was"), F.least("root", "heard").alias("root")
        )
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = stored(
            nearer.join(further, "root").select(
                "node",
                F.least("root", "next").alias("root"),
                (F.least("root", "next") < F.col("was")).alias("moved"),
            ),
            "roots",
        )
    return roots.select("node", "root")
