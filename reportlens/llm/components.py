"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlens.session import write_table


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` for every end of a link; ends that are connected share a root.

    ``links`` has the columns ``a`` and ``b``.  In each round a node takes the
    smallest root among its neighbours', then its root's root, until no root
    changes; long chains shorten by half a round.  Each round is written below
    ``folder``, so a lost executor costs one round at most.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    near = write_table(both, f"{folder}/neighbours")
    roots = write_table(
        near.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), f"{folder}/0"
    )
    changed, turn = not near.isEmpty(), 0
    while changed:
        turn += 1
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        nearest = near.join(of_b, "b").groupBy("a").agg(F.min("root_b").alias("near_root"))
        joined = write_table(
            roots.join(nearest, F.col("node") == F.col("a")).select(
                "node", F.col("root").alias("old"), F.least("root", "near_root").alias("root")
            ),
            f"{folder}/{turn}-near",
        )
        above = joined.select(F.col("node").alias("above"), F.col("root").alias("root_above"))
        jumped = write_table(
            joined.join(above, F.col("root") == F.col("above")).select("node", "old", F.col("root_above").alias("root")),
            f"{folder}/{turn}",
        )
        changed = not jumped.filter("old != root").isEmpty()
        roots = jumped.drop("old")
    return roots
