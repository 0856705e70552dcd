"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import ensure_checkpoint_dir


def _lowest(links: DataFrame, joined: DataFrame) -> DataFrame:
    """Point `joined`'s far ends at the lowest node next to their near end.

    The lowest nodes are stored before the join, so that a node with very many links has its rows
    split over tasks.
    """
    low = links.groupBy("near").agg(F.min("far").alias("low")).checkpoint()
    return joined.join(low, "near")


def _settled(down: DataFrame) -> bool:
    """Whether every node has one link to a node that has none."""
    ends = down.select(F.col("near").alias("node"), F.lit(1).alias("above")).union(down.select("far", F.lit(0)))
    links, roots = F.sum("above"), F.min("above")
    return ends.groupBy("node").agg(links.alias("links"), roots.alias("root")).where("links > 1 or links = 1 and root = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node reaches: (node, component).

    `links` has two columns of one sortable type; each row joins two nodes. Direction, repeats and
    self-links don't matter, and rows with a null are left out. Large-star and small-star steps
    alternate: every node's links move to the lowest node around it until only stars are left,
    after about log(n) rounds. Each round goes to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.dropna().where(F.col(a) != F.col(b))
    down = pairs.select(F.greatest(a, b).alias("near"), F.least(a, b).alias("far")).distinct().checkpoint()
    while not _settled(down):
        both = down.union(down.select("far", "near"))
        large = (_lowest(both, down.select(F.col("far").alias("near"), F.col("near").alias("far")))
                 .select(F.col("far").alias("near"), F.least("low", "near").alias("far")).distinct().checkpoint())
        small = _lowest(large, large)
        moved = F.explode(F.array(F.struct(F.col("far").alias("near"), F.col("low").alias("far")),
                                  F.struct("near", F.col("low").alias("far"))))
        down = small.select(moved.alias("link")).select("link.*").where("near != far").distinct().checkpoint()
    return (down.select(F.col("near").alias("node"), F.col("far").alias("component"))
            .union(down.select("far", "far").distinct()))
