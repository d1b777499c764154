"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links`` (``a, b``): the smallest node that it is linked with.

    Every round, a node takes the smallest group among its neighbours, and then that group's
    own group, so paths shorten by half. Labels are written each round; only the number of
    changes reaches the driver. Links with a NULL are left out.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("group")), "groups")
    while True:
        near = (links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("group").alias("near")))
        hooked = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.col("group").alias("before"), F.least("group", "near").alias("group")))
        hooked = stored(hooked, "groups")
        further = hooked.select(F.col("node").alias("root"), F.col("group").alias("next"))
        jumped = stored(hooked.join(further, hooked["group"] == further["root"])
                        .select("node", "before", F.least("group", "next").alias("group")), "groups")
        labels = jumped.select("node", "group")
        if jumped.where("`group` != before").isEmpty():
            return labels
