"""Connected components of listings linked by shared image URLs.

The graph is bipartite (listing - URL). A stock photo used by k listings ties each of them to
the least one, so it adds k links, not k * k pairs; a URL of one listing adds none. The links,
always from a listing to a lesser one, are then turned into stars, one for each component:

* each link moves on to the least listing that its end is linked to, which halves the
  remaining distance each round;
* a listing with several links keeps the one to the least listing, and the ends of the others
  are linked to that one instead. So there are never more links than at the start.

The loop ends when every listing has one link, to a listing that has none: the least of its
component. Links are stored after each step, so plans stay short however many rounds run. Joins
here are always sorted merges. Spark would judge the size of ids and URLs by their compressed
files and might send all of them through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.star import image_rows
from marketlens.session import run_folder
from marketlens.sources.sinks import publish_table, read_back


def min_label_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label each ``node`` of a bipartite edge list by the least node of its component.

    ``edges`` holds (node, via) pairs; two nodes are connected when they share a
    ``via`` value, directly or through a chain. Returns (node, label).
    """
    folder = run_folder(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        publish_table(df, os.path.join(folder, name))
        return read_back(df.sparkSession, os.path.join(folder, name), df.schema)

    e = stored(edges.select(F.col(node).alias("n"), F.col(via).alias("v")).dropna().distinct(), "edges")
    shared = e.groupBy("v").agg(F.min("n").alias("to"), F.max("n").alias("_last")).filter(F.col("to") < F.col("_last"))
    links = e.join(shared.hint("merge"), "v").filter(F.col("n") != F.col("to")).select("n", "to").distinct()
    links = stored(links, "links")
    while True:
        moved = stored(_move_on(links), "moved")
        least = _least_links(moved)
        rest = moved.join(least.hint("merge"), "n").filter(F.col("to") != F.col("least"))
        hooked = rest.select(F.col("to").alias("n"), F.col("least").alias("to"))
        # The links of the last round have been read; these take their place.
        links = stored(least.withColumnRenamed("least", "to").union(hooked).distinct(), "links")
        if _are_stars(links):
            break
    labels = e.select("n").distinct().join(links.hint("merge"), "n", "left")
    return labels.select(F.col("n").alias(node), F.coalesce("to", "n").alias("label"))


def _least_links(links: DataFrame) -> DataFrame:
    return links.groupBy("n").agg(F.min("to").alias("least"))


def _move_on(links: DataFrame) -> DataFrame:
    """Each link, ending at the least listing that its end is linked to, if there is one."""
    onward = _least_links(links).withColumnRenamed("n", "to")
    return links.join(onward.hint("merge"), "to", "left").select("n", F.coalesce("least", "to").alias("to")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every listing has one link, to a listing that has none."""
    tied = links.groupBy("n").agg(F.count(F.lit(1)).alias("_links"))
    ends = links.select(F.col("to").alias("n")).distinct().withColumn("_end", F.lit(True))
    open_ends = tied.join(ends.hint("merge"), "n", "left").filter("_links > 1 or _end")
    return open_ends.isEmpty()


def shared_image_listing_groups(stg: DataFrame) -> DataFrame:
    """Listings in groups of two or more connected through shared image URLs.

    Thumbnail and additional images count alike; NULL URLs never link; the main
    image does not count. ``group_id`` is the least item id of the group.
    """
    edges = (
        image_rows(stg, with_item=True)
        .filter(F.col("image_url").isNotNull())
        .select("item_id", "image_url")
    )
    labels = min_label_components(edges, "item_id", "image_url")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size >= 2")
    return labels.join(sizes.hint("merge"), "label").select("item_id", F.col("label").alias("group_id"), "group_size")
