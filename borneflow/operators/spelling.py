"""Clusters of names that differ by one typing slip.

No pair of names is compared. Names that differ in one character at the same
place are equal without it, so all of them are linked to what is left; names
with two neighbours swapped are equal with the two in order; and a name that
lacks one character of another is found among the other's shortened forms. The
links grow with the length of the names, however many are alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.text import name_key
from borneflow.operators.graph import connected_components


def slip_links(names: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct texts of column ``name``
    and what they share. A name ``x`` is the node ``n:x``."""
    at, size = F.col("at"), F.length("name")
    before, own, after = F.substring("name", F.lit(1), at - 1), F.substring("name", at, F.lit(1)), F.substring("name", at + 1, size)
    next_, rest = F.substring("name", at + 1, F.lit(1)), F.substring("name", at + 2, size)
    node = F.concat(F.lit("n:"), "name")
    places = names.where(size > 0).select("name", F.explode(F.sequence(F.lit(1), size)).alias("at"))
    shorter = F.concat(before, after)
    shared = places.select(
        node.alias("src"),
        F.explode(
            F.array(
                F.concat(F.lit("replaced:"), at, F.lit(":"), shorter),
                F.when(at < size, F.concat(F.lit("swapped:"), at, F.lit(":"), before, F.least(own, next_), F.greatest(own, next_), rest)),
            )
        ).alias("dst"),
    ).where("dst is not null")
    several = shared.groupBy("dst").count().where("count > 1").select("dst")
    missing = places.select(node.alias("src"), shorter.alias("short")).distinct()
    found = missing.join(names.select(F.col("name").alias("short")), "short").select("src", F.concat(F.lit("n:"), "short").alias("dst"))
    return shared.join(several, "dst").select("src", "dst").unionByName(found)


def commune_spelling_clusters(points: DataFrame, communes: DataFrame) -> DataFrame:
    """Commune names that one inserted, deleted or replaced character, or two
    swapped neighbours, turn into another, clustered over all such links.

    ``main_name`` is the cluster's name with most rows (ties: the smaller
    text), ``n_rows`` the rows with that name, and ``is_known`` whether the
    commune reference has it. Names are compared without case, accents and
    surplus spaces; those without any link are left out."""
    names = (
        points.select(name_key("consolidated_commune").alias("name")).where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    labels = connected_components(slip_links(names.select("name"))).where(F.col("node").startswith("n:"))
    linked = labels.select(F.expr("substring(node, 3)").alias("name"), "component").join(names, "name")
    main = linked.groupBy("component").agg(F.min(F.struct(-F.col("n_rows"), "name")).getField("name").alias("main_name"))
    known = communes.select(name_key("nom_commune").alias("name")).distinct().withColumn("is_known", F.lit(True))
    return (
        linked.join(main, "component")
        .join(known, "name", "left")
        .select(F.col("name").alias("name_key"), "main_name", "n_rows", F.coalesce("is_known", F.lit(False)).alias("is_known"))
    )
