"""Record linkage and fuzzy matching of variable names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.functions.text import normalize_text
from formgrid.keys import RECORD
from formgrid.operators.bounded import union_all
from formgrid.operators.components import connected_components, star_edges
from formgrid.operators.facts import active_attributes, active_records
from formgrid.operators.skew import lookup_join, with_group_aggregates
from formgrid.storage.scratch import stage

# Shorter names that differ in one character are usually different words.
MIN_MISSPELT_LENGTH = 5


def record_clusters(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Cluster active records linked by shared codes, identifiers or email addresses."""
    active = active_records(records)
    id_keys = active.unpivot(RECORD, ["code", "identifier"], "kind", "key").filter(
        F.col("key") != ""
    )
    email_keys = (
        lookup_join(persons, active.select(*RECORD), RECORD, "left_semi")
        .filter(F.col("email").contains("@"))
        .select(
            *RECORD, F.lit("email").alias("kind"), normalize_text("email").alias("key")
        )
        .distinct()
    )
    match_keys = id_keys.unionByName(email_keys).withColumnRenamed("record_id", "node")
    roots = connected_components(
        star_edges(match_keys, ["kind", "key"], ["source"]), ["source"]
    )

    roots = roots.withColumnsRenamed({"node": "record_id", "root": "cluster_id"})
    clustered = (
        active.select(*RECORD)
        .join(roots, RECORD, "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "record_id"))
    )
    cluster_keys = ["source", "cluster_id"]
    return with_group_aggregates(
        clustered, cluster_keys, ["record_id"], cluster_size=(F.sum, F.lit(1))
    )


def name_families(attributes: DataFrame) -> DataFrame:
    """Transitively cluster variable names that differ by case, surrounding spaces or one edit.

    Each cluster (``family``) is named after its most frequent member.
    """
    grouped = (
        active_attributes(attributes)
        .filter(F.isnotnull("variable"))
        .groupBy("variable")
    )
    names = grouped.agg(F.count("*").alias("n_rows")).withColumn(
        "node", normalize_text("variable")
    )
    names = stage(names, "names")
    candidates = (
        names.filter(F.length("node") >= MIN_MISSPELT_LENGTH).select("node").distinct()
    )
    roots = connected_components(one_edit_links(candidates))

    members = names.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    families = with_group_aggregates(
        members,
        ["root"],
        ["variable"],
        leader=(F.min, F.struct(-F.col("n_rows"), F.col("variable").alias("family"))),
        family_size=(F.sum, F.lit(1)),
    )
    return families.select("variable", "n_rows", "leader.family", "family_size")


def one_edit_links(words: DataFrame) -> DataFrame:
    """Return edges connecting distinct ``node`` strings one edit apart, without comparing pairs.

    Matching is exact and uses single-character deletions. A deletion that yields another word
    indicates an insertion. Two words that are equal after a deletion at the same position differ
    by a substitution.
    """
    pos = F.col("place")
    variant = F.concat(F.left("node", pos - 1), F.substr("node", pos + 1))
    deletions = words.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("node")))
    )
    deletions = deletions.withColumn("digest", F.sha2(variant, 256))
    word_hashes = words.select(
        F.col("node").alias("other"), F.sha2("node", 256).alias("digest")
    )
    insertions = lookup_join(deletions, word_hashes, ["digest"]).select("node", "other")
    return union_all([insertions, star_edges(deletions, ["place", "digest"])])
