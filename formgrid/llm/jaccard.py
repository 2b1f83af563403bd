"""Exact Jaccard similarity join over word shingles, using adaptive prefix filtering.

Identical sets are first deduplicated into one *node*. Each node emits postings for the prefix chosen
by :mod:`formgrid.llm.shingles`, and a pair is verified only if its prefixes share as many tokens as
the shorter prefix extension requires. Each token's posting list is split into *bands* by set size,
and a posting probes only the bands where its remaining tokens could still meet the threshold.

Grouping does not need every edge. The highest-cost node of each neighbourhood is selected as its
*leader* and joined with all others first, at one match per posting. This connects near-duplicates in
linear time, and nodes within a band's largest component are never paired. The remaining nodes are
joined exhaustively, so no component is ever split.

Shingles are compared as 64-bit hashes: for texts of 10,000 words, a collision miscounts one shingle
in about one of 10^11 pairs.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.rows import rank_to_doc_id, stage_with_shuffle_cleanup
from formgrid.llm.shingles import ShinglingConfig, build_shingle_sets
from formgrid.operators.bounded import local_frame
from formgrid.operators.components import connected_components
from formgrid.operators.skew import fits_broadcast, lookup_join
from formgrid.session import get_shuffle_partitions
from formgrid.storage.scratch import stage_result

# Posting lists are joined in tiles of about this many postings per side.
TILE = 1024

# Run another leader round while the mean matches per posting exceed _CROWDED and the last round cut matches by at least 25%.
_CROWDED, _PROGRESS = 8, 0.75


class JaccardJoin(NamedTuple):
    """All similar pairs in a corpus, with pairs of exact duplicates left implicit."""

    links: DataFrame
    """``left_id``, ``right_id``, ``n_shared`` and ``n_union`` for each pair of similar representatives."""
    members: DataFrame
    """Each row's ``doc_id``, ``n_shingles`` and ``representative_id`` (smallest id with the same set)."""


def group_similar(
    docs: DataFrame, shingling: ShinglingConfig = ShinglingConfig()
) -> DataFrame:
    """Group near-duplicates and return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds the distinct
    shingles of ``shingle_words`` words in its full text; a shorter text forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, and each connected
    component is identified by its smallest id. Other input columns are ignored.

    A text that is null or has no words yields the empty set, which matches nothing. A component id
    is null only if all its document ids are null. Rows that share an id are compared like any
    others, and duplicate rows are preserved. An empty input returns no rows.
    """

    def build_groups() -> DataFrame:
        sets, nodes = _stage_sets_and_nodes(docs, shingling)
        edges = _find_spanning_edges(nodes, shingling.share)
        representatives = _add_component_representatives(
            nodes.select("node", "identity", "rank"), edges
        )
        return _label_documents(sets, representatives, "component_id")

    return stage_result(docs.sparkSession, build_groups, "similar")


def count_similar(
    docs: DataFrame, shingling: ShinglingConfig = ShinglingConfig()
) -> DataFrame:
    """Return the output of :func:`group_similar` plus ``n_links``, the number of other similar rows.

    Exact duplicates, including repeated rows, count as links but are never expanded into pairs.
    Every edge between distinct sets is verified, so this costs as much as :func:`join_similar`.
    """

    def build_counts() -> DataFrame:
        sets, nodes = _stage_sets_and_nodes(docs, shingling)
        edges = stage_with_shuffle_cleanup(
            _find_all_edges(nodes, shingling.share).select("node", "other"), "links"
        )
        copy_counts = nodes.select(F.col("node").alias("other"), "n_copies")
        neighbours = lookup_join(
            edges.union(edges.select("other", "node")), copy_counts, ["other"]
        )
        degrees = neighbours.groupBy("node").agg(F.sum("n_copies").alias("n_partners"))
        n_links = (F.coalesce("n_partners", F.lit(0)) + F.col("n_copies") - 1).alias(
            "n_links"
        )
        link_counts = nodes.join(degrees, "node", "left").select(
            "node", "identity", "rank", n_links
        )
        return _label_documents(
            sets,
            _add_component_representatives(link_counts, edges),
            "component_id",
            "n_links",
        )

    return stage_result(docs.sparkSession, build_counts, "similar")


def join_similar(
    docs: DataFrame, shingling: ShinglingConfig = ShinglingConfig()
) -> JaccardJoin:
    """Return all similar pairs of distinct sets, as defined by :func:`group_similar`, and their members.

    Pairs grow quadratically among near-duplicates, so use :func:`group_similar` for very large groups.
    """
    sets, nodes = _stage_sets_and_nodes(docs, shingling)
    edges = _find_all_edges(nodes, shingling.share).select(
        rank_to_doc_id(F.least("rank", "other_rank")).alias("left_id"),
        rank_to_doc_id(F.greatest("rank", "other_rank")).alias("right_id"),
        "n_shared",
        "n_union",
    )
    representatives = nodes.withColumnRenamed("rank", "first")
    return JaccardJoin(
        edges, _label_documents(sets, representatives, "representative_id")
    )


def _stage_sets_and_nodes(
    docs: DataFrame, shingling: ShinglingConfig
) -> tuple[DataFrame, DataFrame]:
    """Stage each row's shingle set, and a numbered node for each distinct set that may have a match."""
    sets = stage_with_shuffle_cleanup(build_shingle_sets(docs, shingling), "sets")
    set_columns = ["size", "tokens", "counts", "need", "cost"]
    first_values = (F.first(name, ignorenulls=True).alias(name) for name in set_columns)
    by_identity = sets.filter(F.isnotnull("identity")).groupBy("identity")
    distinct_sets = by_identity.agg(
        F.min("rank").alias("rank"), F.count("*").alias("n_copies"), *first_values
    )
    # Drop the tokens of a set whose prefix is shared only with its exact duplicates.
    tokens = F.when(F.array_max("counts") > F.col("n_copies"), F.col("tokens"))
    nodes = distinct_sets.withColumns(
        {"tokens": tokens, "node": F.monotonically_increasing_id()}
    )
    return sets, stage_with_shuffle_cleanup(nodes, "nodes")


def _add_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first``, the lowest document rank in each node's connected component."""
    node_components = _assign_components(nodes, connected_components(edges))
    representatives = node_components.groupBy("component").agg(
        F.min("rank").alias("first")
    )
    return stage_with_shuffle_cleanup(
        lookup_join(node_components, representatives, ["component"]), "components"
    )


def _label_documents(
    sets: DataFrame, representatives: DataFrame, name: str, *counts: str
) -> DataFrame:
    """Look up each row's representative and ``counts`` by ``identity``; if null, use its own id and zeros."""
    docs = sets.select("identity", "rank", "size")
    is_singleton = F.isnull("identity")
    matched = lookup_join(
        docs.filter(~is_singleton),
        representatives.select("identity", "first", *counts),
        ["identity"],
    )
    defaults = {"first": F.col("rank"), **dict.fromkeys(counts, F.lit(0))}
    return matched.unionByName(docs.filter(is_singleton).withColumns(defaults)).select(
        rank_to_doc_id("rank").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        rank_to_doc_id("first").alias(name),
        *counts,
    )


def _find_all_edges(nodes: DataFrame, share: Fraction) -> DataFrame:
    return _verified(
        _find_all_candidates(_add_bands(_build_prefix_postings(nodes, share), share)),
        nodes,
        share,
    )


def _find_spanning_edges(nodes: DataFrame, share: Fraction) -> DataFrame:
    """Find enough (``node``, ``other``) edges to produce the same components as the full join."""
    edges = local_frame(nodes.sparkSession, [], "node long, other long")
    postings = _build_prefix_postings(nodes, share)
    prev_n_matches = None
    while True:
        banded_postings = _add_bands(postings, share)
        n_postings, n_matches = banded_postings.agg(
            F.count("*"), F.sum("n_matches")
        ).first()
        if not n_matches:
            return edges
        if (
            prev_n_matches
            and not _CROWDED * n_postings < n_matches <= _PROGRESS * prev_n_matches
        ):
            return edges.union(
                _verified(_find_all_candidates(banded_postings), nodes, share).select(
                    *edges.columns
                )
            )

        leader_postings = stage_with_shuffle_cleanup(
            _select_leader_postings(banded_postings), "leaders"
        )
        new_edges = _verified(
            _find_leader_candidates(banded_postings, leader_postings), nodes, share
        ).select(*edges.columns)
        edges = stage_with_shuffle_cleanup(edges.union(new_edges), "links")
        prev_n_matches = n_matches
        remaining = banded_postings.select(*postings.columns).join(
            leader_postings.select("a.node"), "node", "left_anti"
        )
        postings = _assign_components(remaining, connected_components(edges))


def _assign_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _build_prefix_postings(nodes: DataFrame, share: Fraction) -> DataFrame:
    """Build a posting per prefix token shared with another set, with the token count ``after`` it.

    Matching a larger set requires a larger overlap, so only a shorter part of the prefix is ``indexed``.
    Postings of a frequent token are salted across ``n_pieces`` buckets.
    """
    node_columns = ["node", "size", "need", "cost"]
    frequency = F.col("count")
    prefix = F.slice("tokens", 1, F.size("counts")).alias("token")
    entries = F.posexplode(F.arrays_zip(prefix, F.col("counts").alias("count"))).alias(
        "at", "entry"
    )
    postings = nodes.select(
        *node_columns, "n_copies", F.size("tokens").alias("n"), entries
    ).select("*", "entry.*")
    n_remaining = F.col("n") - F.col("at") - 1
    n_salts = F.ceil(frequency / TILE)
    return postings.filter(frequency > F.col("n_copies")).select(
        "token",
        n_salts.alias("n_pieces"),
        F.pmod(F.xxhash64("node"), n_salts).alias("piece"),
        *node_columns,
        n_remaining.alias("after"),
        _meets_threshold(n_remaining + F.col("need"), 2 * F.col("size"), share).alias(
            "indexed"
        ),
        F.col("node").alias("component"),
    )


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    return df.withColumn("piece", salts).drop("n_pieces")


def _meets_threshold(overlap: Column, total_size: Column, share: Fraction) -> Column:
    """Check whether two sets with this overlap and total size meet the Jaccard threshold ``share``."""
    return (
        overlap.cast("long") * share.denominator
        >= (total_size - overlap) * share.numerator
    )


def _add_bands(postings: DataFrame, share: Fraction) -> DataFrame:
    """Keep the postings that can still match, adding the ``bands`` to probe and their ``n_matches``.

    A band has a set ``size`` and ``n`` indexed postings, ``n_main`` of them in its largest component, ``main``.
    """
    token_keys = ["token", "n_pieces"]
    indexed_size = F.when(F.col("indexed"), F.col("size")).alias("size")
    component_counts = postings.groupBy(*token_keys, indexed_size, "component").count()
    bands = component_counts.groupBy(*token_keys, "size").agg(
        F.sum("count").alias("n"),
        F.max(
            F.struct(F.col("count").alias("n_main"), F.col("component").alias("main"))
        ).alias("top"),
    )
    band = F.when(F.isnotnull("size"), F.struct("size", "n", "top.n_main", "top.main"))
    spans_components = (F.min("top.main") < F.max("top.main")) | F.bool_or(
        F.col("top.n_main") < F.col("n")
    )
    token_bands = bands.groupBy(*token_keys).agg(
        F.collect_list(band).alias("bands"), spans_components.alias("mixed")
    )

    def count_candidates(band: Column) -> Column:
        return band["n"] - F.when(
            band["main"] == F.col("component"), band["n_main"]
        ).otherwise(0)

    def can_match(band: Column) -> Column:
        max_overlap = F.least(F.col("after") + F.col("need"), band["size"])
        probe_size = F.col("size")
        is_feasible = (band["size"] <= probe_size) & _meets_threshold(
            max_overlap, band["size"] + probe_size, share
        )
        return is_feasible & (count_candidates(band) > 0)

    banded_postings = (
        postings.join(
            _replicate_per_salt(token_bands.filter("mixed").drop("mixed")),
            ["token", "piece"],
        )
        .withColumn("bands", F.filter("bands", can_match))
        .withColumn(
            "n_matches",
            F.aggregate("bands", F.lit(0.0), lambda acc, x: acc + count_candidates(x)),
        )
    )
    return stage_with_shuffle_cleanup(banded_postings, "postings").filter(
        F.col("indexed") | (F.col("n_matches") > 0)
    )


def _side() -> Column:
    return F.struct("cost", "node", "size", "need", "after", "component")


def _find_all_candidates(banded_postings: DataFrame) -> DataFrame:
    """Pair each band's indexed postings ``a`` with probing postings ``b`` from sets at least as large.

    Each band is split into two blocks. The ``inside`` block holds its largest component and is probed only by other components.
    """
    band = F.col("band")
    block_keys = ["token", "size", "inside"]
    inside_flags = F.array(
        F.when(band["n"] > band["n_main"], False),
        F.when(band["main"] != F.col("component"), True),
    )
    probes = (
        banded_postings.withColumn("band", F.explode("bands"))
        .withColumn("inside", F.explode(F.array_compact(inside_flags)))
        .select("token", "n_pieces", "inside", "band.*", _side().alias("b"))
    )
    n_indexed = F.when(F.col("inside"), F.col("n_main")).otherwise(
        F.col("n") - F.col("n_main")
    )
    block_sizes = probes.groupBy(
        *block_keys, "n_pieces", "main", n_indexed.alias("n_a")
    )
    block_sizes = stage_with_shuffle_cleanup(
        _replicate_per_salt(block_sizes.agg(F.count("*").alias("n_b"))), "lanes"
    )

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_tiles, n_other_tiles = (
            F.ceil(F.col(f"n_{name}") / TILE) for name in (side, other_side)
        )
        tile = F.pmod(F.xxhash64(f"{side}.node"), n_tiles).alias(f"of_{side}")
        other_tiles = F.explode(F.sequence(F.lit(0), n_other_tiles - 1)).alias(
            f"of_{other_side}"
        )
        # This join multiplies rows, so its partitions must not be coalesced based on input size.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return df.select(*block_keys, tile, other_tiles, side).repartition(
            n_partitions, *block_keys, "of_a", "of_b"
        )

    index = banded_postings.filter("indexed").select(
        "token", "size", "piece", _side().alias("a")
    )
    index = index.join(block_sizes, ["token", "size", "piece"])
    index = index.filter(F.col("inside") == (F.col("a.component") == F.col("main")))
    probes = probes.select(
        *block_keys, F.pmod(F.xxhash64("b.node"), "n_pieces").alias("piece"), "b"
    )
    probes = probes.join(block_sizes, [*block_keys, "piece"])
    matches = partition_by_tile(index, "a", "b").join(
        partition_by_tile(probes, "b", "a"), [*block_keys, "of_a", "of_b"]
    )
    return matches.filter(F.struct("a.size", "a.node") < F.struct("b.size", "b.node"))


def _select_leader_postings(banded_postings: DataFrame) -> DataFrame:
    """Select postings ``a`` of nodes with the highest cost in all their posting lists, at most one per list."""
    top_postings = banded_postings.groupBy("token", "n_pieces").agg(
        F.max(_side()).alias("a")
    )
    posting_counts, top_counts = (
        df.groupBy("node").count()
        for df in (banded_postings, top_postings.select("a.node"))
    )
    leaders = posting_counts.join(top_counts, ["node", "count"])
    return top_postings.join(leaders, F.col("a.node") == F.col("node"), "left_semi")


def _find_leader_candidates(
    banded_postings: DataFrame, leader_postings: DataFrame
) -> DataFrame:
    probes = banded_postings.select("token", "piece", _side().alias("b"))
    return probes.join(_replicate_per_salt(leader_postings), ["token", "piece"])


def _verified(matches: DataFrame, nodes: DataFrame, share: Fraction) -> DataFrame:
    """Apply size, positional and count filters, then keep the pairs that meet the exact Jaccard threshold."""
    min_matches = F.least("a.need", "b.need")
    total_size = F.col("a.size") + F.col("b.size")
    is_candidate = (
        (F.col("a.component") != F.col("b.component"))
        & _meets_threshold(F.least("a.size", "b.size"), total_size, share)
        & _meets_threshold(
            F.least("a.after", "b.after") + min_matches, total_size, share
        )
    )
    pairs = matches.filter(is_candidate).select(
        "b.node", F.col("a.node").alias("other"), min_matches.alias("need")
    )
    pair_counts = (
        pairs.groupBy(*pairs.columns).count().filter(F.col("count") >= F.col("need"))
    )
    candidates = stage_with_shuffle_cleanup(
        pair_counts.select("node", "other"), "candidates"
    )

    sets = nodes.select("node", "rank", "size", "tokens")
    if fits_broadcast(candidates):
        candidate_nodes = candidates.select(
            F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        sets = sets.join(F.broadcast(candidate_nodes), "node", "left_semi")
    other_sets = sets.toDF("other", "other_rank", "other_size", "other_tokens")
    total_size = F.col("size") + F.col("other_size")
    n_shared = F.col("n_shared")
    return (
        lookup_join(lookup_join(candidates, sets, ["node"]), other_sets, ["other"])
        .withColumn(
            "n_shared", F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
        )
        .filter(_meets_threshold(n_shared, total_size, share))
        .withColumn("n_union", total_size - n_shared)
    )
