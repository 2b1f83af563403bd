"""Select the best root-to-leaf paths of reply trees using pointer jumping with self-joins.

Each message is first traced to its root, accumulating depth and score. The leaves are ranked on
those values, and only the selected ones are expanded into paths, reusing the same jump tables. A
depth of ``d`` takes ``log2(d)`` iterations per phase. Both phases work on ids only: texts are never
staged and are attached once, at the end.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.rows import stage_with_shuffle_cleanup
from formgrid.operators.bounded import union_all
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage, staged

_MESSAGE_KEY = ["conv_id", "message_id"]
_ANCESTOR_KEY = ["conv_id", "above"]


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Duplicate rows are kept. Null turns sort last, ties are broken by role and then text, and a null
    role or text becomes an empty string. A row with a null ``conv_id`` belongs to no conversation,
    so it appears on no path. Other columns are ignored.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.select("conv_id", "turn", *content_cols)
        .withColumn("message_id", F.row_number().over(window))
        .withColumns(
            {
                "parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)),
                "score": F.lit(0.0),
            }
        )
        .drop("turn")
    )


def select_best_paths(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``per_tree`` paths, or on all paths if ``None``.

    The input needs ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by highest mean score, then greatest length, then
    smallest leaf id. The result has ``conv_id``, ``leaf_id``, ``branch`` (the rank), ``path_score``,
    ``position`` (1-based), ``role`` and ``text``.

    Null and NaN scores are treated as 0. A message with a null or missing parent is a root. Messages
    with a null id, or whose ancestors form a cycle, are excluded. Rows with the same ids are
    deduplicated, keeping the highest score. Empty input returns no rows.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    version = F.struct(score.alias("score"), "parent_id", "role", "text").alias(
        "version"
    )
    valid_messages = messages.filter(F.isnotnull("conv_id") & F.isnotnull("message_id"))
    versions = valid_messages.select(*_MESSAGE_KEY, version)
    edge = F.max(F.struct("version.score", "version.parent_id")).alias("link")
    edges = stage_with_shuffle_cleanup(
        versions.groupBy(*_MESSAGE_KEY).agg(edge).select(*_MESSAGE_KEY, "link.*"),
        "links",
    )

    with ExitStack() as stack:
        rooted, jump_tables = _traverse_ancestors(edges, stack)
        parents = edges.select(
            "conv_id", F.col("parent_id").alias("message_id")
        ).distinct()
        order = F.desc("path_score"), F.desc("depth"), "message_id"
        leaves = (
            rooted.join(parents, _MESSAGE_KEY, "left_anti")
            .withColumn("path_score", F.col("total") / F.col("depth"))
            .withColumn(
                "branch",
                F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)),
            )
            .withColumns({"leaf_id": F.col("message_id"), "position": F.col("depth")})
            .select(*_MESSAGE_KEY, "leaf_id", "branch", "path_score", "position")
        )
        top_leaves = (
            leaves if per_tree is None else leaves.filter(F.col("branch") <= per_tree)
        )
        parts = [stack.enter_context(staged(top_leaves, "paths"))]
        for power, jump_table in enumerate(jump_tables):
            ancestors = lookup_join(
                union_all(parts),
                jump_table.select(*_MESSAGE_KEY, "above"),
                _MESSAGE_KEY,
            )
            updates = {
                "message_id": F.col("above"),
                "position": F.col("position") - 2**power,
            }
            parts.append(
                stack.enter_context(
                    staged(ancestors.withColumns(updates).drop("above"), "paths")
                )
            )
        path_nodes = stage(union_all(parts), "paths")
    return _attach_texts(path_nodes, versions)


def _attach_texts(path_nodes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the role and text of each message's highest-scoring version to its path nodes.

    A join would reshuffle the texts. When no message is on multiple paths, an aggregation gives the
    same result and avoids shuffling texts that are already partitioned by conversation.
    """
    best = F.max("version").alias("version")
    output_cols = [
        *path_nodes.drop("message_id").columns,
        "version.role",
        "version.text",
    ]
    if not path_nodes.filter(F.col("branch") > 1).isEmpty():
        return lookup_join(
            path_nodes, versions.groupBy(*_MESSAGE_KEY).agg(best), _MESSAGE_KEY
        ).select(*output_cols)
    packed = path_nodes.select(
        *_MESSAGE_KEY, F.struct(*path_nodes.drop(*_MESSAGE_KEY).columns).alias("step")
    )
    combined = versions.unionByName(
        packed.repartition("conv_id"), allowMissingColumns=True
    )
    merged = combined.groupBy(*_MESSAGE_KEY).agg(best, F.max("step").alias("step"))
    return merged.filter(F.isnotnull("step")).select("*", "step.*").select(*output_cols)


def _traverse_ancestors(
    messages: DataFrame, stack: ExitStack
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and ``total`` score of each message that has a root, and the jump tables.

    Jump table ``n`` maps a message to its ancestor ``2 ** n`` levels up, in the ``above`` column.
    """
    ids = (
        messages.select(*_MESSAGE_KEY)
        .toDF(*_ANCESTOR_KEY)
        .withColumn("found", F.col("above"))
    )
    initial_cols = F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")
    with_parents = lookup_join(
        messages.withColumn("above", F.col("parent_id")), ids, _ANCESTOR_KEY, "left"
    )
    current = with_parents.select(
        *_MESSAGE_KEY, F.col("found").alias("above"), *initial_cols
    )

    resolved = []
    jump_tables = []
    prev_n_pending = None
    while True:
        current = stack.enter_context(staged(current, "ancestors"))
        resolved.append(current.filter(F.isnull("above")))
        pending = current.filter(F.isnotnull("above"))
        n_pending = pending.count()
        # In a forest, every iteration resolves at least one message. Otherwise only cycles remain.
        if n_pending in (0, prev_n_pending):
            return union_all(resolved), jump_tables
        jump_tables.append(pending)
        prev_n_pending = n_pending
        ancestors = union_all([*resolved, pending]).toDF(
            *_ANCESTOR_KEY, "beyond", "more_depth", "more_total"
        )
        current = lookup_join(pending, ancestors, _ANCESTOR_KEY).select(
            *_MESSAGE_KEY,
            F.col("beyond").alias("above"),
            (F.col("depth") + F.col("more_depth")).alias("depth"),
            (F.col("total") + F.col("more_total")).alias("total"),
        )
