"""Select conversations from reply trees.

A message has a `tree_id`, a `message_id`, the `parent_id` it replies to, a `role`, a `text` and a
`score`. Paths are traversed by pointer jumping: each self-join doubles the distance covered, so a
thread of a thousand messages takes ten joins. These joins carry only ids and scores, and messages
with very many replies or descendants are salted to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from cartlens.llm.frames import materialize_and_release_shuffles
from cartlens.operators.cleaning import union_all
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import salted_join
from cartlens.operators.running import running_totals

_NODE_KEY = ["tree", "node"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear reply chains.

    Every row is kept. Null turns sort last, and ties within a turn are broken by role and text.
    """
    rows = turns.select("conv_id", "turn", "role", "text", lit(1).alias("turns"))
    order_by = [asc_nulls_last("turn"), "role", "text"]
    turn_number = col("running_turns")
    return running_totals(rows, ["conv_id"], order_by, ["turns"]).select(
        col("conv_id").alias("tree_id"),
        turn_number.alias("message_id"),
        when(turn_number > 1, turn_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate to one row per message. Wrapping `tree_id` in a struct makes joins null-safe."""
    score = coalesce(col("score").try_cast("decimal(27, 9)"), lit(0))
    content = struct(
        score.alias("points"), col("parent_id").alias("up"), "role", "text"
    )
    return materialize_and_release_shuffles(
        messages.filter(col("message_id").isNotNull())
        .groupBy(struct("tree_id").alias("tree"), col("message_id").alias("node"))
        .agg(F.max(content).alias("content"))
        .select(*_NODE_KEY, "content.*")
    )


def _run_pointer_jumping(nodes: DataFrame) -> list[DataFrame]:
    """Return, per round `n`, previously unresolved nodes and their ancestor `up` at distance `2 ** n`.

    `depth` and `points` cover the messages below that ancestor. A node with no such ancestor is
    resolved, and they cover its whole path. In a forest every round resolves at least one node, so
    a round that resolves none has only cycles left.
    """
    parents = nodes.select("tree", col("node").alias("up"), col("node").alias("known"))
    first_round = salted_join(nodes, parents, ["tree", "up"], "left").select(
        *_NODE_KEY,
        col("known").alias("up"),
        lit(1).cast("long").alias("depth"),
        "points",
    )
    rounds = [materialize_and_release_shuffles(first_round)]
    while True:
        num_unresolved, total = rounds[-1].agg(count("up"), count("*")).first()
        if num_unresolved in (0, total):
            return rounds
        latest = union_all(
            [*(round_df.filter("up IS NULL") for round_df in rounds[:-1]), rounds[-1]]
        )
        ancestors = latest.toDF("tree", "up", "further", "more_depth", "more_points")
        next_round = salted_join(
            rounds[-1].filter("up IS NOT NULL"), ancestors, ["tree", "up"]
        ).select(
            *_NODE_KEY,
            col("further").alias("up"),
            (col("depth") + col("more_depth")).alias("depth"),
            (col("points") + col("more_points")).cast("decimal(37, 9)").alias("points"),
        )
        rounds.append(materialize_and_release_shuffles(next_round))


def _rank_leaves(rounds: list[DataFrame], branches: int) -> DataFrame:
    parents = rounds[0].select("tree", col("up").alias("node")).dropna().distinct()
    resolved = union_all(round_df.filter("up IS NULL") for round_df in rounds)
    rank_window = Window.partitionBy("tree").orderBy(
        desc("path_score"), desc("depth"), "node"
    )
    return (
        skew_join(resolved, parents, _NODE_KEY, "left_anti")
        .withColumn("path_score", (col("points") / col("depth")).cast("double"))
        .select(
            *_NODE_KEY,
            row_number().over(rank_window).alias("branch"),
            "path_score",
            "depth",
        )
        .filter(col("branch") <= branches)
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of each tree's best root-to-leaf paths, with 1-based `branch` and `position`.

    Paths are ranked by mean score (`path_score`), then by length, then by leaf id. A null score
    counts as 0, and rows with a null `tree_id` form one tree. A message whose parent is null or
    unknown is a root. Messages with a null id, and those in or below a cycle, are excluded. Rows
    with the same id are deduplicated by keeping the highest score.
    """
    nodes = _build_nodes(messages)
    rounds = _run_pointer_jumping(nodes)
    path_nodes = [materialize_and_release_shuffles(_rank_leaves(rounds, branches))]
    # Round `n`'s pointers map the last `2 ** n` messages of a path to the `2 ** n` before them.
    for round_index, jumps in enumerate(rounds[:-1]):
        jumps = jumps.filter("up IS NOT NULL").select(*_NODE_KEY, "up")
        ancestor_cols = {"node": col("up"), "depth": col("depth") - 2**round_index}
        with_ancestors = skew_join(union_all(path_nodes), jumps, _NODE_KEY)
        path_nodes.append(
            materialize_and_release_shuffles(
                with_ancestors.withColumns(ancestor_cols).drop("up")
            )
        )
    return skew_join(union_all(path_nodes), nodes, _NODE_KEY).select(
        "tree.tree_id",
        "branch",
        "path_score",
        col("depth").alias("position"),
        col("node").alias("message_id"),
        "role",
        "text",
    )
