"""Following reference chains (a -> b -> c ...) to their end with pointer jumping.

Each round doubles how far every pointer reaches, so chains of length L resolve
in about log2(L) rounds of one join each, instead of L rounds.  Each round's
state is checkpointed, which keeps plans short and survives executor loss.
Chains that end in a loop are resolved to the loop's smallest node.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.config import checkpoint_root


def _double(state: DataFrame) -> DataFrame:
    """One round over (node, jump, dist, pmin, fixed, ends): every node that
    has not reached an absorbing node takes over its target's pointer."""
    nxt = state.select(
        F.col("node").alias("n_node"), F.col("jump").alias("n_jump"), F.col("dist").alias("n_dist"),
        F.col("pmin").alias("n_pmin"), F.col("ends").alias("n_ends"),
    )
    joined = state.join(nxt, state["jump"] == nxt["n_node"], "left")
    moving = ~F.col("fixed") & ~F.col("ends") & F.col("n_node").isNotNull()
    return joined.select(
        "node",
        F.when(moving, F.col("n_jump")).otherwise(F.col("jump")).alias("jump"),
        F.when(moving, F.col("dist") + F.col("n_dist")).otherwise(F.col("dist")).alias("dist"),
        F.when(moving, F.least("pmin", "n_pmin")).otherwise(F.col("pmin")).alias("pmin"),
        "fixed",
        F.when(moving, F.col("n_ends")).otherwise(F.col("ends")).alias("ends"),
    )


def _jump_until_absorbed(moving: DataFrame, absorbing: DataFrame, rounds: int) -> DataFrame:
    """Pointer jumping until every moving node points at an absorbing node, or
    ``rounds`` rounds have run (nodes on loops never get there)."""
    targets = absorbing.select(F.col("node").alias("a_node"))
    moving = moving.join(targets, moving["jump"] == targets["a_node"], "left").select(
        "node", "jump", "dist", "pmin", F.lit(False).alias("fixed"), F.col("a_node").isNotNull().alias("ends")
    )
    fixed = absorbing.select(
        "node", F.col("node").alias("jump"), F.lit(0).cast("bigint").alias("dist"),
        F.lit(None).cast("bigint").alias("pmin"), F.lit(True).alias("fixed"), F.lit(True).alias("ends"),
    )
    state = moving.unionByName(fixed).checkpoint(eager=True)
    for _ in range(rounds):
        if state.where(~F.col("ends")).isEmpty():
            break
        state = _double(state).checkpoint(eager=True)
    return state.where(~F.col("fixed"))


def resolve_chains(refs: DataFrame) -> DataFrame:
    """Resolve every reference chain to its root.

    ``refs`` has (node, ref): node refers to ref.  Following references from a
    node, the root is the first node reached that has no row in ``refs`` (it is
    unknown or refers to nothing); if the references loop forever, the root is
    the smallest node of the loop.  Returns (node, root, hops) for every node of
    ``refs``, hops counting references followed until the root is first reached
    (at least 1; a loop's root goes once around its loop).
    """
    checkpoint_root(refs.sparkSession)
    refs = refs.select(F.col("node").cast("bigint"), F.col("ref").cast("bigint")).where(
        F.col("node").isNotNull() & F.col("ref").isNotNull()
    ).dropDuplicates(["node"]).checkpoint(eager=True)
    n_refs = refs.count()
    rounds = max(1, math.ceil(math.log2(n_refs + 1)) + 1)

    terminals = refs.select(F.col("ref").alias("node")).distinct().join(refs.select("node"), "node", "left_anti")
    moving = refs.select("node", F.col("ref").alias("jump"), F.lit(1).cast("bigint").alias("dist"), F.col("ref").alias("pmin"))
    state = _jump_until_absorbed(moving, terminals, rounds)

    ended = state.where(F.col("ends")).select("node", F.col("jump").alias("root"), F.col("dist").cast("int").alias("hops"))
    looping = state.where(~F.col("ends"))
    if looping.isEmpty():
        return ended
    # after enough rounds every looping node's jump lies on its loop, and the
    # minimum over a path from a loop node covers the whole loop
    loop_min = looping.select(F.col("node").alias("l_node"), F.col("pmin").alias("root"))
    roots = looping.join(loop_min, looping["jump"] == loop_min["l_node"]).select("node", "root")
    loop_refs = refs.join(roots, "node").checkpoint(eager=True)
    # distance to the root: the roots absorb, every other looping node moves
    root_nodes = loop_refs.select(F.col("root").alias("node")).distinct()
    others = loop_refs.join(root_nodes, "node", "left_anti")
    moving2 = others.select("node", F.col("ref").alias("jump"), F.lit(1).cast("bigint").alias("dist"),
                            F.lit(None).cast("bigint").alias("pmin"))
    to_root = _jump_until_absorbed(moving2, root_nodes, rounds).select(
        F.col("node").alias("d_node"), F.col("dist").alias("d_dist")
    )
    non_root = others.join(to_root, others["node"] == to_root["d_node"]).select(
        "node", "root", F.col("d_dist").cast("int").alias("hops")
    )
    on_root = loop_refs.join(root_nodes, "node")
    root_rows = on_root.join(to_root, on_root["ref"] == to_root["d_node"], "left").select(
        "node", "root", (F.lit(1) + F.coalesce(F.col("d_dist"), F.lit(0))).cast("int").alias("hops")
    )
    return ended.unionByName(non_root).unionByName(root_rows)
