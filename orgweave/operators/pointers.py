"""Resolution of pointer chains to their final target, using pointer jumping."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.columns import union_all
from orgweave.operators.skew import skew_safe_join
from orgweave.runtime import checkpoint, checkpoint_and_count


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain, given one ``target`` per node.

    Returns ``node``, the final ``target`` and the number of ``hops`` to it. A chain ends at a node without
    a pointer or, if it enters a cycle, at the lowest node of that cycle. The number of iterations is
    logarithmic in the length of the longest chain.
    """
    paths, cyclic_count = _run_pointer_jumping(
        checkpoint(pointers.selectExpr("node", "target", "1L AS hops"))
    )
    results = [paths.filter("ended").select("node", "target", "hops")]
    if cyclic_count:
        # A cyclic path reaches its minimum node no later than its cycle's minimum, and only a cycle's minimum
        # is its own lowest reachable node. Treating those nodes as terminal leaves short, acyclic chains.
        cyclic_paths = paths.filter("NOT ended").selectExpr(
            "node", "lowest.node AS target", "lowest.hops AS hops"
        )
        resolved_paths, _ = _run_pointer_jumping(cyclic_paths.filter("node != target"))
        results.append(resolved_paths.select("node", "target", "hops"))
        results.append(
            cyclic_paths.filter("node = target").selectExpr(
                "node", "target", "0L AS hops"
            )
        )
    return union_all(results)


def _run_pointer_jumping(pointers: DataFrame) -> tuple[DataFrame, int]:
    """Double each path until it has ``ended`` or visited its ``lowest`` node; return the paths and the cyclic path count."""
    paths = pointers.selectExpr(
        "*", "struct(target AS node, hops) AS lowest", "false AS ended"
    )
    for step in count(1):
        successors = paths.selectExpr(
            "node AS target", "struct(target, hops, lowest, ended) AS next"
        )
        extended = skew_safe_join(
            paths.filter("NOT ended"), successors, ["target"], "left"
        ).selectExpr(
            "node",
            "coalesce(next.target, target) AS target",
            "hops + coalesce(next.hops, 0) AS hops",
            "if(next.lowest.node < lowest.node,"
            " struct(next.lowest.node AS node, hops + next.lowest.hops AS hops), lowest) AS lowest",
            "coalesce(next.ended, true) AS ended",
            "coalesce(next.ended OR next.lowest.node < lowest.node, true) AS advanced",
        )
        paths, active_count, advanced_count = checkpoint_and_count(
            extended.unionByName(
                paths.filter("ended").withColumn("advanced", F.lit(False))
            ),
            "NOT ended",
            "advanced",
            step=step,
        )
        if not active_count or not advanced_count:
            return paths, active_count
