"""Graph algorithms on the route network, as iterated DataFrame joins.

The network is an edge DataFrame of airport ids. Every algorithm here is a
loop of joins and aggregations whose per-iteration state (levels, labels,
scores) has one row per airport, so it is distributed like any other table.
Each iteration's state is written as a Parquet table under the session's
shared checkpoint folder and read back: that cuts the lineage, so the plan
does not grow with the iteration count and a lost executor never forces
recomputation from the first iteration.

The loops stop on a condition computed by Spark (an empty frontier, no
changed label, a small enough change in scores); only that one number reaches
the driver per iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.operators.tables import materialize
from aeroframe.session import work_dir


def route_edges(route: DataFrame) -> DataFrame:
    """Distinct directed legs (src, dst) between airport ids, from rows with both ids present."""
    return (
        route.where(F.col("src_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
        .select(F.col("src_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
        .distinct()
    )


# A stored table of a contracting graph has about one file for as many rows.
ROWS_PER_FILE = 1_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df, "graph-state")


class _AlternatingState:
    """Stores each round's state in one of two folders made for this run, in turn.

    A round reads only the previous round's folder, so writing the next round
    over the folder of the round before is safe; disk use stays at two copies
    of the state however many rounds run.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.paths = [work_dir(spark, f"{label}-a"), work_dir(spark, f"{label}-b")]
        self.rounds = 0

    def store(self, df: DataFrame) -> DataFrame:
        path = self.paths[self.rounds % 2]
        self.rounds += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def min_legs_from(edges: DataFrame, origin: int, max_legs: int | None = None) -> DataFrame:
    """(airport_id, legs): fewest legs from ``origin`` to every reachable id; the origin has 0.

    Breadth-first search, one join per level: the next frontier is the set of
    destinations of legs leaving the current frontier, minus ids already
    reached. Each level is stored once; the reached set is the union of the
    stored levels, so no level is rewritten. Work per level is proportional
    to the legs leaving the frontier.
    """
    spark = edges.sparkSession
    edges = _checkpoint(edges)
    frontier = _checkpoint(spark.range(1).select(F.lit(origin).cast("bigint").alias("airport_id"), F.lit(0).alias("legs")))
    levels = [frontier]
    level = 0
    while max_legs is None or level < max_legs:
        level += 1
        reached = reduce(DataFrame.unionByName, levels).select("airport_id")
        step = (
            edges.join(frontier, edges["src"] == frontier["airport_id"], "left_semi")
            .select(F.col("dst").alias("airport_id"))
            .distinct()
            .join(reached, "airport_id", "left_anti")
        )
        frontier = _checkpoint(step.select("airport_id", F.lit(level).alias("legs")))
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def two_leg_destinations(edges: DataFrame, origin: int) -> DataFrame:
    """(airport_id, via): ids reachable from ``origin`` with exactly one connection but no direct leg.

    ``via`` counts the distinct connecting airports b (b is neither the
    origin nor the destination). The edge table is stored once because it is
    read three times.
    """
    edges = _checkpoint(edges)
    out = edges.where(F.col("src") == F.lit(origin))
    first = out.where(F.col("dst") != F.lit(origin)).select(F.col("dst").alias("b"))
    direct = out.select(F.col("dst").alias("airport_id"))
    second = (
        edges.join(first, edges["src"] == first["b"], "inner")
        .where((F.col("dst") != F.lit(origin)) & (F.col("dst") != F.col("src")))
        .select(F.col("dst").alias("airport_id"), "b")
    )
    return (
        second.join(direct, "airport_id", "left_anti")
        .groupBy("airport_id")
        .agg(F.count_distinct("b").alias("via"))
    )


class _Rounds:
    """Counts the rounds of an iteration and raises once a caller's limit is passed."""

    def __init__(self, what: str, limit: int | None):
        self.what, self.limit, self.done = what, limit, 0

    def next(self) -> None:
        if self.limit is not None and self.done >= self.limit:
            raise RuntimeError(f"{self.what} did not finish within {self.limit} rounds")
        self.done += 1


def _lowest_near(links: DataFrame, steps: int = 3) -> DataFrame:
    """(node, target): the smallest node within ``steps`` links of every node of ``links`` (src, dst)."""
    ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    links = links.select(ends.alias("end")).select(F.col("end.src").alias("node"), F.col("end.dst").alias("other"))
    near = links.groupBy("node").agg(F.min(F.least("node", "other")).alias("target"))
    for _ in range(steps - 1):
        near = links.join(near.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("target").alias("target"))
    return near


def _jump(pointers: DataFrame, steps: int = 3) -> DataFrame:
    """Moves every pointer ``steps`` pointers further; ``moved`` tells whether the last step still led on."""
    out = pointers.select("node", "target")
    for _ in range(steps):
        further = pointers.select(F.col("node").alias("target"), F.col("target").alias("further"))
        moved = (F.col("further") != F.col("target")).alias("moved")
        out = out.join(further, "target").select("node", F.col("further").alias("target"), moved)
    return out


def component_labels(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, label): the connected components of undirected ``links`` (src, dst), labelled by their smallest node.

    Nodes may be of any type that can be ordered. Each pass points every node
    at the smallest node a few links away, lets the pointers jump to their
    target's target until all reach a local minimum, and contracts the links to
    those minima. The jumps and the passes both grow with the logarithm of a
    component's longest path, and a star takes one pass. A node with many links
    is reduced by partial minima; in the joins it stands on one side only,
    where adaptive execution can split it.

    It runs until no link is left. ``max_rounds`` limits the number of stored
    jumps; passing it raises RuntimeError.
    """
    rounds = _Rounds("component labelling", max_rounds)
    links = _checkpoint(links.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    # No later table has more rows than there are ends of links, and most have far fewer.
    files = 1 + 2 * links.count() // ROWS_PER_FILE
    labels = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("label", F.col("node"))
    links = links.where(F.col("src") != F.col("dst"))
    while not links.isEmpty():
        pointers = _checkpoint(_lowest_near(links).coalesce(files))
        while True:
            rounds.next()
            pointers = _checkpoint(_jump(pointers).coalesce(files))
            if pointers.where("moved").isEmpty():
                break
        pointers = pointers.drop("moved")
        labels = labels.join(pointers.withColumnRenamed("node", "label"), "label", "left").select(
            "node", F.coalesce("target", "label").alias("label")
        )
        links = _checkpoint(
            links.join(pointers.withColumnRenamed("node", "src"), "src")
            .select(F.col("target").alias("src"), "dst")
            .join(pointers.withColumnRenamed("node", "dst"), "dst")
            .where(F.col("src") != F.col("target"))
            .select("src", F.col("target").alias("dst"))
            .distinct()
            .coalesce(files)
        )
    return _checkpoint(labels.coalesce(files))


def connected_groups(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(airport_id, group_id): airports connected in either direction, labelled by the smallest id of their group."""
    return component_labels(edges, max_rounds).select(
        F.col("node").alias("airport_id"), F.col("label").alias("group_id")
    )


def _spanning_paths(links: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, path): a shortest chain of links from the root of each node's group, its smallest node, to the node.

    ``links`` holds each link in both directions. As in ``min_legs_from``, each
    level is stored once. A path is as long as its level, so paths stay short
    wherever the number of levels is practical.
    """
    root = F.col("node") == F.col("label")
    frontier = _checkpoint(groups.where(root).select("node", F.array("node").alias("path")))
    levels = [frontier]
    while True:
        reached = reduce(DataFrame.unionByName, levels[-2:]).select("node")
        # A link leads at most one level back, so older levels need no look.
        step = (
            links.join(frontier.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), "path")
            .join(reached, "node", "left_anti")
            .groupBy("node")
            .agg(F.min("path").alias("path"))
        )
        frontier = _checkpoint(step.select("node", F.concat("path", F.array("node")).alias("path")))
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(frontier)


def critical_nodes(edges: DataFrame) -> DataFrame:
    """(airport_id, parts, cut_off): airports whose removal splits the rest of their connected group.

    ``parts`` counts the connected sets that remain, ``cut_off`` the airports
    outside the largest of them.

    No airport is removed for a trial. A spanning tree of shortest paths is built in
    each group, where every node but the root stands for the link to its
    parent. A link outside the tree closes a cycle with the two paths to its
    ends, and the tree links on one cycle hold together whichever airport is
    closed. Connecting the tree links of all cycles gives blocks, and an
    airport splits its group into one part for each block that it touches. The
    sizes of the parts follow from the sizes of the subtrees below it.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    pairs = _checkpoint(pairs.distinct())
    both_ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    links = _checkpoint(pairs.select(both_ways.alias("link")).select("link.src", "link.dst"))
    tree = _checkpoint(_spanning_paths(links, component_labels(pairs)))

    ends = pairs.join(tree.select(F.col("node").alias("src"), F.col("path").alias("a")), "src")
    ends = ends.join(tree.select(F.col("node").alias("dst"), F.col("path").alias("b")), "dst")
    # Two paths of a tree never meet again once they part, so their common nodes are their common start.
    shared = F.size(F.array_intersect("a", "b"))
    ends = ends.select("a", "b", shared.alias("shared"))

    def arm(path: str) -> F.Column:
        return F.slice(path, F.col("shared") + 1, F.size(path))

    # The cycle of a tree link itself is a single node, which links nothing.
    cycles = ends.select(F.concat(F.reverse(arm("a")), arm("b")).alias("cycle")).where(F.size("cycle") > 1)
    steps = F.transform(
        F.sequence(F.lit(1), F.size("cycle") - 1),
        lambda i: F.struct(F.element_at("cycle", i).alias("src"), F.element_at("cycle", i + 1).alias("dst")),
    )
    blocks = component_labels(cycles.select(F.explode(steps).alias("step")).select("step.src", "step.dst"))

    below = tree.select(F.explode("path").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("below"))
    parent, root = F.try_element_at("path", F.lit(-2)), F.element_at("path", 1)
    nodes = tree.select("node", parent.alias("parent"), root.alias("root")).where(F.col("parent").isNotNull())
    nodes = nodes.join(below, "node").join(blocks, "node", "left").select("node", "parent", "root", "below", F.coalesce("label", "node").alias("block"))
    nodes = nodes.join(below.select(F.col("node").alias("root"), F.col("below").alias("group_size")), "root")
    # A tree link leads down to the subtree below it, and up to everything else.
    down = F.struct(F.col("parent").alias("airport_id"), F.col("below").alias("airports"))
    up = F.struct(F.col("node").alias("airport_id"), (F.col("group_size") - F.col("below")).alias("airports"))
    sides = nodes.select("block", F.explode(F.array(down, up)).alias("side"))
    parts = sides.select("side.*", "block").groupBy("airport_id", "block").agg(F.sum("airports").alias("airports"))
    return (
        parts.groupBy("airport_id")
        .agg(F.count(F.lit(1)).alias("parts"), (F.sum("airports") - F.max("airports")).alias("cut_off"))
        .where(F.col("parts") > 1)
    )


def rank_scores(
    route: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int | None = None,
) -> DataFrame:
    """(airport_id, score): stationary ranking of the directed, weighted route network.

    Nodes are the ids at either end of route rows with both ids present;
    w(u, v) counts such rows from u to v, self-loops excluded. Score mass of a
    node without outgoing weight is spread evenly over all nodes. Power
    iteration runs until the largest relative change of any score over one
    iteration is below ``tolerance``. The change and the score mass held by
    nodes without outgoing weight (needed by the next iteration) come from
    one small aggregate over the stored round. The routes are reduced once to weighted pairs; each
    iteration's scores, one row per node, are stored before the next one
    starts, so every iteration reads its input once. The iteration converges
    for any damping below one; a caller's ``max_iterations`` raises
    RuntimeError when it is reached first.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    rounds = _Rounds("ranking", max_iterations)
    pairs = _checkpoint(
        route.where(F.col("src_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
        .groupBy(F.col("src_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    nodes = pairs.select(F.col("src").alias("airport_id")).unionByName(pairs.select(F.col("dst").alias("airport_id"))).distinct()
    weights = pairs.where(F.col("src") != F.col("dst"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = _checkpoint(
        weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    nodes = _checkpoint(
        nodes.join(out_weight.select(F.col("src").alias("airport_id"), F.lit(False).alias("_out")), "airport_id", "left")
        .select("airport_id", F.col("_out").isNull().alias("_sink"))
    )
    counts = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_sink")).alias("sinks")).first()
    n = counts["n"]
    if n == 0:
        return nodes.select("airport_id", F.lit(None).cast("double").alias("score"))
    base = (1.0 - damping) / n
    scores = nodes.select("airport_id", F.lit(1.0 / n).alias("score"))
    sink_mass = counts["sinks"] / n
    state = _AlternatingState(route.sparkSession, "rank-scores")

    while True:
        rounds.next()
        previous = scores
        incoming = (
            transitions.join(previous, transitions["src"] == previous["airport_id"])
            .groupBy(F.col("dst").alias("airport_id"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        )
        score = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(sink_mass / n))
        step = state.store(
            nodes.join(incoming, "airport_id", "left")
            .join(previous.select("airport_id", F.col("score").alias("_prev")), "airport_id", "left")
            .select("airport_id", "_sink", score.alias("score"), F.col("_prev"))
        )
        scores = step.select("airport_id", "score")
        summary = step.agg(
            F.max(F.abs(F.col("score") - F.col("_prev")) / F.col("score")).alias("change"),
            F.coalesce(F.sum(F.when(F.col("_sink"), F.col("score"))), F.lit(0.0)).alias("sink_mass"),
        ).first()
        sink_mass = summary["sink_mass"]
        if summary["change"] < tolerance:
            return scores
