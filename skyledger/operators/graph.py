"""Graph algorithms over small-to-medium vertex sets, as iterated DataFrame joins.

Vertices and edges stay distributed; each iteration is a join and an
aggregation, and the state is checkpointed so lineage never grows with the
number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyledger.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 10000) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``nodes``: column ``id``; ``edges``: columns ``src``, ``dst`` (undirected).
    Returns (id, component).  Labels are propagated along edges until no
    label changes; ids compare in their natural (code point) order.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    und = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    labels = nodes.select("id").distinct().withColumn("component", F.col("id")).checkpoint(eager=True)
    for _ in range(max_iter):
        offers = (und.join(labels.select(F.col("id").alias("src"), F.col("component").alias("offer")), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("offer").alias("offer")))
        joined = labels.join(offers, "id", "left")
        new = joined.select("id", F.least("component", F.coalesce("offer", "component")).alias("component"),
                            (F.coalesce(F.col("offer") < F.col("component"), F.lit(False))).alias("changed"))
        new = new.checkpoint(eager=True)
        if new.where("changed").isEmpty():
            return new.select("id", "component")
        labels = new.select("id", "component")
    raise RuntimeError("connected components did not converge")


def chained_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The same as ``connected_components``, for graphs with long chains.

    Each round hands the smaller label of an edge to the other end and to the
    vertex that names its component, and then lets every vertex take the label of its label.
    Known chains double in length that way, so rounds grow with the logarithm of the
    longest chain; each costs a few joins more.
    """
    checkpoint_root(nodes.sparkSession)
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where("src <> dst").distinct().checkpoint())
    labels = nodes.select("id").distinct().withColumn("component", F.col("id")).checkpoint()
    while True:
        of = lambda end: labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_label"))
        lower = both.join(of("src"), "src").join(of("dst"), "dst").where("dst_label < src_label")
        offers = (lower.select(F.explode(F.array("src", "src_label")).alias("id"), "dst_label")
                  .groupBy("id").agg(F.min("dst_label").alias("offer")).checkpoint())
        if offers.isEmpty():
            return labels
        taken = labels.join(offers, "id", "left").select("id", F.least("component", "offer").alias("component")).checkpoint()
        further = taken.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = taken.join(further, "component").select("id", F.col("next").alias("component")).checkpoint()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500) -> DataFrame:
    """Stationary random-walk rank of every vertex.

    ``edges``: src, dst, weight.  With probability ``damping`` the walk
    follows an out-edge chosen in proportion to weight, otherwise it jumps to
    a uniformly chosen vertex; vertices without out-edges jump uniformly.
    Returns (id, rank) with ranks summing to 1.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    verts = nodes.select("id").distinct().checkpoint(eager=True)
    n = verts.count()
    if n == 0:
        return verts.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = verts.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    for _ in range(max_iter):
        dangling = (ranks.join(has_out, "id", "left").where(F.col("has_out").isNull())
                    .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d")))
        contrib = (trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        base = (1.0 - damping) / n
        new = (ranks.join(contrib, "id", "left")
               .select("id", F.col("rank").alias("old"),
                       (F.lit(base) + damping * (F.coalesce("c", F.lit(0.0)) + dangling.scalar() / n))
                       .alias("rank")))
        new = new.checkpoint(eager=True)
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("id", "rank")
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"ranks still changed by {delta} after {max_iter} rounds")
