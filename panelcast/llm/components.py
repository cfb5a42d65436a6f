"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from panelcast.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, every node takes its smallest neighbor as parent, shortcuts to its grandparent, and
    moves its edges to its parent, until every component is a star. This is Liu and Tarjan's connect,
    shortcut and alter algorithm, whose iteration count grows with the logarithm of the component size.
    """
    while True:
        edges = edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        )
        edges = edges.filter(col("node") != col("root")).distinct()
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("target")), "pointers"
        )
        with_parents = edges.join(parents.toDF("node", "node_target"), "node")
        with_parents = with_parents.join(
            parents.toDF("root", "root_target"), "root", "left"
        )
        with_parents = materialize(
            with_parents.withColumn("root_target", coalesce("root_target", "root")),
            "edges",
        )

        if with_parents.filter("node_target != root OR root_target != root").isEmpty():
            return with_parents.select("node", "root")
        shortcuts = with_parents.filter("node_target = root").select(
            "node", "root_target"
        )
        edges = shortcuts.union(with_parents.select("node_target", "root_target")).toDF(
            "a", "b"
        )
