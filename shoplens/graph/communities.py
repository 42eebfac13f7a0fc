"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, when

from shoplens.graph.components import connected_components, relabel
from shoplens.primitives.joins import to_directed_pairs, lookup, join_pair_attributes
from shoplens.sources.workspace import materialize, rolling, scratch_scope


class WeightedGraph:
    """An undirected weighted graph. Community assignments are DataFrames with a ``label`` for each ``node``."""

    def __init__(self, edges: DataFrame) -> None:
        """Build the graph from ``edges``: one row of ``a``, ``b`` and positive ``weight`` per pair, no self-loops."""
        self._edges = materialize(to_directed_pairs(edges, "a", "b"))
        self._degrees = materialize(
            self._edges.groupBy("a").agg(F.sum("weight").cast("double").alias("degree"))
        )
        self._total = self._degrees.agg(F.sum("degree")).first()[0] or 1.0

    @property
    def nodes(self) -> DataFrame:
        return self._degrees.select(col("a").alias("node"))

    def modularity(self, labels: DataFrame) -> float:
        """Return the fraction of edge weight within communities minus the fraction expected at random."""
        return self._modularity_of(self._contracted(labels))

    def communities(self, min_gain: float = 0.01) -> DataFrame:
        """Assign nodes to connected communities with high modularity.

        Each iteration merges communities into their best neighbors, then reassigns individual nodes. Updates are
        simultaneous and may overshoot, so an iteration is accepted only if it improves modularity. The search stops
        once the gain is at most ``min_gain``.
        """
        labels = self.nodes.withColumn("label", col("node"))
        contracted_edges = self._edges
        best_modularity = -1.0
        spark = labels.sparkSession
        with rolling(spark) as checkpoint_labels, rolling(spark) as checkpoint_edges:
            while True:
                with scratch_scope(spark):
                    new_labels = materialize(
                        self._moved(
                            materialize(
                                relabel(labels, self._mergers(contracted_edges))
                            )
                        )
                    )
                    contracted_edges = checkpoint_edges(self._contracted(new_labels))
                    gain = self._modularity_of(contracted_edges) - best_modularity
                    if gain > 0:
                        labels, best_modularity = (
                            checkpoint_labels(new_labels),
                            best_modularity + gain,
                        )
                if gain <= min_gain:
                    return self._connected(labels)

    def _contracted(self, labels: DataFrame) -> DataFrame:
        """Contract each community into a single node. Intra-community weight becomes a self-loop."""
        labeled_edges = join_pair_attributes(self._edges, labels, "node")
        return (
            labeled_edges.groupBy("label_a", "label_b")
            .agg(F.sum("weight"))
            .toDF("a", "b", "weight")
        )

    def _modularity_of(self, contracted_edges: DataFrame) -> float:
        intra_ratio = (
            F.sum(when(col("a") == col("b"), col("weight")).otherwise(0)) / self._total
        )
        terms = contracted_edges.groupBy("a").agg(
            (intra_ratio - (F.sum("weight") / self._total) ** 2).alias("term")
        )
        return terms.agg(F.sum("term")).first()[0] or 0.0

    def _mergers(self, contracted_edges: DataFrame) -> DataFrame:
        """Map each community to its best neighbor, but only if that neighbor ranks higher by volume, to avoid cycles."""
        volumes = contracted_edges.groupBy("a").agg(
            F.sum("weight").cast("double").alias("volume")
        )
        gain = col("weight") - col("volume_a") * col("volume_b") / self._total
        is_neighbor_larger = (col("volume_b") > col("volume_a")) | (
            (col("volume_b") == col("volume_a")) & (col("b") < col("a"))
        )
        merge_targets = (
            join_pair_attributes(
                contracted_edges.filter(col("a") != col("b")), volumes, "a"
            )
            .filter(gain > 0)
            .groupBy("a")
            .agg(
                max_by(
                    when(is_neighbor_larger, col("b")),
                    struct(gain, "volume_b", bitwise_not("b")),
                )
            )
            .toDF("node", "label")
            .filter(col("label").isNotNull())
        )
        return relabel(merge_targets, merge_targets)

    def _moved(self, labels: DataFrame) -> DataFrame:
        """Assign each node to the current or neighboring community with the highest modularity gain."""
        members = self._degrees.join(
            labels.select(col("node").alias("a"), col("label").alias("home")), "a"
        )
        volumes = members.groupBy(col("home").alias("label")).agg(
            F.sum("degree").alias("volume")
        )
        node_community_weights = (
            lookup(self._edges, labels.withColumnRenamed("node", "b"), "b")
            .select("a", "label", "weight")
            .union(labels.select("node", "label", lit(0)))
            .groupBy("a", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        is_current = col("label") == col("home")
        volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(
            0
        )
        gain = col("weight") - col("degree") * volume_without_node / self._total
        candidates = lookup(
            lookup(node_community_weights, volumes, "label"), members, "a"
        )
        return (
            candidates.groupBy("a")
            .agg(max_by("label", struct(gain, is_current, "label")))
            .toDF("node", "label")
        )

    def _connected(self, labels: DataFrame) -> DataFrame:
        """Split communities that were disconnected by node moves into their connected components."""
        intra_edges = join_pair_attributes(self._edges, labels, "node").filter(
            col("label_a") == col("label_b")
        )
        return relabel(
            self.nodes.withColumn("label", col("node")),
            connected_components(intra_edges),
        )
