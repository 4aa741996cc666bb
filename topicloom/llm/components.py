"""Connected components in Spark SQL, by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.sources.files import create_scratch_folder

_LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by the edges ``(a, b)``.

    Each component is labelled with one of its nodes, deterministically for the same edges. Each iteration maps
    every node to the minimum of itself and its neighbours under a new random ordering. This shrinks any graph by a
    constant factor, so even long chains take few iterations. No task needs all edges of a high-degree node.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_folder(edges.sparkSession, "links")
    edges, contractions = edges.select("a", "b"), []
    for iteration in count():
        # Round-trip through Parquet: a checkpoint would inherit the joins' size estimate, whose digits triple each iteration.
        edges.filter(F.col("a") != F.col("b")).write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        edges = spark.read.schema(edges.schema).parquet(f"{scratch_dir}/{iteration}")
        if not (num_partitions := -(-edges.count() // _LINKS_PER_TASK)):
            break
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(F.lit(iteration), endpoint),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in "ab"
            )
        )
        endpoints = edges.coalesce(num_partitions).select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        labels = checkpoint(
            endpoints.groupBy("node")
            .agg(F.min("lower")["node"].alias("component"))
            .coalesce(num_partitions)
        )
        for endpoint in "ab":
            edges = (
                edges.join(labels.toDF(endpoint, "moved"), endpoint)
                .coalesce(num_partitions)
                .drop(endpoint)
                .withColumnRenamed("moved", endpoint)
            )
        edges = (
            edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .coalesce(num_partitions)
        )
        contractions.append((labels, num_partitions))

    components = (
        contractions.pop()[0] if contractions else edges.toDF("node", "component")
    )
    for labels, num_partitions in reversed(contractions):
        resolved = labels.join(
            components.toDF("component", "last"), "component", "left"
        ).coalesce(num_partitions)
        components = resolved.select(
            "node", F.coalesce("last", "component").alias("component")
        )
    return components
