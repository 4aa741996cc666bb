"""Size thresholds for choosing an execution strategy. Each is a Spark setting that can be tuned per cluster."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark session config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A table is broadcast only if it is within both limits. Larger tables use a shuffle join.
BROADCAST_ROWS = Limit("spark.topicloom.broadcastRows", 500_000)
BROADCAST_BYTES = Limit("spark.topicloom.broadcastBytes", 64 << 20)

# Stored vectors per cell of a partitioned neighbour search. A task holds one cell at a time.
CELL_ROWS = Limit("spark.topicloom.cellRows", 50_000)

# Maximum number of terms and weights (topics times terms) for which every task holds the full model.
# Larger models are partitioned by term during training.
MODEL_TERMS = Limit("spark.topicloom.modelTerms", 2_000_000)
MODEL_WEIGHTS = Limit("spark.topicloom.modelWeights", 50_000_000)

# Number of weights (topics times terms). Expectation-maximization holds many copies of a broadcast model
# on the driver, so with random initialization it partitions the model above this lower threshold.
TRAINING_WEIGHTS = Limit("spark.topicloom.trainingWeights", 2_000_000)

# Partial sums of a training pass are merged on the executors until they fit in this size.
COLLECT_BYTES = Limit("spark.topicloom.collectBytes", 256 << 20)
