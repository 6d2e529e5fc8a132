"""K-means segmentation of store locations on their unscaled sales totals.

Features are ``[totalqty, totalamount]`` as doubles, not scaled, so the
measure with the larger spread dominates the distance.  Fitting uses
``pyspark.ml.clustering.KMeans`` (distributed k-means||, Lloyd iterations on
the executors); only the ``k`` centres come back to the driver.  Clusters are
renumbered by ascending amount centre, then quantity centre, so labels do not
depend on the random initialisation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

K = 3
MAX_ITER = 20
SEED = 20
#: Points are dealt into so many partitions before fitting, whatever the session's settings.
FIT_PARTITIONS = 32
QTY = "totalqty"
AMOUNT = "totalamount"


def _required(column: str) -> Column:
    message = F.lit(f"a location has a null {column}; segments need both totals")
    return F.when(F.col(column).isNull(), F.raise_error(message)).otherwise(F.col(column)).cast("double")


def assemble_features(sales: DataFrame) -> DataFrame:
    """Adds ``features = [totalqty, totalamount]`` as doubles; a null total fails the job."""
    return sales.withColumn("features", F.array(_required(QTY), _required(AMOUNT)))


@dataclass(frozen=True)
class Segmentation:
    centres: list[tuple[float, float]]  # in cluster-number order

    def nearest(self, features: str = "features") -> Column:
        """Number of the nearest centre; of equally near ones the lowest."""
        point = F.col(features)
        distances = [
            F.struct(((point[0] - q) * (point[0] - q) + (point[1] - a) * (point[1] - a)).alias("distance"),
                     F.lit(number).alias("number"))
            for number, (q, a) in enumerate(self.centres)
        ]
        return F.array_min(F.array(*distances))["number"]


def _vectors(features: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=["_q", "_a"], outputCol="_vec", handleInvalid="error")
    split = features.withColumn("_q", F.col("features")[0]).withColumn("_a", F.col("features")[1])
    return assembler.transform(split)


def fit(features: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> Segmentation:
    """Fits k-means (squared Euclidean) to the ``features`` column.

    The random start depends on where each point lies, so points are dealt and sorted by
    value first; the same points then give the same centres, however they are stored.
    """
    features = features.select("features").repartition(FIT_PARTITIONS, "features").sortWithinPartitions("features")
    kmeans = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_vec", predictionCol="raw_prediction",
                    distanceMeasure="euclidean")
    model = kmeans.fit(_vectors(features))
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    return Segmentation(sorted(centres, key=lambda c: (c[1], c[0])))


def assign(features: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Adds ``prediction``: the cluster number of the nearest centre, ties to the lower number."""
    return features.withColumn("prediction", segmentation.nearest())


def centres_frame(spark: SparkSession, segmentation: Segmentation, assigned: DataFrame) -> DataFrame:
    """One row per cluster: number, centre coordinates and the number of points nearest to it."""
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("qty_centre", T.DoubleType(), False),
            T.StructField("amount_centre", T.DoubleType(), False),
        ]
    )
    centres = spark.createDataFrame(
        [(i, q, a) for i, (q, a) in enumerate(segmentation.centres)], schema
    )
    sizes = assigned.groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return (
        centres.join(F.broadcast(sizes), "cluster", "left")
        .select("cluster", "qty_centre", "amount_centre", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
        .orderBy("cluster")
    )
