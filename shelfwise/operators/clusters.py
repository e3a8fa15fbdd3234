"""Size-curve clusters: base SKUs grouped by how their sales split over sizes.

Each base SKU with positive trailing sales becomes a vector of size-label
shares (one dimension per label seen in the data); K-means from Spark ML
groups the vectors, and every cluster's centre is the typical size split
that a new product of that shape can borrow.  Vectors are built with
built-in expressions; the model is trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.sales import DEFAULT_MONTHS, size_curve_share


def size_curve_vectors(shares: DataFrame) -> tuple[DataFrame, list[str]]:
    """(sku, features) with one share per size label, and the labels in feature order."""
    labels = [r.size_label for r in shares.select("size_label").distinct().orderBy("size_label").collect()]
    index = {label: i for i, label in enumerate(labels)}
    mapping = F.create_map(*[x for label, i in index.items() for x in (F.lit(label), F.lit(i))])
    per_sku = shares.groupBy("sku").agg(
        F.map_from_entries(F.collect_list(F.struct(mapping[F.col("size_label")], F.col("share").cast("double")))).alias("_m")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(len(labels) - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    return per_sku.select("sku", array_to_vector(dense).alias("features")), labels


def size_curve_clusters(
    order_items: DataFrame,
    variants: DataFrame,
    sku_catalog: DataFrame,
    as_of=None,
    months: int = DEFAULT_MONTHS,
    k: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Cluster of every selling base SKU, its category and the cluster's typical size split."""
    from shelfwise.plans.workspace import shared_dir

    shared_dir(order_items.sparkSession)
    # One row per (SKU, size label), checkpointed so that listing the labels, training and
    # assigning clusters read it instead of scanning the sales three times.
    shares = size_curve_share(order_items, variants, as_of, months).checkpoint(eager=True)
    vectors, labels = size_curve_vectors(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors)
    centres = [
        (i, {label: float(v) for label, v in zip(labels, c) if v > 0})
        for i, c in enumerate(model.clusterCenters())
    ]
    spark = vectors.sparkSession
    splits = F.broadcast(spark.createDataFrame(centres, "cluster int, typical_split map<string,double>"))
    cats = (
        sku_catalog.groupBy(F.col("base_sku").alias("_cat_sku")).agg(F.min("category").alias("category"))
    )
    return (
        assigned.join(splits, "cluster")
        .join(cats, F.col("sku") == F.col("_cat_sku"), "left")
        .select("sku", "category", F.col("cluster").cast("int"), "typical_split")
    )

