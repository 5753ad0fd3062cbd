"""User segmentation and lookalike modelling based on reading interests."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweave.models import learning
from adweave.operators.joins import lookup_join
from adweave.operators.ordering import with_running_total
from adweave.storage.scratch import materialize, new_scratch_path

N_SEGMENTS = 8
LOOKALIKE_PRIOR_STRENGTH = 1.0


def build_unit_vectors(user_tags_df: DataFrame, model_dir: str) -> DataFrame:
    """Materialize each user's ``n_tags`` and L2-normalized tag weights (``features``).

    ``user_tags_df`` must be materialized. Each tag gets its own vector index, recorded in the
    ``vocabulary`` table under ``model_dir``.
    """
    spark = user_tags_df.sparkSession
    indexed_tags_df, vocab_size = with_running_total(
        user_tags_df.select("tag").distinct(), ["tag"]
    )
    indexed_tags_df.selectExpr("tag", "int(start) AS index").write.parquet(
        f"{model_dir}/vocabulary"
    )
    vocab_df = spark.read.parquet(f"{model_dir}/vocabulary")
    entries_df = (
        lookup_join(user_tags_df, vocab_df, ["tag"], "inner", stored=True)
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_tags"),
            F.expr("sqrt(sum(pow(weight, 2))) AS length"),
            F.expr("sort_array(collect_list(struct(index, weight))) AS entries"),
        )
    )
    # This struct matches the Parquet layout of a sparse vector, so no Python UDF is needed.
    sparse_vector_expr = f"""struct(
        0Y AS type, {max(vocab_size, 1)} AS size, entries.index AS indices,
        transform(entries.weight, weight -> weight / length) AS values
    )"""
    path = new_scratch_path(spark, "vectors")
    entries_df.selectExpr(
        "user_id", "n_tags", f"{sparse_vector_expr} AS features"
    ).write.parquet(path)
    schema = StructType.fromDDL("user_id string, n_tags bigint").add(
        "features", VectorUDT()
    )
    return spark.read.schema(schema).parquet(path)


def segment_users(
    user_tags_df: DataFrame, model_dir: str, segments: int = N_SEGMENTS
) -> DataFrame:
    """Assign each user a ``segment`` with k-means, and save the segment sizes and centroids."""
    user_tags_df = materialize(user_tags_df)
    vectors_df = build_unit_vectors(user_tags_df, model_dir)
    n_users = vectors_df.count()
    if n_users == 0:
        return vectors_df.select("user_id", "n_tags", F.lit(0).alias("segment"))

    # Initial centroids depend on partitioning and row order, so fix both for reproducibility.
    n_partitions = learning.get_num_training_partitions(n_users)
    train_df = vectors_df.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    kmeans = KMeans(
        k=segments,
        predictionCol="segment",
        maxIter=learning.MAX_ITERATIONS,
        tol=0.01,
        seed=1,
    )
    assignments_df = (
        kmeans.fit(train_df)
        .transform(vectors_df)
        .select("user_id", "n_tags", "segment")
    )
    assignments_df = materialize(assignments_df)
    _save_segments(user_tags_df, assignments_df, model_dir)
    return assignments_df


def _save_segments(
    user_tags_df: DataFrame, assignments_df: DataFrame, model_dir: str
) -> None:
    """Save segment sizes and centroids. For readability, centroids use tags rather than indices."""
    assignments_df.groupBy("segment").agg(F.count("*").alias("n_users")).write.parquet(
        f"{model_dir}/sizes"
    )
    sizes_df = assignments_df.sparkSession.read.parquet(f"{model_dir}/sizes")
    norms_df = user_tags_df.groupBy("user_id").agg(
        F.expr("sqrt(sum(pow(weight, 2))) AS length")
    )
    users_df = materialize(assignments_df.join(norms_df, "user_id").drop("n_tags"))
    weight_sums_df = (
        lookup_join(user_tags_df, users_df, ["user_id"], "inner", stored=True)
        .groupBy("segment", "tag")
        .agg(F.expr("sum(weight / length) AS total"))
    )
    centroids_df = lookup_join(
        weight_sums_df, sizes_df, ["segment"], "inner"
    ).selectExpr("segment", "tag", "total / n_users AS weight")
    centroids_df.write.parquet(f"{model_dir}/centres")


def score_lookalikes(
    user_tags_df: DataFrame, audience_df: DataFrame, model_dir: str
) -> DataFrame:
    """Compute a ``score`` for how closely each user's tags resemble those of the seed audience.

    Users outside ``audience_df`` are the targeting candidates and are also written to ``prospects``.
    """
    members_df = (
        audience_df.select("user_id").distinct().withColumn("in_audience", F.lit(True))
    )
    vectors_df = build_unit_vectors(materialize(user_tags_df), model_dir)
    users_df = materialize(vectors_df.join(members_df, "user_id", "left").fillna(False))
    model = learning.fit_classifier(
        users_df, "in_audience", model_dir, LOOKALIKE_PRIOR_STRENGTH
    )
    scored_df = learning.with_probability(model, users_df, "score")
    scored_df.filter("NOT in_audience").select("user_id", "score").write.parquet(
        f"{model_dir}/prospects"
    )
    return scored_df.select("user_id", "in_audience", "score")
