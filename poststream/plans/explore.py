"""Explore an archive and train the text clustering model.

The job reads the archive once into cached records, writes its reports
(sample lines as indented JSON, the merged schema, author fields of the first
records, counts per author language) to a report folder and prints short
previews, fits k-means on the hashed bigram counts of every text, saves the
centres only if no model exists yet, and returns example records with the
cluster of the centres fitted in this run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.functions import jsonx
from poststream.operators import archive, clustering
from poststream.sources.tables import spread


def explore_and_train(spark: SparkSession, lines: DataFrame, model_dir: str, report_dir: str,
                      k: int = 10, max_iter: int = 100, seed: int = 42, examples: int = 100,
                      sample: int = 5, first: int = 1000,
                      fields=archive.RECORD_FIELDS) -> DataFrame:
    """Run the job. ``fields`` says where records keep their fields, see
    :data:`poststream.operators.archive.RECORD_FIELDS`."""
    lines = spread(lines)
    # Sample: the first lines of the archive as indented JSON.
    head = archive.head_sample(lines, sample)
    head = head.withColumn("pretty", F.when(
        jsonx.is_json_value(jsonx.wrapped_variant("line")), jsonx.indent_json("line"))
        .otherwise(F.col("line")))
    head.write.mode("overwrite").parquet(f"{report_dir}/sample")
    for row in spark.read.parquet(f"{report_dir}/sample").orderBy("seq").collect():
        print(row["pretty"])

    # Records are parsed once and kept for the reports and the training set.
    records = archive.parse_records(lines, fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        schema = archive.schema_report(spark, lines)
        schema.write.mode("overwrite").parquet(f"{report_dir}/schema")
        spark.read.parquet(f"{report_dir}/schema").orderBy("path").show(200, truncate=False)

        archive.post_fields(lines, first, fields).write.mode("overwrite").parquet(
            f"{report_dir}/fields")
        counts = archive.top_languages(archive.language_counts(records), 1000)
        counts.write.mode("overwrite").parquet(f"{report_dir}/languages")
        spark.read.parquet(f"{report_dir}/languages").orderBy("rank").show(20, truncate=False)

        texts = records.filter(F.col("text").isNotNull())
        vectors = clustering.training_vectors(texts)
        model, cost = clustering.fit_kmeans(vectors, k=k, max_iter=max_iter, seed=seed)
        wrote = clustering.save_model(spark, model, model_dir)
        print(f"k-means fitted: {model.k} centres, cost {cost:.3f}; "
              f"model {'written to' if wrote else 'already present at'} {model_dir}")

        order = archive.ARCHIVE_ORDER
        scored = clustering.assign_clusters(texts.orderBy(*order).limit(examples), model)
        return scored.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
                             "text", "cluster")
    finally:
        records.unpersist()
