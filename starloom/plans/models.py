"""Models over the feed: impute missing schedule types, estimate yearly pay where none is given.

Both use Spark ML with hashed features (``HashingTF``, ``FeatureHasher``), so
no vocabulary is gathered on the driver and training is the distributed
gradient descent of the estimators. Each query holds out a deterministic share
of the labelled postings, all rows of a posting together, and reports the
model's held-out quality next to its predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.operators.dimensions import attach_key
from starloom.plans.feed import ORDER_COLUMNS, valid_feed_rows
from starloom.plans.staging import clean, stage
from starloom.session import checkpoint_dir
from starloom.sources.tables import TableFolder

# Factor that turns pay per period into pay per year (40-hour weeks, 260 working days).
YEARLY_FACTOR = {"yearly": 1.0, "monthly": 12.0, "a week": 52.0, "a day": 260.0, "hourly": 2080.0}

HOLDOUT_SHARE = 0.2

# A schedule type is learned from so many examples on; in a small table, this share of the labelled rows is enough.
LEAST_EXAMPLES, LEAST_SHARE = 10, 0.001


def _holdout(df: DataFrame, key: str) -> DataFrame:
    """Add ``_holdout``: a stable pseudo-random split on the row key, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000))
    return df.withColumn("_holdout", bucket < F.lit(int(HOLDOUT_SHARE * 1000)))


def with_learnable_types(labelled: DataFrame) -> DataFrame:
    """The labelled rows whose ``label_text`` has enough examples to learn it, however large the table is."""
    per_type = labelled.groupBy("label_text").agg(F.count("*").alias("n"))
    least = min(LEAST_EXAMPLES, LEAST_SHARE * labelled.count())
    # The types are few; without a broadcast, each pass of the training would shuffle all texts.
    return labelled.join(F.broadcast(per_type.where(F.col("n") >= least).select("label_text")), "label_text", "left_semi")


def schedule_type_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted schedule type for each valid feed record that lacks one.

    A multinomial logistic regression over TF-IDF of the words in title,
    description and extensions, trained on records that have a schedule type.
    Types with too few examples to learn are never predicted and count as errors. Columns:
    the record's position and job_id, the predicted type, the model's
    probability for it, and the accuracy on held-out labelled records.
    """
    rows = valid_feed_rows(TableFolder(spark, tables).raw_postings)
    rows = rows.select(
        *ORDER_COLUMNS,
        "job_id",
        F.when(F.col("schedule_type") != "", F.col("schedule_type")).alias("label_text"),
        F.concat_ws(" ", "title", "description", "extensions").alias("text"),
    )
    checkpoint_dir(spark)
    rows = _holdout(rows, "job_id").checkpoint()
    labelled = rows.where(F.col("label_text").isNotNull())
    common = with_learnable_types(labelled)
    indexer = StringIndexer(inputCol="label_text", outputCol="label")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="text", outputCol="words", pattern="\\W+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, family="multinomial"),
        ]
    )

    def predict(training: DataFrame, texts: DataFrame) -> DataFrame:
        indexed, *scoring = pipeline.fit(training).stages
        named = IndexToString(inputCol="prediction", outputCol="schedule_type", labels=indexed.labels)
        return PipelineModel([*scoring, named]).transform(texts)

    held = predict(common.where(~F.col("_holdout")), labelled.where("_holdout"))
    accuracy = held.agg(F.avg((F.col("schedule_type") == F.col("label_text")).cast("double")).alias("holdout_accuracy"))
    predicted = predict(common, rows.where(F.col("label_text").isNull()))
    out = predicted.select(
        *ORDER_COLUMNS,
        "job_id",
        "schedule_type",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    return out.withColumn("holdout_accuracy", accuracy.scalar())


def pay_estimate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated yearly pay for each feed posting that has no pay on any row, loaded or new.

    Trained on loaded facts and feed postings with pay, converted to a yearly
    figure by period. Features: hashed title words plus hashed company, city,
    state and schedule keys (the star's keys, so feed and fact rows share one
    feature space). A linear model on log pay. Columns: job_id, the estimate,
    and the held-out median absolute percentage error.
    """
    t = TableFolder(spark, tables)
    cleaned = clean(stage(None, t.raw_postings))
    feed = cleaned
    for table, (value_col, key_col) in S.DIMENSIONS.items():
        feed = attach_key(feed, t.read(table), value_col, key_col)
    cols = ["job_id", "title", "company_id", "city_id", "state_id", "schedule_type", "salary_type", "salary"]
    fact = t.read("fact_job", cols)
    both = feed.select(*cols, F.lit(True).alias("_from_feed")).unionByName(fact.withColumn("_from_feed", F.lit(False)))
    factor = F.coalesce(*[F.when(F.col("salary_type") == k, F.lit(v)) for k, v in YEARLY_FACTOR.items()])
    both = both.withColumn("yearly", F.col("salary") * factor).withColumn("_key", F.col("job_id"))
    checkpoint_dir(spark)
    both = _holdout(both, "_key").checkpoint()
    paid = both.where(F.col("yearly").isNotNull() & ~F.isnan("yearly") & (F.col("yearly") > 0)).withColumn(
        "label", F.log("yearly")
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="title", outputCol="words", pattern="\\W+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="title_tf", numFeatures=1 << 11),
            FeatureHasher(inputCols=["company_id", "city_id", "state_id", "schedule_type"], outputCol="keys", numFeatures=1 << 14),
            VectorAssembler(inputCols=["title_tf", "keys"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=50),
        ]
    )
    prep = paid.fillna("", subset=["title"])
    held = pipeline.fit(prep.where(~F.col("_holdout"))).transform(prep.where(F.col("_holdout")))
    ape = F.abs(F.exp("prediction") - F.col("yearly")) / F.col("yearly")
    error = held.agg(F.percentile_approx(ape, 0.5, 10_000).alias("holdout_median_ape"))
    model = pipeline.fit(prep)
    # One row per posting: the smallest feature tuple, so the choice never depends on partitioning.
    row = F.struct(*[c for c in cols if c != "job_id"])
    unpaid = both.fillna("", subset=["title"]).groupBy("job_id").agg(
        F.bool_or(F.col("salary").isNotNull() & ~F.isnan("salary")).alias("_paid"), F.min(F.when(F.col("_from_feed"), row)).alias("_r")
    )
    unpaid = unpaid.where(F.col("_r").isNotNull() & ~F.col("_paid")).select("job_id", "_r.*")
    estimates = model.transform(unpaid).select("job_id", F.exp("prediction").alias("estimated_yearly_pay"))
    return estimates.withColumn("holdout_median_ape", error.scalar())
