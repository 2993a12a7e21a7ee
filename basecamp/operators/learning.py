"""Models learned from the bookings with Spark ML: segments, cancellation risk, ratings from text.

Features are built with DataFrame expressions and fitted with ``pyspark.ml``
estimators, which train by distributed passes over the data (k-means and
logistic regression aggregate per-partition statistics; naive Bayes needs a
single pass).  Fitted pipelines are saved, so the same model can score new
rows later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basecamp.functions.joins import left_join_non_null
from basecamp.functions.measures import days_between, ratio

HELD_OUT_MODULUS = 5


def held_out(key: str) -> Column:
    """Rows kept out of training (key divisible by 5), used to measure the model."""
    return F.pmod(F.col(key), F.lit(HELD_OUT_MODULUS)) == 0


# --- customer segments ------------------------------------------------------

SEGMENT_FEATURES = ["log_bookings", "log_spend", "cancel_share", "completed_share", "rating_given", "has_rating"]


def customer_features(customer_metrics: DataFrame) -> DataFrame:
    """Spending and booking-behaviour features per customer_metrics row."""
    bookings = F.col("total_bookings").cast("double")
    return customer_metrics.select(
        "customer_id",
        "first_name",
        "last_name",
        "total_bookings",
        "total_spent_usd",
        F.log1p(bookings).alias("log_bookings"),
        F.log1p(F.col("total_spent_usd").cast("double")).alias("log_spend"),
        F.coalesce(ratio(F.col("cancelled_bookings"), F.col("total_bookings")), F.lit(0.0)).alias("cancel_share"),
        F.coalesce(ratio(F.col("completed_bookings"), F.col("total_bookings")), F.lit(0.0)).alias("completed_share"),
        F.coalesce(F.col("avg_rating_given"), F.lit(0.0)).alias("rating_given"),
        F.col("avg_rating_given").isNotNull().cast("double").alias("has_rating"),
    )


def customer_segments(customer_metrics: DataFrame, k: int = 4, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Cluster customers into ``k`` segments by k-means on standardised behaviour features.

    The features are held while the model is fitted: k-means reads them twice
    side by side in one task, and needs the same rows in the same order.
    """
    features = customer_features(customer_metrics).persist()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    try:
        model = pipeline.fit(features)
    finally:
        features.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(features).select(
        "customer_id",
        "first_name",
        "last_name",
        F.col("segment").cast("int").alias("segment"),
        "total_bookings",
        "total_spent_usd",
        "cancel_share",
        F.when(F.col("has_rating") > 0, F.col("rating_given")).alias("avg_rating_given"),
    )


# --- cancellation risk ------------------------------------------------------

RISK_NUMERIC = [
    "lead_days",
    "lead_missing",
    "travelers",
    "travelers_missing",
    "price",
    "price_missing",
    "duration",
    "inactive",
    "booking_month",
    "prior_bookings",
    "prior_cancel_share",
]


def customer_history(stg_bookings: DataFrame) -> DataFrame:
    """Per (customer_id, booking_date): bookings and cancellations the customer made on earlier dates.

    Rows are first collapsed to one per customer and day, so the running
    window is bounded by the days a customer booked on, not by how many
    bookings a busy account holds.
    """
    per_day = (
        stg_bookings.where(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull())
        .groupBy("customer_id", "booking_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(F.col("status") == "cancelled", 1)).alias("_c"),
        )
    )
    earlier = Window.partitionBy("customer_id").orderBy("booking_date").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        "customer_id",
        "booking_date",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("prior_bookings"),
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("prior_cancelled"),
    )


def risk_features(stg_bookings: DataFrame, stg_adventures: DataFrame) -> DataFrame:
    """Booking, adventure and earlier-history features for every staged booking row."""
    adventures = stg_adventures.where(F.col("adventure_id").isNotNull()).dropDuplicates(["adventure_id"])
    lead = days_between("booking_date", "trip_date").cast("double")
    joined = left_join_non_null(
        left_join_non_null(stg_bookings, adventures.drop("adventure_name", "location"), "adventure_id"),
        customer_history(stg_bookings),
        ["customer_id", "booking_date"],
    )
    prior = F.coalesce(F.col("prior_bookings"), F.lit(0)).cast("double")
    return joined.select(
        "booking_id",
        "status",
        F.coalesce(lead, F.lit(0.0)).alias("lead_days"),
        lead.isNull().cast("double").alias("lead_missing"),
        F.coalesce(F.col("num_travelers").cast("double"), F.lit(0.0)).alias("travelers"),
        F.col("num_travelers").isNull().cast("double").alias("travelers_missing"),
        F.coalesce(F.col("price_usd").cast("double"), F.lit(0.0)).alias("price"),
        F.col("price_usd").isNull().cast("double").alias("price_missing"),
        F.coalesce(F.col("duration_days").cast("double"), F.lit(0.0)).alias("duration"),
        F.coalesce((F.col("is_active") == F.lit(False)).cast("double"), F.lit(0.0)).alias("inactive"),
        F.coalesce(F.month("booking_date").cast("double"), F.lit(0.0)).alias("booking_month"),
        F.log1p(prior).alias("prior_bookings"),
        F.coalesce(ratio(F.col("prior_cancelled"), prior), F.lit(0.0)).alias("prior_cancel_share"),
        F.coalesce(F.lower(F.trim("difficulty")), F.lit("unknown")).alias("difficulty_key"),
        F.coalesce(F.lower(F.trim("category")), F.lit("unknown")).alias("category_key"),
    )


def cancellation_risk_model(
    stg_bookings: DataFrame, stg_adventures: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Train on finished bookings outside the held-out set; score held-out finished and confirmed rows.

    Label: status exactly 'cancelled' (1) or 'completed' (0).  Returns
    booking_id, status and p_cancel, the predicted cancellation probability.
    """
    features = risk_features(stg_bookings, stg_adventures)
    labelled = features.where(F.col("status").isin("completed", "cancelled")).withColumn(
        "label", (F.col("status") == "cancelled").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["difficulty_key", "category_key"], outputCols=["_d", "_c"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_d", "_c"], outputCols=["_dv", "_cv"], handleInvalid="keep"),
            VectorAssembler(inputCols=RISK_NUMERIC + ["_dv", "_cv"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(labelled.where(~held_out("booking_id")))
    if model_path:
        model.write().overwrite().save(model_path)
    to_score = features.where(
        (F.col("status").isin("completed", "cancelled") & held_out("booking_id")) | (F.col("status") == "confirmed")
    )
    return model.transform(to_score).select(
        "booking_id", "status", vector_to_array("probability")[1].alias("p_cancel")
    )


# --- ratings from review text ----------------------------------------------


def normalised_text(column: str = "review_text") -> Column:
    """Review text with case and surrounding blanks removed."""
    return F.lower(F.trim(F.col(column)))


def median_class(probability: Column, classes: int) -> Column:
    """1-based class at which the cumulative predicted probability reaches one half (best for absolute error)."""
    p = vector_to_array(probability)
    cumulative = F.lit(0.0)
    below = F.lit(0)
    for j in range(classes - 1):
        cumulative = cumulative + F.coalesce(F.try_element_at(p, F.lit(j + 1)), F.lit(0.0))
        below = below + F.when(cumulative < 0.5, 1).otherwise(0)
    return (below + 1).cast("int")


def review_rating_model(stg_reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Learn star ratings from review text (multinomial naive Bayes on hashed words).

    Trains on rows with rating 1..5 and non-empty text outside the held-out
    set; predicts a rating for every review with non-empty text.
    """
    with_text = stg_reviews.where(F.col("review_text").isNotNull() & (F.col("review_text") != "")).withColumn(
        "_text", normalised_text()
    )
    labelled = with_text.where(F.col("rating").between(1, 5)).withColumn("label", (F.col("rating") - 1).cast("double"))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 18),
            NaiveBayes(featuresCol="_features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )
    model = pipeline.fit(labelled.where(~held_out("review_id")))
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(with_text).select("review_id", "rating", median_class(F.col("probability"), 5).alias("predicted_rating"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
