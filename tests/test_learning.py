"""Learned models meet their accuracy targets on held-out rows."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basecamp import jobs
from basecamp.operators import learning


def test_cancellation_risk_is_calibrated_and_ranks(spark, sf_mid, scratch_dir):
    scored = jobs.cancellation_risk_model(spark, sf_mid, root=scratch_dir)
    assert scored.columns == ["booking_id", "status", "p_cancel"]
    assert scored.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    held = scored.where(F.col("status").isin("completed", "cancelled")).withColumn(
        "y", (F.col("status") == "cancelled").cast("double")
    )
    assert held.where(F.pmod("booking_id", 5) != 0).count() == 0
    mean_p, share, n = held.agg(F.avg("p_cancel"), F.avg("y"), F.count("*")).first()
    assert abs(mean_p - share) <= 0.03
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="y").evaluate(held)
    assert auc >= (0.58 if n >= 10_000 else 0.5)
    confirmed = jobs.stg_bookings(spark, sf_mid).where(F.col("status") == "confirmed").count()
    assert scored.where(F.col("status") == "confirmed").count() == confirmed


def test_review_rating_beats_the_most_common_rating(spark, sf_mid, scratch_dir):
    predicted = jobs.review_rating_model(spark, sf_mid, root=scratch_dir)
    with_text = jobs.stg_reviews(spark, sf_mid).where(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
    assert predicted.count() == with_text.count()
    assert predicted.where(~F.col("predicted_rating").between(1, 5)).count() == 0
    held = predicted.where(F.col("rating").between(1, 5) & (F.pmod("review_id", 5) == 0))
    mae = held.agg(F.avg(F.abs(F.col("rating") - F.col("predicted_rating")))).first()[0]
    baseline = held.agg(F.avg(F.abs(F.col("rating") - F.lit(5)))).first()[0]
    assert mae <= 0.6 and mae < baseline


def test_rating_ignores_case_and_blanks(spark):
    # Made-up reviews: two spellings of each text must get the same prediction.
    rows = [(i, 5 if i % 2 else 1, ("Superb guides, wonderful views." if i % 2 else "Late pickup, broken tents.")) for i in range(1, 200)]
    rows += [(1001, 5, "  SUPERB GUIDES, WONDERFUL VIEWS.  "), (1002, 1, "late PICKUP, broken tents.\n")]
    reviews = spark.createDataFrame(rows, "review_id long, rating int, review_text string")
    out = {r["review_id"]: r["predicted_rating"] for r in learning.review_rating_model(reviews).collect()}
    assert out[1001] == out[1] and out[1002] == out[2]


def test_segments_cover_every_customer(spark, sf_small, scratch_dir):
    segments = jobs.customer_segments(spark, sf_small, k=4, root=scratch_dir)
    metrics = jobs.customer_metrics(spark, sf_small)
    assert segments.count() == metrics.count()
    assert {r[0] for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_segments_of_customers_from_sorted_joins(spark, sf_small, scratch_dir):
    """Tables too large to broadcast are joined by sorting."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    try:
        segments = jobs.customer_segments(spark, sf_small, root=scratch_dir)
        assert segments.count() == jobs.customer_metrics(spark, sf_small).count()
    finally:
        for name in names:
            spark.conf.unset(name)
