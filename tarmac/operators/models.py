"""Learned models on flight data with Spark MLlib (distributed fitting and scoring)."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["airline_code", "origin_code", "dest_code", "dep_hour", "flight_month", "flight_day_of_week"]
NUMERIC = ["distance_filled"]


def risk_features(silver: DataFrame) -> DataFrame:
    """Schedule-time features of flown flights with a known arrival outcome, and the label."""
    return schedule_features(silver.filter((F.col("is_cancelled") == F.lit(False)) & F.col("is_arr_del15").isNotNull()))


def schedule_features(flights: DataFrame) -> DataFrame:
    """What is known before departure, for flights with or without an outcome (label is NULL without one)."""
    return flights.select(
        "flight_date",
        "airline_code",
        "flight_number",
        "origin_code",
        "dest_code",
        "crs_dep_min",
        "flight_month",
        "flight_day_of_week",
        F.coalesce(F.call_function("div", F.col("crs_dep_min"), F.lit(60)).cast("string"), F.lit("?")).alias(
            "dep_hour"
        ),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance_filled"),
        F.col("is_arr_del15").cast("double").alias("label"),
    ).filter(F.col("flight_date").isNotNull())


def risk_pipeline(reg: float = 0.01) -> Pipeline:
    ixs = [f"{c}_ix" for c in CATEGORICAL]
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=ixs, handleInvalid="keep", stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=ixs, outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[idx, enc, vec, lr])


def split_by_date(features: DataFrame, holdout_months: int = 3):
    """Past flights for training, the last `holdout_months` months of flight dates for scoring."""
    last = features.agg(F.max("flight_date")).first()[0]
    cutoff = F.add_months(F.trunc(F.lit(last), "month"), -(holdout_months - 1))
    return features.filter(F.col("flight_date") < cutoff), features.filter(F.col("flight_date") >= cutoff)


def fit_and_score(silver: DataFrame, holdout_months: int = 3, model_path: str = None):
    """Fits the late-arrival model on past flights and scores the later ones; returns (scores, auc).

    The fitted pipeline is saved (under the shared checkpoint folder unless
    `model_path` is given) and the saved model scores the later flights, so
    the same model can score future schedules in another job. The features are
    stored first: fitting and scoring read them many times, the flights once.
    """
    from pyspark.ml import PipelineModel

    from tarmac.session import scratch_dir

    spark = silver.sparkSession
    stage = scratch_dir(spark, "risk-features")
    risk_features(silver).write.parquet(stage)
    train, future = split_by_date(spark.read.parquet(stage), holdout_months)
    path = model_path or scratch_dir(spark, "risk-model")
    risk_pipeline().fit(train).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(future)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    out = scored.select(
        "flight_date",
        "airline_code",
        "flight_number",
        "origin_code",
        "dest_code",
        "crs_dep_min",
        vector_to_array(F.col("probability"))[1].alias("late_probability"),
        (F.col("label") == 1.0).alias("arrived_late"),
    )
    return out, auc


def score_schedule(flights: DataFrame, model_path: str) -> DataFrame:
    """Late-arrival probability of scheduled flights, which need no outcome, from a model saved by fit_and_score."""
    from pyspark.ml import PipelineModel

    rows = schedule_features(flights).drop("label")
    scored = PipelineModel.load(model_path).transform(rows)
    keys = ["flight_date", "airline_code", "flight_number", "origin_code", "dest_code", "crs_dep_min"]
    return scored.select(*keys, vector_to_array(F.col("probability"))[1].alias("late_probability"))


def cause_mix_clusters(causes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means over each airline-month's five cause shares (NULL share as 0); returns cluster per row."""
    shares = ["carrier_pct", "weather_pct", "nas_pct", "security_pct", "late_aircraft_pct"]
    rows = causes.select(
        "year_month",
        "airline_code",
        "delayed_flights",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in shares],
    )
    vec = VectorAssembler(inputCols=shares, outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vec)
    return model.transform(vec).select("year_month", "airline_code", "delayed_flights", *shares, "cluster")
