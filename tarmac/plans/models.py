"""Model jobs: late-arrival risk of scheduled flights, and clusters of delay-cause mix."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.models import cause_mix_clusters, fit_and_score
from tarmac.plans import gold as G
from tarmac.plans import inputs


def arrival_delay_risk_model(silver: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Scores for the last `holdout_months` of flights from a model fitted on the earlier ones."""
    scores, _ = fit_and_score(silver, holdout_months)
    return scores


def airline_cause_clusters(silver: DataFrame, k: int = 4) -> DataFrame:
    return cause_mix_clusters(G.delay_cause_analysis(silver), k=k)


def arrival_delay_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    return arrival_delay_risk_model(inputs.silver(spark, root))


def airline_cause_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return airline_cause_clusters(inputs.silver(spark, root))
