"""Models learned with Spark ML: adoption likelihood scores and specimen clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corral.operators.stats import standardize
from corral.plans.cleaning import NO_OUTCOME
from corral.session import cut_lineage

ADOPTION = "Adoption"
CATEGORICAL = ("animal_type", "sex", "rp_status", "breed", "color")
# Outcomes on or after this quantile of outcome dates are held out and scored.
HOLDOUT_QUANTILE = 0.8
HASHED_FEATURES = 1 << 16


def adoption_examples(clean: DataFrame) -> DataFrame:
    """Rows with a known outcome: features plus ``label`` 1.0 for adoption, else 0.0."""
    rows = clean.where((F.col("outcome_type") != NO_OUTCOME) & F.col("outcome_date").isNotNull())
    return rows.select(
        "animal_id", "outcome_date", *CATEGORICAL,
        F.col("age_years").cast("double").alias("age_years"),
        (F.col("outcome_type") == ADOPTION).cast("double").alias("label"),
    )


def adoption_pipeline() -> Pipeline:
    # Hashing keeps categories out of the driver: no vocabulary is collected, and an
    # unseen breed or color simply lands in its hashed slot. NULLs add nothing.
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL, "age_years"], categoricalCols=list(CATEGORICAL),
        outputCol="features", numFeatures=HASHED_FEATURES,
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30)
    return Pipeline(stages=[hasher, model])


def adoption_classifier(clean: DataFrame, holdout_quantile: float = HOLDOUT_QUANTILE) -> DataFrame:
    """Train on earlier outcomes, score the later ones with an adoption probability.

    Returns the held-out rows with ``adoption_probability`` and the actual ``adopted`` flag.
    """
    examples = cut_lineage(adoption_examples(clean), "adoption-examples")
    day = F.unix_date("outcome_date")
    cutoff = examples.agg(F.percentile_approx(day, holdout_quantile, 10_000)).first()[0]
    train = examples.where(day < cutoff)
    held_out = examples.where(day >= cutoff)
    fitted = adoption_pipeline().fit(train)
    scored = fitted.transform(held_out)
    return scored.select(
        "animal_id", "outcome_date", "animal_type", "age_years",
        vector_to_array("probability")[1].alias("adoption_probability"),
        F.col("label").cast("boolean").alias("adopted"),
    )


def area_under_roc(scored: DataFrame) -> float:
    """Rank-based AUC of ``adoption_probability`` against ``adopted`` (ties counted half)."""
    ranked = scored.select("adoption_probability", F.col("adopted").cast("int").alias("y"))
    by_score = ranked.groupBy("adoption_probability").agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("adoption_probability").rowsBetween(Window.unboundedPreceding, -1)
    acc = by_score.select(
        "pos", (F.col("n") - F.col("pos")).alias("neg"),
        F.coalesce(F.sum(F.col("n") - F.col("pos")).over(w), F.lit(0)).alias("neg_below"),
    )
    r = acc.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("q"),
    ).first()
    return float(r["wins"] / (r["p"] * r["q"])) if r["p"] and r["q"] else float("nan")


MEASURES = ("legs", "mass_g", "body_temp_c", "lifespan_years")
CLUSTERS = 4


def cluster_specimens(measures: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """k-means clusters of specimens on their z-scored measurements.

    A missing or NaN measurement is scored 0, the column mean, so every specimen
    gets a cluster. Returns each specimen's cluster and its standardized values.
    """
    z = standardize(measures.select("specimen_id", "species", *MEASURES))
    filled = z.fillna(0.0, list(MEASURES))
    features = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("specimen_id", "species", *MEASURES, F.col("cluster").cast("int"))
