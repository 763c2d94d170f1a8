"""Why players are flagged: the features that raise their churn probability most."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.models import churn_probability
from ..session import checkpoint
from .features import scoring_dataset
from .models import flagged_players, load_churn_model, model_dir


def flagged_player_reasons(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Up to three reasons for each player that the saved model flags; fails when no model was fitted."""
    flagged = flagged_players(spark, root).select("user_id", "is_churned_proba")
    out = model_dir(spark, root)
    bundle, features = load_churn_model(spark, out)
    typical = {r["feature"]: r["typical"] for r in features.join(spark.read.parquet(f"{out}/typical"), "feature").orderBy("position").collect()}
    return reasons(bundle, typical, scoring_dataset(spark, root).join(flagged, "user_id"), top)


def reasons(bundle: PipelineModel, typical: dict[str, float], players: DataFrame, top: int = 3) -> DataFrame:
    """``(user_id, rank, feature, value, typical, effect, is_churned_proba)`` of wide rows that carry their probability.

    Every feature in turn takes its typical value while all others stay; the effect is by how much the probability
    falls. Only effects above 0 count, ties go by name, and values are those after cleaning.
    """
    prepare, *score = bundle.stages
    names = list(typical)
    cleaned = prepare.transform(players.drop("is_churned", "is_churned_proba")).select(
        "user_id", F.array(*[F.col(c).cast("double") for c in names]).alias("_values"))
    # One row per player is cleaned and kept; the variants are made, scored and reduced without another shuffle of them.
    cleaned = checkpoint(cleaned.join(players.select("user_id", "is_churned_proba"), "user_id"))
    usual = F.array(*[F.lit(float(typical[c])) for c in names])
    variants = (cleaned.withColumn("_usual", usual).select("*", F.posexplode("_values").alias("_at", "value"))
                .withColumn("typical", F.get("_usual", F.col("_at"))).where("value != typical"))
    changed = variants.select("user_id", "is_churned_proba", "value", "typical",
                              F.get(F.array(*map(F.lit, names)), F.col("_at")).alias("feature"),
                              *[F.when(F.col("_at") == i, F.lit(float(typical[c]))).otherwise(F.col("_values")[i]).alias(c)
                                for i, c in enumerate(names)])
    scored = churn_probability(PipelineModel(score).transform(changed)).withColumn("effect", F.col("is_churned_proba") - F.col("p"))
    order = Window.partitionBy("user_id").orderBy(F.desc("effect"), "feature")
    return (scored.where("effect > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("user_id", "rank", "feature", "value", "typical", "effect", "is_churned_proba"))
