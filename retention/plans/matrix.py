"""The model matrix shared by the sampling, selection and modelling jobs.

wide dataset -> preparer fitted on labelled rows -> min-max bounds fitted on labelled rows
-> labelled rows, split 70 / 30 per class with a seeded hash rank.

Each job materialises the prepared frame once (a reliable checkpoint in the shared folder),
since the statistics passes and iterative fits would otherwise recompute the wide plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as R
from ..operators.sampling import stratified_split
from ..session import checkpoint
from .cleaning import feature_columns, fit_preparer, labelled
from .features import wide_dataset
from .presets import SEED


@dataclass
class Matrix:
    wide: DataFrame
    preparer: R.PreparerModel
    bounds: dict
    scaled: DataFrame          # every player, prepared and scaled
    features: list[str]        # feature columns in model order

    def labelled(self) -> DataFrame:
        return labelled(self.scaled)

    def scoring(self) -> DataFrame:
        return self.scaled.filter(F.col("is_churned").isNull())

    def split(self, seed=SEED) -> DataFrame:
        """Labelled rows with ``split`` = 'train' / 'test' (exact class shares)."""
        return stratified_split(self.labelled(), "user_id", "is_churned", seed)

    def vectors(self, df: DataFrame, features: list[str] | None = None) -> DataFrame:
        """(user_id, is_churned, features array<double>) in model order."""
        cols = features or self.features
        return df.select("user_id", "is_churned", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def build_matrix(spark: SparkSession, root: str, drop_less: bool = True) -> Matrix:
    wide = checkpoint(wide_dataset(spark, root))
    prep = fit_preparer(wide)
    prepared = prep.transform(wide)
    cols = feature_columns(prepared)
    bounds = R.minmax_bounds(labelled(prepared), cols)
    scaled = checkpoint(R.minmax_scale(prepared, bounds))
    return Matrix(wide, prep, bounds, scaled, feature_columns(scaled, drop_less=drop_less))
