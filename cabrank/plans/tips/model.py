"""A trained tip model. Scoring uses only column arithmetic and lookup joins, so it also runs on streams."""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from cabrank.operators.sizing import broadcast_if_small
from cabrank.plans.tips.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    finite_or_null,
)
from cabrank.schemas import TIP_FEATURES
from cabrank.sources.parquet_files import write_parquet

PREDICTION = "predicted_tip_amount"
INTERCEPT = "intercept"
NULL_CATEGORY = "_null"
TERM_SCHEMA = "feature string, category string, weight double, mean double"


class _Feature(NamedTuple):
    """A feature's contribution to the mean prediction and, for numeric features, its weight and mean."""

    mean_part: float = 0.0
    weight: float = 0.0
    mean: float = 0.0


@dataclass(frozen=True)
class TipModel:
    """Linear tip model. `terms` has one row per weight, with the mean of its input over the training set.

    For numeric features, the mean is also used to impute missing values. For categories, it is the relative
    frequency. `category` is '' for the intercept and numeric features, and null for the null category.
    """

    terms: DataFrame

    def save(self, path: str, replace: bool = True) -> None:
        """Write the weights, categories and fill values needed for scoring to Parquet."""
        write_parquet(self.terms.coalesce(1), path, replace=replace)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TipModel":
        return cls(spark.read.schema(TERM_SCHEMA).parquet(path))

    def weights(self) -> DataFrame:
        """Return one row per weight, with the fill value of each numeric feature."""
        return self.terms.select(
            "feature",
            coalesce("category", lit(NULL_CATEGORY)).alias("category"),
            "weight",
            when(col("feature").isin(*NUMERIC_FEATURES), col("mean")).alias(
                "fill_value"
            ),
        )

    def predict(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add the predicted tip as the `output` column."""
        scored_df, contributions = self._score(df)
        return scored_df.select(
            *df.columns, self._prediction(contributions).alias(output)
        )

    def serve(self, df: DataFrame) -> DataFrame:
        """Add the predicted tip and each row's count of categories not seen during training."""
        scored_df, contributions = self._score(df)
        unseen_count = reduce(
            add,
            (isnull(f"_{name}_weight").cast("int") for name in CATEGORICAL_FEATURES),
        )
        prediction = self._prediction(contributions).alias(PREDICTION)
        return scored_df.select(
            *df.columns, unseen_count.alias("unseen_categories"), prediction
        )

    def explain(self, df: DataFrame, top_n: int = 3) -> DataFrame:
        """Add the prediction, broken down into a baseline, the `top_n` feature attributions and the remainder.

        The baseline is the mean prediction. A feature's attribution is its contribution minus its mean contribution.
        """
        scored_df, contributions = self._score(df)
        attributions = {
            name: contribution - self._mean_part(name)
            for name, contribution in contributions.items()
        }
        ranked = sort_array(
            array(
                *(
                    struct(
                        (-F.abs(value)).alias("rank"),
                        lit(name).alias("feature"),
                        value.alias("attribution"),
                    )
                    for name, value in attributions.items()
                )
            )
        )
        entries = [col("_ranked")[position] for position in range(len(contributions))]
        return scored_df.withColumn("_ranked", ranked).select(
            *df.columns,
            self._prediction(contributions).alias(PREDICTION),
            lit(sum(map(self._mean_part, (INTERCEPT, *TIP_FEATURES)))).alias(
                "baseline"
            ),
            array(*(entry.dropFields("rank") for entry in entries[:top_n])).alias(
                "top_features"
            ),
            reduce(
                add, (entry["attribution"] for entry in entries[top_n:]), lit(0.0)
            ).alias("other_attribution"),
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return one row of regression metrics. R2 and explained variance are null if all labels are equal."""
        error = col(LABEL) - col(PREDICTION)
        variance = when(F.min(LABEL) < F.max(LABEL), var_pop(LABEL))
        return self.predict(df).agg(
            count("*").alias("row_count"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            avg(error * error).alias("mean_squared_error"),
            (1 - try_divide(avg(error * error), variance)).alias("r2_score"),
            (1 - try_divide(var_pop(error), variance)).alias("explained_variance"),
        )

    @cached_property
    def _features(self) -> dict[str, _Feature]:
        grouped_terms = self.terms.fillna(0.0, ["mean"]).groupBy("feature")
        rows = grouped_terms.agg(
            F.sum(col("weight") * col("mean")), F.max("weight"), F.max("mean")
        ).collect()
        return {feature: _Feature(*stats) for feature, *stats in rows}

    def _mean_part(self, feature: str) -> float:
        return self._features.get(feature, _Feature()).mean_part

    def _prediction(self, contributions: dict[str, Column]) -> Column:
        return reduce(add, contributions.values(), lit(self._mean_part(INTERCEPT)))

    def _score(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` joined with the category weights, and each feature's contribution to the prediction."""
        contributions = {}
        for name in NUMERIC_FEATURES:
            contributions[name] = (
                coalesce(finite_or_null(name), lit(self._features[name].mean))
                * self._features[name].weight
            )
        for name in CATEGORICAL_FEATURES:
            feature_terms = self.terms.filter(col("feature") == name)
            lookup_df = feature_terms.select("category", "weight").toDF(
                f"_{name}", f"_{name}_weight"
            )
            df = df.join(
                broadcast_if_small(lookup_df),
                col(name).eqNullSafe(col(f"_{name}")),
                "left",
            )
            contributions[name] = coalesce(f"_{name}_weight", lit(0.0))
        return df, contributions
