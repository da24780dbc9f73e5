"""Predict an incident's arrest probability with a model trained on earlier years."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, weekday

from blotter.functions.times import day_part
from blotter.jobs import job
from blotter.models.staging import read_valid
from blotter.operators.joins import lookup_join, materialize_for_size_stats
from blotter.storage.scratch import materialize

FEATURES = [
    "primary_crime_type",
    "iucr_code",
    "location_description",
    "day_part",
    "is_weekend",
    "is_domestic_violence",
]

# Pseudocount used to smooth each crime type's arrest rate toward the overall rate.
_TYPE_PRIOR_INCIDENTS = 2
# Precision of the Gaussian prior on each coefficient. Its effect shrinks with more training data.
_PRIOR_PRECISION = 10.0
_HASHED_FEATURES = 2**13


class NotConvergedError(RuntimeError):
    """Raised when the solver reaches its iteration limit before converging."""


@dataclass(frozen=True)
class ArrestModel:
    """Logistic regression that adjusts a crime type's arrest rate for IUCR code, location and time.

    All features are categorical, so training uses their distinct combinations, weighted by count.
    The number of combinations plateaus as the data grows, so iterations after the first scan are
    cheap.
    """

    overall_rate: float
    type_rates: DataFrame
    regression: PipelineModel | None = None

    @classmethod
    def fit(
        cls, valid_df: DataFrame, tolerance: float = 1e-3, max_iterations: int = 1000
    ) -> ArrestModel:
        """Fit the model on labeled rows. If there is only one class, only the rates are fitted.

        The solver converges when its gradient, or its improvement over recent iterations, is below
        `tolerance` times the loss. Raises `NotConvergedError` if it reaches `max_iterations`.
        """
        labeled_df = _with_features(valid_df.where("was_arrest_made IS NOT NULL"))
        label = col("was_arrest_made").cast("int").alias("label")
        counts_df = materialize(labeled_df.groupBy(*FEATURES, label).count())
        agg_exprs = [
            F.sum("count").alias("rows"),
            expr("sum(label * count) AS arrests"),
        ]
        num_rows, num_arrests = counts_df.agg(*agg_exprs).fillna(0).first()

        overall_rate = (num_arrests + 1) / (num_rows + 2)
        prior = _TYPE_PRIOR_INCIDENTS
        type_rate = (col("arrests") + prior * overall_rate) / (col("rows") + prior)
        type_totals_df = counts_df.groupBy("primary_crime_type").agg(*agg_exprs)
        rates_df = materialize_for_size_stats(
            type_totals_df.select("primary_crime_type", type_rate.alias("type_rate"))
        )
        baseline = cls(overall_rate, rates_df)
        if num_arrests in (0, num_rows):
            return baseline

        hasher = FeatureHasher(
            inputCols=["type_log_odds", *FEATURES],
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_rows,
            standardization=False,
            tol=tolerance,
            maxIter=max_iterations,
        )
        pipeline_model = Pipeline(stages=[hasher, regression]).fit(
            baseline._with_type_rate(counts_df)
        )
        if pipeline_model.stages[-1].summary.totalIterations >= max_iterations:
            raise NotConvergedError(
                f"No fit within {tolerance} after {max_iterations} iterations"
            )
        return cls(overall_rate, rates_df, pipeline_model)

    def score(self, valid_df: DataFrame) -> DataFrame:
        """Add `arrest_probability`. Null and unseen feature values do not contribute to it."""
        df = self._with_type_rate(_with_features(valid_df))
        probability = col("type_rate")
        if self.regression:
            df = self.regression.transform(df)
            probability = vector_to_array("probability")[1]
        return df.select(*valid_df.columns, probability.alias("arrest_probability"))

    def _with_type_rate(self, df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, self.type_rates, ["primary_crime_type"], spread_by=FEATURES
        )
        imputed_df = joined_df.fillna({"type_rate": self.overall_rate})
        return imputed_df.withColumn(
            "type_log_odds", expr("ln(type_rate / (1 - type_rate))")
        )


@job
def predict_arrest(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022
) -> DataFrame:
    """Train on the current extract through `last_training_year` and score later incidents."""
    valid_df = read_valid(spark, data_dir)
    is_training = col("incident_year") <= last_training_year
    scored_df = ArrestModel.fit(valid_df.where(is_training)).score(
        valid_df.where(~is_training)
    )
    output_columns = [
        "crime_id",
        "incident_datetime",
        "primary_crime_type",
        "was_arrest_made",
    ]
    return scored_df.select(*output_columns, "arrest_probability")


def _with_features(valid_df: DataFrame) -> DataFrame:
    return valid_df.withColumns(
        {
            "day_part": day_part("incident_datetime"),
            "is_weekend": weekday("incident_date") >= 5,
        }
    )
