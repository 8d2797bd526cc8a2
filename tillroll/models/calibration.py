"""Calibration of predicted probabilities against the churn rates observed in a hold-out set."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from tillroll.sources import files
from tillroll.sources.publishing import get_current_version, new_version


@dataclass(frozen=True)
class Calibration:
    """An isotonic regression calibrator. Returns null if the hold-out set was empty.

    Interpolates linearly between the probabilities seen during fitting and is constant outside their range.
    """

    model: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, holdout_df: DataFrame, probability_col: str) -> "Calibration":
        """Fit the calibrator, aggregating by probability before the sort so frequent values do not cause skew."""
        if holdout_df.isEmpty():
            return cls(None)
        rates_df = holdout_df.groupBy(probability_col).agg(
            avg("churned").alias("rate"), count("*").alias("customers")
        )
        return cls(
            IsotonicRegression(
                featuresCol=probability_col, labelCol="rate", weightCol="customers"
            ).fit(rates_df)
        )

    def apply(
        self,
        scored_df: DataFrame,
        probability_col: str,
        output_col: str = "calibrated_probability",
    ) -> DataFrame:
        if self.model is None:
            return scored_df.withColumn(output_col, lit(None).cast("double"))
        return self.model.transform(
            scored_df,
            {
                self.model.featuresCol: probability_col,
                self.model.predictionCol: output_col,
            },
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        with new_version(spark, model_dir) as path:
            if self.model is not None:
                self.model.save(f"{path}/map")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Calibration":
        path = f"{get_current_version(spark, model_dir)}/map"
        return cls(
            IsotonicRegressionModel.load(path) if files.exists(spark, path) else None
        )
