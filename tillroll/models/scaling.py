"""Z-score scaling with the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, when


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and scales. Constant features have a scale of 1; means are None for empty input."""

    means: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> "Scaling":
        def build_stats_expr(name: str) -> Column:
            value = features[name].cast("double")
            constant_stats = array(F.min(value), lit(1.0))
            varying_stats = array(avg(value), stddev_pop(value))
            return (
                when(F.min(value) < F.max(value), varying_stats)
                .otherwise(constant_stats)
                .alias(name)
            )

        stats = df.agg(*map(build_stats_expr, features)).first()
        means, scales = zip(*stats)
        return cls(dict(zip(features, means)), dict(zip(features, scales)))

    def scores(self, features: Mapping[str, Column]) -> dict[str, Column]:
        """Return a z-score expression for each feature, keyed by `z_<feature>`."""
        return {
            f"z_{name}": (value.cast("double") - self.means[name]) / self.scales[name]
            for name, value in features.items()
        }
