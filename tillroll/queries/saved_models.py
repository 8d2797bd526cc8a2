"""Model cache locations for the named queries.

Training queries always refit. Inference queries load the model that this Spark application saved
for identical training data, and fit and save it first on a cache miss. The directory name includes
a fingerprint of the training data, so a model trained on different data is never reused.
"""

from pyspark.sql import DataFrame

from tillroll.models.training import fingerprint
from tillroll.plans.outputs import Outputs
from tillroll.sources.publishing import list_published_versions
from tillroll.sources.scratch import get_application_folder


def get_model_outputs(train_df: DataFrame, prefix: str) -> Outputs:
    spark = train_df.sparkSession
    return Outputs(
        spark, f"{get_application_folder(spark)}/{prefix}-{fingerprint(train_df)}"
    )


def has_model(outputs: Outputs, name: str) -> bool:
    return bool(list_published_versions(outputs.spark, outputs.model_folder(name)))
