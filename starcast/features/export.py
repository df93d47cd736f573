"""Export the training set as a numeric feature matrix for external ML libraries."""

from pyspark.sql import DataFrame

from starcast.features.store import FeatureStore
from starcast.storage.files import Location
from starcast.storage.outputs import replacing_output

NAMES_FILE = "_feature_names.json"


def write_feature_matrix(
    store: FeatureStore, ratings: DataFrame, path: str
) -> DataFrame:
    """Write each rating's `label` and `features` array to Parquet, and read the result back.

    The ordered feature names and category vocabulary are saved to `NAMES_FILE` in the same folder.
    """
    spark = ratings.sparkSession
    matrix = store.with_vectors(ratings).withColumnRenamed("stars", "label")
    with replacing_output(spark, path) as staging_path:
        # All features share one column, which the default codec compresses poorly.
        matrix.write.parquet(staging_path, compression="zstd")
        metadata = {
            "feature_names": store.feature_names,
            "vocabulary": store.vocabulary,
        }
        Location(spark, f"{staging_path}/{NAMES_FILE}").write_json(metadata)
    return spark.read.schema(matrix.schema).parquet(path)
