"""Baseline predictor that uses only published average ratings, for benchmarking models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.functions.numbers import clip
from starcast.operators.businesses import get_latest_businesses, mean_stars
from starcast.operators.joins import join_user_and_business
from starcast.operators.users import get_current_user_stars, compute_mean_user_stars
from starcast.session import run_in_parallel
from starcast.storage.scratch import materialize


@dataclass(frozen=True)
class Baseline:
    """Predicts the user's published average plus the business's deviation from `business_mean`."""

    users: DataFrame
    businesses: DataFrame
    user_mean: float
    business_mean: float

    @classmethod
    def fit(
        cls, accounts: DataFrame, records: DataFrame, *listing_fields: str
    ) -> "Baseline":
        """Fit on account and business records. `explain` output includes `listing_fields`."""

        def fit_users() -> tuple[DataFrame, float]:
            df = materialize(get_current_user_stars(accounts), "users")
            return df, compute_mean_user_stars(df)

        def fit_businesses() -> tuple[DataFrame, float]:
            df = materialize(
                get_latest_businesses(records, "stars", *listing_fields), "businesses"
            )
            return df.withColumnRenamed("stars", "business_stars"), mean_stars(df)

        tables, means = zip(
            *run_in_parallel(records.sparkSession, fit_users, fit_businesses)
        )
        return cls(*tables, *means)

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add the clipped `prediction` along with its input and intermediate columns."""
        joined = join_user_and_business(pairs, self.users, self.businesses).withColumns(
            {
                f"{side}_known": col(f"{side}_stars").isNotNull()
                for side in ("user", "business")
            }
        )
        filled = joined.fillna(
            {"user_stars": self.user_mean, "business_stars": self.business_mean}
        )
        raw_score = col("user_stars") + (col("business_stars") - self.business_mean)
        return filled.withColumns(
            {"raw_prediction": raw_score, "prediction": clip(raw_score)}
        )

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add only the clipped prediction, as `output_col`."""
        return self.explain(pairs).select(
            *pairs.columns, col("prediction").alias(output_col)
        )
