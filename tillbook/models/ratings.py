"""Baseline model for predicting a customer's rating of a product.

A rating is modelled as the global mean plus a product bias and a customer bias. Most customers
write too few reviews to learn their preferences, but enough to estimate whether they tend to rate
high or low. The biases are fitted by alternating ridge regressions, each a simple aggregation.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import REVIEWS
from tillbook.sources.dataset import read_table
from tillbook.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

_LOWEST = REVIEWS.field("rating").minimum
_HIGHEST = REVIEWS.field("rating").maximum

# Decimal sums are independent of row order, which makes fitting deterministic.
_BIAS_TYPE = "decimal(12,6)"


@dataclass(frozen=True)
class RatingModel:
    mean: float
    product_biases: DataFrame
    customer_biases: DataFrame

    @staticmethod
    def fit(
        reviews: DataFrame, shrinkage: float = 3.0, num_iterations: int = 2
    ) -> "RatingModel":
        """Fit on ``reviews``, regularizing each bias with ``shrinkage`` average pseudo-reviews."""
        mean = reviews.agg(F.avg("rating")).first()[0]
        if mean is None:
            mean = (_LOWEST + _HIGHEST) / 2

        def fit_biases(entity: str, fixed_biases: DataFrame | None) -> DataFrame:
            df = reviews
            residual_sum = F.sum("rating") - F.count("*") * mean
            if fixed_biases is not None:
                id_col, bias_col = fixed_biases.columns
                df = df.join(fixed_biases, id_col)
                residual_sum = residual_sum - F.sum(bias_col)
            bias = (residual_sum / (F.count("*") + shrinkage)).cast(_BIAS_TYPE)
            return materialize(
                df.groupBy(f"{entity}_id").agg(bias.alias(f"{entity}_bias"))
            )

        customer_biases = None
        for _ in range(num_iterations):
            product_biases = fit_biases("product", customer_biases)
            customer_biases = fit_biases("customer", product_biases)
        return RatingModel(mean, product_biases, customer_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with a ``product_id`` and a ``customer_id``."""
        bias = F.zeroifnull("product_bias") + F.zeroifnull("customer_bias")
        rating = self.mean + bias.cast("double")
        clipped_rating = F.least(F.greatest(rating, F.lit(_LOWEST)), F.lit(_HIGHEST))
        return (
            pairs.join(self.product_biases, "product_id", "left")
            .join(self.customer_biases, "customer_id", "left")
            .select(*pairs.columns, clipped_rating.alias("predicted_rating"))
        )


def predict_review_ratings(
    reviews: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict ratings for those at or after it."""
    is_train = F.col("reviewed_at") < F.lit(cutoff)
    holdout = reviews.filter(~is_train).withColumnRenamed("id", "review_id")
    model = RatingModel.fit(reviews.filter(is_train))
    return model.predict(holdout.select("review_id", "product_id", "customer_id"))


def run_predict_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the latest reviews as a basis for recommendations."""
    return predict_review_ratings(read_table(spark, data_dir, "reviews"))
