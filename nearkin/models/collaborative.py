"""Biased matrix factorization: ratings as a global mean, user and business biases, and factors (Koren et al., 2009).

The model is fitted with alternating least squares (ALS). MLlib's ALS has no bias terms and collects all ratings of
a business in one task; here the normal equations are plain sums, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, coalesce, col, lit

from nearkin.functions.vectors import dot
from nearkin.kernels.dense import to_lists, to_matrix
from nearkin.operators.joins import lookup_join
from nearkin.sources.versions import VersionStore
from nearkin.sources.workspace import materialize

# Ridge penalties. Each bias (offset) is shrunk as if there were this many extra ratings with zero deviation.
OFFSET_PENALTY, FACTOR_PENALTY = 3.0, 15.0


@dataclass(frozen=True)
class RatingModel:
    """A fitted matrix factorization model. `mean` is None if there were no training ratings."""

    mean: float | None
    businesses: DataFrame
    """(business_id, business_offset, business_factors)."""
    users: DataFrame
    """(user_id, user_offset, user_factors)."""

    @classmethod
    def fit(cls, ratings: DataFrame, rank: int = 4, steps: int = 3) -> RatingModel:
        """Fit on (user_id, business_id, actual) rows. A user's repeated ratings of a business are averaged."""
        mean = ratings.agg(avg("actual")).first()[0]
        deviation = (avg("actual") - lit(mean)).alias("deviation")
        pairs = materialize(ratings.groupBy("user_id", "business_id").agg(deviation))

        initial_factors = array(
            *(F.hash("user_id", lit(i)) / 2.0**32 for i in range(rank))
        )
        users = (
            pairs.select("user_id")
            .distinct()
            .withColumns({"user_offset": lit(0.0), "user_factors": initial_factors})
        )
        for _ in range(steps):
            businesses = _solve_factors("business", pairs, "user", users, rank)
            users = _solve_factors("user", pairs, "business", businesses, rank)
        return cls(mean, businesses, users)

    def save(self, path: str) -> RatingModel:
        """Publish the model and return it reloaded from storage."""
        store = VersionStore(self.users.sparkSession, path)
        version = store.publish(
            {"businesses": self.businesses, "users": self.users}, {"mean": self.mean}
        )
        return RatingModel(
            version.facts["mean"], version.table("businesses"), version.table("users")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction` and `is_cold` to (user_id, business_id) rows. Unseen IDs get zero bias and factors."""
        joined = lookup_join(pairs, self.users, ["user_id"], "left")
        joined = lookup_join(joined, self.businesses, ["business_id"], "left")
        terms = [
            col("user_offset"),
            col("business_offset"),
            dot("user_factors", "business_factors"),
        ]
        prediction = sum((coalesce(term, lit(0.0)) for term in terms), lit(self.mean))
        is_cold = col("user_offset").isNull() | col("business_offset").isNull()
        return joined.select(
            *pairs.columns, is_cold.alias("is_cold"), prediction.alias("prediction")
        )


def _solve_factors(
    side: str, pairs: DataFrame, fixed_side: str, fixed_factors: DataFrame, rank: int
) -> DataFrame:
    """Solve for one side's biases and factors by ridge regression on the deviations, holding the other side fixed."""
    penalties = np.diag([OFFSET_PENALTY] + [FACTOR_PENALTY] * rank)

    @arrow_udf("array<double>")
    def solve(moments: pa.Array, targets: pa.Array) -> pa.Array:
        systems = to_matrix(moments).reshape(-1, *penalties.shape) + penalties
        return to_lists(
            np.linalg.solve(systems, to_matrix(targets)[:, :, None])[:, :, 0]
        )

    features = [lit(1.0), *(col(f"{fixed_side}_factors")[i] for i in range(rank))]
    residual = col("deviation") - col(f"{fixed_side}_offset")
    return materialize(
        lookup_join(pairs, fixed_factors, [f"{fixed_side}_id"])
        .groupBy(f"{side}_id")
        .agg(
            array(*(F.sum(x * y) for x in features for y in features)).alias("moments"),
            array(*(F.sum(x * residual) for x in features)).alias("targets"),
        )
        .withColumn("solution", solve("moments", "targets"))
        .select(f"{side}_id", col("solution")[0], F.slice("solution", 2, rank))
        .toDF(f"{side}_id", f"{side}_offset", f"{side}_factors")
    )
