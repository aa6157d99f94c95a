"""Model defaults and size limits that control how work is distributed across tasks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

DEFAULT_STATE = "QV"
VOCABULARY_SIZE = 10_000
COMPONENTS = 200
DEFAULT_TOP_N = 10
# Incremental tables are compacted into a full snapshot after this many versions.
COMPACT_EVERY = 16

# Vector norms, scores and relative singular values below this threshold are treated as numerical noise.
NOISE_TOLERANCE = 1e-6
# Scores are rounded to this many decimals for ranking, so that summation order cannot break ties.
RANK_DECIMALS = 9


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective limit for the Spark session of `df`."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join. Larger tables use a shuffle join.
BROADCAST_BYTES = Limit("spark.nearkin.broadcastBytes", 64 << 20)
# Salt buckets per join key for shuffle joins where Spark cannot handle skew automatically, such as in streaming.
JOIN_SALTS = Limit("spark.nearkin.joinSalts", 16)
# Maximum number of vector entries on either side of a similarity tile.
TILE_CELLS = Limit("spark.nearkin.tileCells", 8_000_000)
# Maximum sample size for fitting a search index. The broadcast centroids use at most one eighth of this.
INDEX_BYTES = Limit("spark.nearkin.indexBytes", 128 << 20)
# Maximum broadcast size per factorization pass. The driver holds up to five times this amount between passes.
BLOCK_BYTES = Limit("spark.nearkin.blockBytes", 128 << 20)
# Maximum number of passes for an exact factorization.
MAX_PASSES = Limit("spark.nearkin.maxPasses", 200)
