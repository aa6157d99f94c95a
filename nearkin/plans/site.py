"""Source tables of a review site and the derived datasets shared by most jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.models.corpus import Corpus
from nearkin.models.latent import LatentModel
from nearkin.operators.cleaning import Lexicon
from nearkin.operators.documents import filter_reviews_by_business
from nearkin.operators.merging import (
    deduplicate_reviews,
    fingerprint,
    get_latest_lines,
    merge_businesses,
    merge_reviews,
)
from nearkin.settings import COMPONENTS, VOCABULARY_SIZE
from nearkin.sources.json_lines import decode_lines
from nearkin.sources.tables import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    read_table,
    repartition_small_scan,
)
from nearkin.sources.versions import VersionStore
from nearkin.sources.word_lists import parse_stems, parse_stopwords
from nearkin.sources.workspace import materialize


class Site:
    """Access to the stored tables in `data_dir` and the incoming `review_lines` and `business_lines` batches."""

    def __init__(
        self, spark: SparkSession, data_dir: str, review_lines: str = "review_lines"
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.review_lines = review_lines

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @property
    def requests(self) -> DataFrame:
        """Recommendation requests, deduplicated to remove retries."""
        return self.table("rec_requests").distinct()

    @cached_property
    def review_texts(self) -> DataFrame:
        """Reviews partitioned across all cores for text processing."""
        return repartition_small_scan(self.reviews)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(
            parse_stopwords(self.table("stop_lines")),
            parse_stems(self.table("stem_lines")),
        )

    def corpus(
        self, state: str | None = None, vocab_size: int = VOCABULARY_SIZE
    ) -> Corpus:
        """Build a corpus with one document per business, for one state or all states."""
        return Corpus.of_businesses(
            self.review_texts, self.businesses, self.lexicon, state, vocab_size
        )

    def model(self, state: str, k: int = COMPONENTS) -> LatentModel:
        """Fit a new latent model for one state."""
        return LatentModel.fit(self.corpus(state), k)

    def stored_model(self, path: str, state: str, k: int = COMPONENTS) -> LatentModel:
        """Load a state's model from `path`, fitting and publishing it if missing. Raise on a parameter mismatch."""
        version = VersionStore(self.spark, path).latest() or self.model(
            state, k
        ).publish(path, state=state)
        return LatentModel.of_version(version.require(state=state, k=k), state)

    def requested_seeds(self, state: str) -> DataFrame:
        """Return (corpus, doc_id) for the businesses requested in one state, including duplicates."""
        return (
            self.table("rec_requests")
            .filter(col("state") == state)
            .transform(as_documents)
        )

    @cached_property
    def review_delivery(self) -> DataFrame:
        """Every raw review line with its decoded fields."""
        return decode_lines(
            repartition_small_scan(self.table(self.review_lines)), REVIEW_FIELDS
        )

    @cached_property
    def business_delivery(self) -> DataFrame:
        """Every raw business line with its decoded fields, category and `open` flag."""
        return decode_lines(
            repartition_small_scan(self.table("business_lines")),
            BUSINESS_FIELDS,
            labels=["category"],
            flags=["open"],
        )

    @cached_property
    def delivered_reviews(self) -> DataFrame:
        """The latest version of each review in the incoming batch."""
        return materialize(
            get_latest_lines(self.review_delivery, "review_id").select(*REVIEW_FIELDS)
        )

    @cached_property
    def delivered_businesses(self) -> DataFrame:
        """The latest version of each business in the incoming batch, with its category and `open` flag."""
        latest = get_latest_lines(self.business_delivery, "business_id")
        return materialize(latest.select(*BUSINESS_FIELDS, "category", "open"))

    @cached_property
    def delivery_marks(self) -> list[str]:
        """Fingerprints of the review and business batches, used for idempotent ingestion."""
        return [
            f"{name}:{fingerprint(self.table(name))}"
            for name in (self.review_lines, "business_lines")
        ]

    @property
    def new_reviews(self) -> DataFrame:
        """Incoming reviews that are not yet in the stored table."""
        return self.delivered_reviews.join(
            self.reviews.select("review_id").distinct(), "review_id", "left_anti"
        )

    @property
    def merged_reviews(self) -> DataFrame:
        return merge_reviews(deduplicate_reviews(self.reviews), self.delivered_reviews)

    def merged_reviews_of(self, businesses: DataFrame) -> DataFrame:
        """Return merged reviews for a small set of businesses, filtering first to avoid shuffling the full table."""
        stored = deduplicate_reviews(
            filter_reviews_by_business(self.reviews, businesses)
        )
        return filter_reviews_by_business(
            merge_reviews(stored, self.delivered_reviews).drop("change"), businesses
        )

    @property
    def merged_businesses(self) -> DataFrame:
        return merge_businesses(self.businesses.distinct(), self.delivered_businesses)

    @property
    def categories(self) -> DataFrame:
        """(business_id, category) for businesses whose latest incoming record has a non-null category."""
        return self.delivered_businesses.select("business_id", "category").dropna()


def as_documents(rows: DataFrame) -> DataFrame:
    """Rename `state` and `business_id` to the `corpus` and `doc_id` columns that operators expect."""
    return rows.withColumnsRenamed({"state": "corpus", "business_id": "doc_id"})


def as_businesses(rows: DataFrame) -> DataFrame:
    """Rename `corpus` and `doc_id` to `state` and `business_id`, with the state as the first column."""
    ordered_columns = sorted(rows.columns, key=lambda name: name != "corpus")
    return rows.select(*ordered_columns).withColumnsRenamed(
        {"corpus": "state", "doc_id": "business_id"}
    )
