"""Find similar businesses, people and documents from the text written about them, on Spark."""

import sys

from pyspark import cloudpickle

from nearkin.models.corpus import Corpus
from nearkin.models.latent import LatentModel
from nearkin.operators.cleaning import Lexicon
from nearkin.operators.neighbours import nearest, nearest_others
from nearkin.operators.pairs import close_pairs
from nearkin.plans.recommend import recommend_from_files, recommend_similar
from nearkin.session import build_session
from nearkin.sources.json_lines import read_businesses, read_reviews
from nearkin.sources.sinks import write_recommendations
from nearkin.sources.word_lists import read_stem_dictionary, read_stopwords

# Pickle helpers by value with the task functions that use them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Corpus",
    "LatentModel",
    "Lexicon",
    "build_session",
    "close_pairs",
    "nearest",
    "nearest_others",
    "read_businesses",
    "read_reviews",
    "read_stem_dictionary",
    "read_stopwords",
    "recommend_from_files",
    "recommend_similar",
    "write_recommendations",
]
