"""Command-line entry point for the recommendation job. See `python -m nearkin --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from nearkin.plans.recommend import recommend_from_files
from nearkin.session import build_session
from nearkin.settings import COMPONENTS, DEFAULT_TOP_N, VOCABULARY_SIZE


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "nearkin", description="Find the businesses with reviews most like a seed's."
    )
    parser.add_argument(
        "--user-id", required=True, help="who is asking; it does not affect the result"
    )
    parser.add_argument(
        "--state", required=True, help="the state to search, matched exactly"
    )
    parser.add_argument("--review-path", required=True, help="reviews as JSON Lines")
    parser.add_argument(
        "--business-path", required=True, help="businesses as JSON Lines"
    )
    parser.add_argument(
        "--output-path",
        required=True,
        help="folder for the result; its contents are replaced",
    )
    parser.add_argument(
        "--seed-id", help="the business to match (default: the state's most reviewed)"
    )
    parser.add_argument(
        "--stopword-path",
        help="stop list, one word per line (default: Spark's English list)",
    )
    parser.add_argument(
        "--stem-path",
        help="stem dictionary, a word and its stem per line (default: no stemming)",
    )
    parser.add_argument(
        "--quarantine-path",
        help="set bad lines aside in this folder instead of failing",
    )
    parser.add_argument(
        "--vocab-size",
        type=int,
        default=VOCABULARY_SIZE,
        help="number of terms to keep",
    )
    parser.add_argument(
        "-k", type=int, default=COMPONENTS, help="number of latent components"
    )
    parser.add_argument("-n", type=int, default=DEFAULT_TOP_N, help="number of results")
    parser.add_argument(
        "--output-format", default="parquet", help="any format that Spark can write"
    )
    args = parser.parse_args(argv)
    recommend_from_files(build_session(), **vars(args))


if __name__ == "__main__":
    main()
