"""Reviews are joined to their business as whole vectors, even when a business is split across tasks."""

from __future__ import annotations

import re

from nearkin.operators import parts
from nearkin.plans import profiles, profiles_sql
from nearkin.settings import TILE_CELLS
from tests.compare import assert_matches_sql


def test_representative_reviews_does_not_shuffle_by_term_id(
    unbroadcast, site, all_plans, monkeypatch
):
    monkeypatch.setattr(parts, "PARTS_PER_COPY", 3)
    unbroadcast.conf.set(TILE_CELLS.key, 100_000)
    actual_df = profiles.representative_reviews(unbroadcast, site)
    assert not re.findall(r"hashpartitioning\(.*term_id", all_plans(actual_df))
    assert_matches_sql(actual_df, site, profiles_sql.REPRESENTATIVE_REVIEWS)
