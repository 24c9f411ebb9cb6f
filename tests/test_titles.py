"""Titles found through character runs equal those found by comparing all pairs."""

from __future__ import annotations

import random

import pytest

from chartwise.operators import identity


@pytest.mark.parametrize("least", [1, 3, 4])
def test_contained_titles_equal_all_pairs(spark, least):
    pick = random.Random(least)
    titles = [(pick.choice("xyz"), "".join(pick.choice("ab사") for _ in range(pick.randrange(0, 14)))) for _ in range(400)]
    parts, wholes = titles[:200], titles[150:] + [("x", "a.%_*b"), (None, "aaaaaaaaaaaaa")]
    found = identity.contained_titles(spark.createDataFrame(parts, "artist string, part string"), spark.createDataFrame(wholes, "artist string, whole string"), least)
    expected = {(a, p, w) for a, p in parts for b, w in wholes if a == b and len(p) >= least and p in w}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_an_artist_with_very_many_titles(spark):
    """100,000 charted titles and as many known ones of one artist: comparing all pairs would take hours."""
    keys = spark.range(100_000).selectExpr("'A' as artist_name", "concat('t', id) as track_name", "'a' as artist_key",
                                           "concat(substr(md5(string(id)), 1, 12), 'remix') as title_key", "'hashed' as track_id")
    master = spark.range(100_000).selectExpr("concat('trk', id) as track_id", "'X' as agency", "'A' as artist_name_en", "concat('t', id) as track_name",
                                             "'a' as m_artist_key", "substr(md5(string(id)), 1, 12) as m_title_key")
    assert identity.resolve_tracks(keys, master).where("how = 'contains' and track_id = concat('trk', substr(track_name, 2))").count() == 100_000
