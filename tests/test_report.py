"""The nested report keeps types and order, and every part of it follows the day it is made for."""

from __future__ import annotations

import json

from chartwise.plans import ranking_jobs
from tests.helpers import rows_of


def test_newest_ranks_are_the_last_day_of_the_history(spark, odd):
    history = ranking_jobs.song_rankings_history(spark, odd)
    last = max(r["date"] for r in history.select("date").collect())
    assert rows_of(ranking_jobs.latest_song_ranks(spark, odd)) == rows_of(history.where(f"date = '{last}'"))
