"""Stored registries: runs in steps equal one run, confirmations stay, and each rule of the track registry."""

from __future__ import annotations

import datetime

from chartwise.operators import identity
from chartwise.plans.registry_store import confirm_artists, registry_rows, stored, update_registries
from chartwise.sources.tables import Tables
from tests.helpers import rows_of


def test_runs_in_steps_equal_one_run(spark, odd, tmp_path):
    t = Tables(spark, odd)
    whole = rows_of(registry_rows(*update_registries(t, f"{tmp_path}/whole", "2026-08-30")))
    # Statuses can only rise from run to run, so the ids and dates of the steps equal those of one run, whatever was confirmed early.
    for day in ("2026-07-20", "2026-08-16", "2026-08-30", "2026-08-30"):
        rows = rows_of(registry_rows(*update_registries(t, f"{tmp_path}/steps", day)))
    assert [(r[0], r[1], r[2], r[6], r[7]) for r in rows] == [(r[0], r[1], r[2], r[6], r[7]) for r in whole]
    for kind, observed in (("artist", identity.observed_artist_ids), ("track", identity.observed_track_ids)):
        dated = (t.feed_chart, t.daily_chart, t.weekly_chart.where("chart_date rlike '^[0-9]{4}.[0-9]{2}.[0-9]{2}'"))
        summary = identity.summarised_ids(stored(spark, f"{tmp_path}/steps", f"{kind}_ids")[0], kind)
        expected = observed(*dated)
        assert rows_of(summary.select(*expected.columns)) == rows_of(expected)


def test_only_new_days_are_read_and_confirmations_stay(spark, small, tmp_path):
    t, root = Tables(spark, small), str(tmp_path)
    artists, _ = update_registries(t, root, "2026-08-16")
    chosen = artists.where("match_status = 'unmatched'").orderBy("platform", "external_artist_id").first()
    hand = spark.createDataFrame([(chosen["platform"], chosen["external_artist_id"], "Chosen By Hand")], "platform string, external_artist_id string, artist_name_en string")
    confirm_artists(spark, root, hand)
    later = t.replaced(feed_chart=t.feed_chart.where("date > '2026-08-16'"), daily_chart=t.daily_chart.where("date > '2026-08-16'"),
                       weekly_chart=t.weekly_chart.where("replace(chart_date, '/', '-') > '2026-08-16'"))
    rows = rows_of(registry_rows(*update_registries(later, root, "2026-08-30")))  # without the old days at all
    mine = [r for r in rows if r[:3] == ("artist", chosen["platform"], chosen["external_artist_id"])]
    assert [(r[3], r[5], r[8]) for r in mine] == [("Chosen By Hand", "confirmed", "manual")]
    assert rows == rows_of(registry_rows(*update_registries(t, root, "2026-08-30")))
    queue = stored(spark, root, "artist_review_queue")[0]
    assert queue.where("suggested_artist_name_en = 'Chosen By Hand'").count() == 0 and queue.where("match_status = 'confirmed'").count() == 0


def test_rules_of_the_track_registry(spark):
    """Made-up tracks, one for each rule."""
    old, new = datetime.date(2026, 8, 1), datetime.date(2026, 8, 9)
    roster = spark.createDataFrame([("A", None, "Nova", "a.csv"), ("A", None, "Kite", "b.csv")], "agency string, sub_agency string, artist_name_en string, source_file string")
    registry = spark.createDataFrame([("line", "1", "Nova", "a.csv", "confirmed", "Nova Star", old, old, ""), ("line", "2", "Kite", "b.csv", "candidate", "Kite Boys", old, old, ""),
                                      ("apple", "3", "Kite", "b.csv", "confirmed", "", old, old, "")], identity.empty_artist_registry(spark).schema)
    observed = [(track, name, artist, canon) for track, name, artist, canon in (
        ("canonical", "T", "x", "Nova"), ("alias", "T", "Nova Star", None), ("candidate", "T", "Kite Boys", None), ("unknown", "T", "Nobody", None), ("empty", "T", None, None),
        ("kept", "New name", "Kite Boys", "Kite"), ("demoted", "T", "Nobody", None), ("raised", "T", "x", "Nova"))]
    observed = spark.createDataFrame([("line", track, new, new, name, artist, canon, None) for track, name, artist, canon in observed],
                                     "platform string, external_track_id string, first_seen date, last_seen date, observed_track_name string, "
                                     "observed_artist_name string, chart_artist_name string, external_artist_id string")
    before = [("kept", "Nova", "confirmed"), ("demoted", "Nova", "candidate"), ("raised", "Kite", "candidate"), ("gone", "Kite", "unmatched")]
    previous = spark.createDataFrame([("line", track, artist, "Old name", None, status, None, None, old, old, "before") for track, artist, status in before],
                                     identity.empty_track_registry(spark).schema)
    merged = identity.merge_track_registry(previous, observed, registry, roster)
    rows = {r["external_track_id"]: (r["artist_name_en"], r["match_status"], r["track_name"], r["first_seen"] == old, r["last_seen"] == new, r["notes"]) for r in merged.collect()}
    assert rows == {
        "canonical": ("Nova", "confirmed", "T", False, True, "chart_artist_name_master"), "alias": ("Nova", "confirmed", "T", False, True, "artist_alias"),
        "candidate": ("Kite", "candidate", "T", False, True, "artist_alias"), "unknown": (None, "unmatched", "T", False, True, "no_artist_match"),
        "empty": (None, "unmatched", "T", False, True, "no_artist_match"), "kept": ("Nova", "confirmed", "Old name", True, True, "before"),
        "demoted": ("Nova", "candidate", "Old name", True, True, "before"), "raised": ("Nova", "confirmed", "Old name", True, True, "chart_artist_name_master"),
        "gone": ("Kite", "unmatched", "Old name", True, False, "before")}
    assert rows_of(identity.merge_track_registry(merged, observed, registry, roster)) == rows_of(merged)
