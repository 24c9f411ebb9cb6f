"""Toxicity, quality and personal data: brute force, held-out accuracy and disguises."""

from __future__ import annotations

import random
import re
import time

import pytest

from chartwise.llm.personal_data import DIGIT_WORDS, identifiers, luhn, masked, personal_data, personal_spans, without_personal_data
from chartwise.llm.quality import labelled_features, quality_scores
from chartwise.llm.toxicity import maximal_segments, toxicity_scores
from tests.llm.rows import ODD, documents, prose

# Identifiers below are made up for the tests.
PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
)


def test_plain_identifiers_equal_the_patterns():
    pick = random.Random(3)
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", "300.1.1.1", "4111111111111111", "4111-1111 1111-1111", "+1 (017) 555-7713", "+", "12", " ", ".", "-", "(", "é", "5", "a@b.c@d.e", "1.2.3.4.5.6.7.8"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 8)))
        assert identifiers(text) == [(kind, *m.span()) for kind, pattern, ok in PATTERNS for m in re.finditer(pattern, text) if ok(m[0])], text


@pytest.mark.parametrize("kind, disguised", [
    ("email", "jo.doe (at) mail [dot] example {dot} com"), ("email", "jo.doe at mail dot example dot com"), ("email", "jо.dое@mаil.example.com"),
    ("email", "jo.doe＠mail．example．com"), ("ip", "one nine two dot one six eight dot one dot seven"), ("ip", "192[.]168[.]1[.]7"),
    ("card", "four one one one one one one one one one one one one one one one"), ("card", "４１１１１１１１１１１１１１１１"),
    ("phone", "plus one five five five zero one two three four"), ("phone", "+1​555​0123456")])
def test_disguised_identifiers_keep_their_place(kind, disguised):
    text = f"Écrit: {disguised} - thanks"
    base, spans = personal_spans(text)
    assert (kind, 7, 7 + len(disguised)) in spans
    assert set(base) <= set(spans)


def test_spelled_out_addresses_count_under_every_top_level_domain():
    for end in ("ch", "nl", "at", "pl", "ca", "au", "dev", "co", "de", "photography", "co dot uk"):
        address = f"jane at firm dot {end}"
        assert personal_spans(f"Write to {address}, please.")[1] == [("email", 9, 9 + len(address))]
    for text in ("Look at polka dot dresses.", "Look at the dot in the middle.", "Look at this dot to see it."):
        assert personal_spans(text) == ([], [])


def test_ordinary_prose_has_no_identifiers():
    for text in ("Look at the dot on one of two pages at nine.", "We met at noon – at point five (at last).", "Six or seven at most; acht Punkt neun."):
        assert personal_spans(text) == ([], [])


def test_letters_that_fold_to_others_are_no_digit_words():
    for text in ("Call ſix ſeven one", "sıx one", "FİVE one", "a \u212abc", "eightſ one two"):
        assert personal_spans(text) == ([], [])
    assert personal_spans("ring PLUS four nine SEVEN One fÜnf six two acht now")[1] == [("phone", 5, 47)]
    for word in DIGIT_WORDS:  # every other letter that ignoring case takes for one of the word's
        for letter in {chr(c) for c in range(128, 0x2130) if re.fullmatch(f"[{word}]", chr(c), re.IGNORECASE)}:
            personal_spans(f"call {letter}{word[1:]} {word[:-1]}{letter} one two")


def test_time_grows_with_the_text():
    def seconds(text: str) -> float:
        start = time.perf_counter()
        personal_spans(text)
        return time.perf_counter() - start

    for unit, n in (("ab@cd.ef gh (at) ij dot com ", 4000), (" ", 20_000)):
        assert seconds("x (at) y" + unit * 4 * n) < 10 * seconds("x (at) y" + unit * n) + 0.2


def test_masking_and_rows(spark):
    text = "Write a@b.cd or +1 (017) 555-7713."
    assert masked(text, personal_spans(text)[1]) == "Write [EMAIL] or [PHONE]."
    docs = documents(spark, [*ODD, (50, text)])
    rows = personal_data(docs).collect()
    assert len(rows) == len(ODD) + 1
    assert [r["spans"] for r in rows if r["doc_id"] == 50] == ["email:6:12,phone:16:33"]
    changed = docs.select("doc_id", without_personal_data(docs["text"]).alias("text")).collect()
    assert {r["text"] for r in changed if r["doc_id"] in (1, 50)} == {None, "Write [EMAIL] or [PHONE]."}


def test_segments_equal_the_recursive_definition():
    def plain(scores, at=0):
        """The best segment (first and shortest of equals), and the same to its left and right."""
        best = max(((sum(scores[i:j]), -i, -(j - i)) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[1], -best[1] - best[2]
        return plain(scores[:i], at) + [(at + i, at + j - 1, best[0])] + plain(scores[j:], at + j)

    pick = random.Random(4)
    for _ in range(300):
        scores = [pick.choice([-1, -1, pick.uniform(0.5, 4)]) for _ in range(pick.randrange(1, 14))]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], -1)
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in plain(scores)]


def test_toxicity_on_held_out_rows(spark):
    pick, texts = random.Random(6), []
    for i in range(400):  # every fourth text has insults
        words = prose(i, pick.randrange(20, 200)).split()
        for k in range(0, len(words), 30) if i % 4 == 0 else ():
            words[k] = pick.choice(["vilewort", "vileword", "grubling", "grublings"])
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = toxicity_scores(documents(spark, texts + [(1000 + (i or 0), t) for i, t in ODD]), labels).collect()
    assert len(rows) == 400 + len(ODD)
    assert sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in rows if 300 <= r["doc_id"] < 400) >= 97
    assert not any(r["predicted"] for r in rows if r["doc_id"] >= 1000)
    assert all(bool(r["segments"]) <= (r["doc_id"] % 4 == 0) for r in rows if r["doc_id"] < 400)  # none in clean texts
    unlabelled = toxicity_scores(documents(spark, texts[:5]), labels.limit(0)).collect()
    assert len(unlabelled) == 5 and all(0 <= r["score"] <= 1 for r in unlabelled)


def test_quality_on_held_out_rows(spark):
    texts = []
    for i in range(400):  # every fourth text is junk
        words = prose(i, 60).split()
        texts.append((i, " ".join(w + "%%%" for w in words) if i % 8 == 0 else " ".join(words[:1] * 50) if i % 4 == 0 else " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = quality_scores(documents(spark, texts + [(1000 + (i or 0), t) for i, t in ODD]), labels).collect()
    assert len(rows) == 400 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == int(r["doc_id"] % 4 > 0) for r in rows if 300 <= r["doc_id"] < 400) >= 95
    assert {r["score"] for r in quality_scores(documents(spark, texts[:5]), labels.limit(0)).collect()} == {0.5}


def test_a_repeated_id_teaches_once(spark):
    rows = documents(spark, [(1, "a"), (1, "a"), (1, "a b c"), (2, None), (None, "a"), (3, "unlabelled")])
    known = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    found = labelled_features(rows, known, lambda: lambda text: ([float(len(text))],)).collect()
    assert sorted((r["doc_id"], r["quality"], r["f"]) for r in found) == [(1, 1, [1.0]), (2, 0, [0.0])]
