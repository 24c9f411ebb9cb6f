"""Near duplicates, benchmark items, licence notices and fingerprints against brute force."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest
import xxhash

from chartwise.llm.decontamination import benchmark_matches
from chartwise.llm.license_scan import TEMPLATES, LicenseMatcher, license_notices
from chartwise.llm.order_minhash import fingerprint, likeness, with_signature
from chartwise.llm.simhash import near_duplicates, near_links, simhash
from tests.llm.rows import ODD, documents, prose


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_equal_all_pairs(spark):
    pick, texts = random.Random(5), []
    for k in range(12):  # groups of edited copies, and exact ones
        words = prose(100 + k, 150).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = "Changed"
    texts += [text for _, text in ODD]
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    prints = [plain_simhash(text or "") for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    for i in range(len(texts)):
        assert (rows[i]["fingerprint"], rows[i]["component_id"]) == (f"{prints[i]:016x}", root[i])
    assert near_duplicates(documents(spark, [])).count() == 0


def test_links_join_a_long_chain(spark):
    chain, value = [0], 0
    for k in range(0, 60, 3):
        value |= 7 << k
        chain.append(int(np.uint64(value).astype(np.int64)))
    links = near_links(spark.createDataFrame([(f,) for f in chain], "fingerprint long")).collect()
    reached = {0}
    for _ in chain:
        reached |= {x for r in links for x in r if set(r) & reached}
    assert reached == set(chain)


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError, match="even"):
        near_duplicates(documents(spark, []), max_bits=3)


def test_simhash_does_not_depend_on_stretches():
    text = prose(9, 60_000)
    assert simhash(text) == plain_simhash(text)


def test_benchmark_items_equal_exact_containment(spark):
    items = [(i, prose(500 + i, 12 + i)) for i in range(15)] + [(90, "only three words"), (91, None), (92, "..."), (1, prose(501, 13))]
    texts = list(ODD)
    for i in range(15):
        words = items[i][1].upper().split()
        if i % 3 == 1:
            words[0] = "changed"
        if i % 3 == 2:
            words[len(words) // 2] = "changed"
        texts.append((100 + i, prose(700 + i, 400) + "\n" + " ".join(words) + " " + prose(800 + i, 50)))
    texts.append((200, "Here are only -- three words!"))
    found = benchmark_matches(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()

    def shingles(text, n=5):
        words = re.sub(r"[\x00-/:-@\[-`{-\x7f]", " ", (text or "").lower()).split()
        return {tuple(words[k:k + min(n, len(words))]) for k in range(len(words) - min(n, len(words)) + 1)} - {()}

    expected = sorted((str(d), i) for d, text in texts for i, item in items if shingles(item)
                      and len(shingles(item) & shingles(text, len(next(iter(shingles(item)))))) >= 0.8 * len(shingles(item)))
    assert sorted((str(r["doc_id"]), r["item_id"]) for r in found) == expected
    assert len(expected) > 8


def test_each_licence_is_named_and_versions_matter(spark):
    texts = [(i, f"{prose(i, 40)}\n{text}\n{prose(i + 50, 40)}") for i, (_, text) in enumerate(TEMPLATES)]
    texts += [(100, "Licensed under the Apache License, Version 3.0."), (101, "We license nothing here."), (102, "RELEASED under the mit license!"), *((1000 + (i or 0), t) for i, t in ODD)]
    found = {}
    for r in license_notices(documents(spark, texts)).collect():
        found.setdefault(r["doc_id"], set()).add(r["license"])
        text = dict(texts)[r["doc_id"]]
        assert re.search("licen|permi|copyright", text[r["start"]:r["start"] + r["length"]].lower())
    assert {i: found.get(i) for i in range(len(TEMPLATES))} == {i: {name} for i, (name, _) in enumerate(TEMPLATES)}
    assert set(found) - set(range(len(TEMPLATES))) == {102}


def test_order_fingerprints_follow_order_and_repetition(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {"same": " ".join(words), "edited": " ".join(words[:380] + ["new"] * 20), "half": " ".join(words[:200] + [f"x{i}" for i in range(200)]),
             "turned": " ".join(words[200:] + words[:200]), "twice": " ".join(words * 2), "other": " ".join(f"y{i}" for i in range(400))}
    rows = spark.createDataFrame([(name, texts["same"], text) for name, text in texts.items()] + [("empty", None, " \n "), ("short", "a", "a")], "name string, a string, b string")
    rows = with_signature(with_signature(rows, "a", "x"), "b", "y").select("name", likeness("x", "y").alias("near"), fingerprint("x").alias("f"), fingerprint("y").alias("g")).collect()
    near = {r["name"]: r["near"] for r in rows}
    assert near["same"] == near["empty"] == near["short"] == 1 and near["other"] == 0
    assert near["edited"] > near["turned"] > near["half"] > 0 and near["turned"] < 0.75 and near["twice"] < 1
    assert all((r["f"] == r["g"]) == (r["near"] == 1) for r in rows)


def test_short_notices_inside_long_lines_are_found():
    match = LicenseMatcher()
    for text, name in (("Released under the MIT License.", "MIT"), ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0")):
        for n in (100, 250, 2000):
            line = f"{prose(n, n)} {text} {prose(n + 1, n)}"
            assert [(found, line[a:b]) for found, a, b, _, _ in match(line)] == [(name, text[:-1])]


def test_wrapped_notices_are_found_in_paragraphs_of_any_length():
    texts = dict((name, text) for name, text in TEMPLATES if len(text) > 200)
    for n in (10, 600):
        code = "\n".join(prose(i, 10) for i in range(n // 10))
        header = "\n".join(f" * {line}" for text in texts.values() for line in ["Released under the MIT License.", *textwrap.wrap(text, 60)])
        assert {name for name, *_ in LicenseMatcher()(f"{code}\n{header}\n{code}")} == {"MIT", *texts}


def test_every_notice_of_a_crowded_line_has_its_own_span():
    notices = ["Released under the MIT License", "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-SA 4.0"]
    apart = " ".join(f"{prose(i, 120)} permission {notice}. {prose(i + 9, 120)} copyright" for i, notice in enumerate(notices))
    for line in (". ".join(notices), apart):
        assert [line[a:b] for _, a, b, _, _ in LicenseMatcher()(line)] == notices


def test_common_headers_are_named():
    gnu = "you can redistribute it and/or modify it\n# under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
    headers = {"GPL-2.0-or-later": "# This program is free software; " + gnu.format("", "2"), "LGPL-2.1-or-later": "# This library is free software; " + gnu.format("Lesser ", "2.1"),
               "GPL-3.0-or-later": "# This program is free software: " + gnu.format("", "3"), "EPL-2.0": "made available under the\n * terms of the Eclipse Public License 2.0 which is available at"}
    headers["EPL-2.0"] = " * This program and the accompanying materials are " + headers["EPL-2.0"]
    for i, (name, text) in enumerate([*headers.items(), *TEMPLATES]):
        assert [found for found, *_ in LicenseMatcher()(f"{prose(i, 40)}\n{text}\n{prose(i, 40)}")] == [name]


def plain_notices(text: str, wordings: list[tuple[str, str]]) -> list[tuple[str, int, int]]:
    """Every whole wording with at most a fifth as many other words inside, by trying each place for each word."""
    spans = [(m.group().lower(), *m.span()) for m in re.finditer(r"\w+", text)]

    def ends(at: int, left: list[str], spare: int) -> list[int]:
        if not left:
            return [at - 1]
        return [end for skip in range(spare + 1) if at + skip < len(spans) and spans[at + skip][0] == left[0]
                and not (left[0].isdigit() and skip and spans[at + skip - 1][0].isdigit()) for end in ends(at + skip + 1, left[1:], spare - skip)]

    found = []
    for name, wording in wordings:
        words = re.findall(r"\w+", wording.lower())
        for i, (word, start, _) in enumerate(spans):
            if word == words[0] and (last := ends(i + 1, words[1:], len(words) // 5)):
                found.append((name, start, spans[min(last)][2]))
    return sorted(found, key=lambda notice: notice[1:])


def test_licence_notices_equal_a_plain_search():
    wordings = [("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("own", "Free for all schools, edition 7")]
    match, pick = LicenseMatcher(wordings), random.Random(5)
    for _ in range(150):
        parts = []
        for _ in range(pick.randrange(1, 9)):
            words = pick.choice(wordings)[1].split() if pick.random() < .6 else prose(pick.random(), pick.randrange(1, 40)).split()
            for _ in range(pick.choice([0, 0, 1, 2])):
                words.insert(pick.randrange(len(words) + 1), pick.choice(["old", "*", "3"]))
            parts.append(" ".join(words))
        text = "\n".join(parts)
        assert [notice[:3] for notice in match(text)] == plain_notices(text, wordings), text


def test_scattered_words_are_no_licence():
    assert not LicenseMatcher()("The album was released under pressure, and the team at MIT later got a license")


def test_wordings_of_ones_own_are_found_and_an_empty_table_has_no_notices(spark):
    own = [("House", "Free for all schools")]
    rows = license_notices(documents(spark, [(1, "It is free for all schools."), (2, None), (3, "")]), own).collect()
    assert [(r["doc_id"], r["license"], r["start"], r["length"]) for r in rows] == [(1, "House", 6, 20)]
    assert license_notices(documents(spark, []), own).count() == 0
