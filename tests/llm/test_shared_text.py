"""Collocations, the trie of conversations and web archives against plain versions."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from chartwise.llm import collocations as mining
from chartwise.llm import prefix_trie as trie
from chartwise.llm import web_archive

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, text.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_collocations_do_not_depend_on_the_sample(spark, monkeypatch, sample):
    monkeypatch.setattr(mining, "SAMPLE", sample)
    monkeypatch.setattr(mining, "_BLOCK", 500)  # so that texts are counted in several blocks
    pick = random.Random(3)
    words = ["New", "york", "CITY", "river", "Ä", " x", "it's", "the", "the", "a\x00b"]
    rows = [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t ", ", ", " \n", "."]) for _ in range(pick.randrange(400))))
            for _ in range(60)]
    rows += [("en", None), ("en", ""), (None, " . \n"), rows[0], rows[0], ("fr", "once only")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string")
    found = sorted(map(tuple, mining.collocations(docs, least=10, top=40).collect()))
    assert found == plain_collocations(rows, 10, 40) and len(found) > 60


def test_no_documents_have_no_collocations(spark):
    assert mining.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, tokens, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        tokens[node] = sum(tokens[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = sorted(c for c in members[node] if conversations[c] == node)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], tokens[node],
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shards", [1, 9])
def test_trie_equals_a_plain_one(spark, monkeypatch, shards):
    monkeypatch.setattr(trie, "_IDS", 3)
    monkeypatch.setattr(trie, "SAMPLE", 200)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    pick, conversations = random.Random(shards), {}
    for conv_id in range(-20, 300):  # made-up turns: a third of the conversations are equal, others share a beginning
        turns = [(pick.choice(["user", ""]), pick.choice(["yes", "no  way", "", "a b\nc"])) for _ in range(pick.randrange(1, 7))]
        conversations[conv_id] = tuple([("user", "hello there")] * 5 if conv_id % 3 == 0 else turns)
    conversations[900] = tuple(("user", f"turn {k}") for k in range(500))
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], "conv_id long, turn int, role string, text string, path string")
    try:
        assert sorted(map(tuple, trie.prefix_trie(trie.conversation_turns(table)).collect()), key=str) == plain_trie(conversations)
        assert trie.prefix_trie(trie.conversation_turns(table.limit(0))).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "é" * 600 + "</p>"
    inside = "before\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40  # a page about archives
    rows = [(1, "http://a.example/x?y=1", page), (7, "http://a.example/\r\nbad: 1", page), (7, None, page), (3, "not an address", page), (None, "http://b.example", page),
            (4, None, None), (5, "", ""), (6, "http://c.example", inside), (8, "http://c.example", "short"), (9, "http://c.example", "short"), (10, None, "\r\n" * 40_000)]
    pages = spark.createDataFrame([(*row, "x", 2) for row in rows], "page_id long, url string, html string, key string, original int")
    web_archive.write_archive(pages.coalesce(1), f"{tmp_path}/archive")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [i for i, _, other in rows if other == html and i is not None] if len(payload) >= 1000 else [page_id]
        revisit = page_id != max(same)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", max(same) if revisit else None))
    assert sorted(map(tuple, web_archive.archived_pages(spark, f"{tmp_path}/archive").collect()), key=str) == sorted(expected, key=str)
    captures = {r["metadata"]["fields"].get("page-id"): r for r in web_archive.captures(spark, f"{tmp_path}/archive").collect()}
    assert bytes(captures["6"]["response"]["payload"]).decode() == inside and captures["1"]["response"]["payload"] is None
    assert captures["1"]["response"]["refers_to"] == captures["7"]["response"]["record_id"]
    assert captures["1"]["request"]["fields"]["host"] == "a.example"
    web_archive.write_archive(pages.limit(0), f"{tmp_path}/empty")
    assert web_archive.archived_pages(spark, f"{tmp_path}/empty").count() == 0


def test_records_of_other_writers(spark, tmp_path):
    """Here the response names its request, digests are in base 32, and the last record is cut short."""
    def record(kind, own, other, block, more=""):
        link = f"WARC-Concurrent-To: <{other}>\r\n" if other else ""
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{own}>\r\n{link}{more}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    digest = "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"  # of the empty payload
    text = record("request", "q1", "", "GET / HTTP/1.1\r\nHost: a\r\n\r\n") + record("response", "r1", "q1", "HTTP/1.1 200 OK\r\n\r\nhello") + record("revisit", "r2", "q2", "", digest)
    text += record("response", "r3", "", "HTTP/1.1 200 OK\r\n\r\nlong text")[:-8]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(text.encode()))
    rows = {r["response"]["record_id"]: r for r in web_archive.captures(spark, str(tmp_path)).collect()}
    assert rows["<r1>"]["request"]["fields"] == {"host": "a"} and rows["<r1>"]["response"]["payload"] == b"hello"
    assert rows["<r2>"]["response"]["payload_digest"] == hashlib.sha1(b"").hexdigest() and rows["<r2>"]["request"] is None
    assert rows["<r3>"]["response"]["payload"] == b"long "
