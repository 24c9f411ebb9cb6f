"""Personal data in documents: plain and disguised e-mail addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, per_text
from chartwise.llm.top_level import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Digits as words, in the languages of the documents.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
#: Characters that look like ASCII ones: Cyrillic, Greek, and typographic dashes and signs.
HOMOGLYPHS = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν‐‑‒–−＠﹫․。﹢",
                      "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXopv-----@@..+"))
#: Full-width forms stand 0xFEE0 above their ASCII characters.
HOMOGLYPHS |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
#: Characters without width, which split an identifier unseen.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_SIGNS = re.compile(f"[{re.escape(''.join(HOMOGLYPHS))}{INVISIBLE}]")
_AT, _DOT = r"(?:at|arroba)", r"(?:dot|punkt|punto|point)"
#: Ends of a domain that is spelled out between ordinary words.
_TOP_LEVEL = "|".join(TOP_LEVEL)
#: "Look at the dot in the middle": top-level domains that are also words, after a dot that is a thing.
_THING = rf"(?:the|this|that|each|every)\s+{_DOT}\s+(?:in|is|to|so|no|be|as|at|by|my|me|us|am|do|here|now)\b"
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
#: What the transducer rewrites, by group name. Spaced-out words count only where an identifier can stand around them.
_DISGUISE = re.compile(rf"""
    (?P<at>(?<!\s)\s*[(\[{{<]\s*(?:{_AT}|@)\s*[)\]}}>]\s* | (?<=\w)\s+{_AT}\s+(?!{_THING})(?=(?:[\w-]+(?:\s+{_DOT}\s+|\s*[(\[{{<]\s*(?:{_DOT}|\.)\s*[)\]}}>]\s*))+(?:{_TOP_LEVEL})\b))
  | (?P<dot>(?<!\s)\s*[(\[{{<]\s*(?:{_DOT}|\.)\s*[)\]}}>]\s* | (?<=\w)\s+{_DOT}\s+(?=\w))
  | (?P<plus>\bplus\s+(?=(?:[0-9]|(?:{_DIGIT})\b)))
  | (?P<digits>\b(?:{_DIGIT})(?:(?:\s+|-)(?:{_DIGIT}))*\b)
""", re.VERBOSE)
_WORD = re.compile(r"[^\s-]+")
#: Cheap signs of a disguise; texts without any are not rewritten.
_BRACKETS = re.compile(rf"[(\[{{<]\s*(?:{_AT}|{_DOT}|@|\.)\s*[)\]}}>]", re.IGNORECASE)
_SPACED_DOT = re.compile(rf"\s{_DOT}\s", re.IGNORECASE)
_DIGIT_RUN = re.compile(rf"\b(?:{_DIGIT})(?:(?:\s+|-)(?:{_DIGIT}))+\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str):
    """Each ``@`` with the longest local part before it and a domain of two labels or more after it."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers as (kind, start, end), by kind and then start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def small_letters(text: str) -> str:
    """The text in small letters, each at its place; a letter whose small form is longer stays."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def undisguised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text with disguises rewritten, and each character's start and end in the source; None if there is none."""
    signs = not text.isascii() and _SIGNS.search(text)
    if not (signs or _BRACKETS.search(text) or _SPACED_DOT.search(text) or _DIGIT_RUN.search(text)):
        return None
    characters = [(HOMOGLYPHS.get(c, c), i) for i, c in enumerate(text) if c not in INVISIBLE] if signs else list(zip(text, range(len(text))))
    plain, source = "".join(c for c, _ in characters), [i for _, i in characters]
    out, starts, ends, done = [], [], [], 0

    def put(value: str, a: int, b: int) -> None:
        out.append(value)
        starts.append(source[a])
        ends.append(source[b - 1] + 1)

    small = small_letters(plain)
    for m in _DISGUISE.finditer(small):
        for i in range(done, m.start()):
            put(plain[i], i, i + 1)
        if m["digits"]:
            for word in _WORD.finditer(small, *m.span()):
                put(DIGIT_WORDS[word[0]], *word.span())
        else:
            put({"at": "@", "dot": ".", "plus": "+"}[m.lastgroup], *m.span())
        done = m.end()
    for i in range(done, len(plain)):
        put(plain[i], i, i + 1)
    return "".join(out), starts, ends


def personal_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and all spans: those of the rewritten text that overlap no plain span are added at their source."""
    base = identifiers(text)
    rewritten = undisguised(text)
    if rewritten is None:
        return base, base
    plain, starts, ends = rewritten
    taken = sorted((a, b) for _, a, b in base)
    begins, reached = [a for a, _ in taken], list(accumulate((b for _, b in taken), max, initial=0))
    added = []
    for kind, a, b in identifiers(plain):
        a, b = starts[a], ends[b - 1]
        if reached[bisect_left(begins, b)] <= a:  # of the plain spans that begin before b, none ends after a
            added.append((kind, a, b))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join(out) + text[done:]


def _listed(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, the number of spans of each kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` (of the plain spans as kind:start:end, comma-joined) and ``spans`` (all spans, likewise).

    Positions count code points, ends are exclusive. Null and empty texts have no spans; repeated rows
    are returned each by itself.
    """
    def prepare():
        def row(text: str) -> tuple:
            base, spans = personal_spans(text)
            kinds = [kind for kind, _, _ in spans]
            return (*map(kinds.count, KINDS), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans))
        return row

    columns = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return id_and_text(docs).select("doc_id", per_text(prepare, columns)("text").alias("made")).select("doc_id", "made.*")


def without_personal_data(text: Column) -> Column:
    """The text with personal data masked, as a column; null stays null."""
    mask = per_text(lambda: lambda value: (None if value is None else masked(value, personal_spans(value)[1]),), "text string")
    return mask(text)["text"]
