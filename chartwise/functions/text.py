"""Column expressions for text: cleaning, match keys, hashed IDs, lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points trimmed as white space (the characters Python's str.strip removes):
# \t \n \v \f \r, the separators 0x1c-0x1f, space, NEL, no-break space, Ogham
# space, U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space U+3000.
WHITE_SPACE = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287,
               12288]
_WS_CHARS = "".join(chr(c) for c in WHITE_SPACE)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(_WS_CHARS))


def clean(c) -> Column:
    """Trimmed text, with empty text as NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c) -> Column:
    return clean(c).isNull()


def match_key(c) -> Column:
    """Lower-cased text with every character other than a-z and 0-9 removed.

    NULL input gives the empty key, so a blank title still has a key.
    """
    return F.regexp_replace(F.lower(F.coalesce(col_of(c), F.lit(""))), "[^a-z0-9]", "")


def hashed_track_id(artist_key, title_key) -> Column:
    """Stable track ID: ``trk_`` plus the first 12 hex digits of SHA-1 of ``artist|title``."""
    joined = F.concat_ws("|", col_of(artist_key), col_of(title_key))
    return F.concat(F.lit("trk_"), F.substring(F.sha1(F.encode(joined, "UTF-8")), 1, 12))


def parse_flag(c, true_words=("1", "true", "yes"), false_words=("0", "false", "no")) -> Column:
    """Boolean from lenient text: listed words in any case, else NULL."""
    v = F.lower(clean(c))
    return F.when(v.isin(*true_words), F.lit(True)).when(v.isin(*false_words), F.lit(False))


def parse_iso_date(c) -> Column:
    """DATE from ``YYYY-MM-DD`` text; anything else is NULL."""
    v = clean(c)
    # A cast also reads shorter parts, and a day followed by a time: the dashes' places and the last character rule these out.
    whole = (F.length(v) == 10) & (F.substring(v, 5, 1) == "-") & (F.substring(v, 8, 1) == "-") & ~F.endswith(v, F.lit("T"))
    return F.when(whole, v.try_cast("date"))


def parse_slash_or_dash_date(c) -> Column:
    """DATE from ``YYYY-MM-DD`` or ``YYYY/MM/DD`` text."""
    v = F.translate(clean(c), "/", "-")
    return F.when(v.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(v, "y-M-d"))


def parse_dotted_date(c) -> Column:
    """DATE from ``y.M.d`` text where ``/`` may stand for ``.``; no zero padding needed."""
    v = F.translate(clean(c), "/", ".")
    return F.when(v.rlike(r"^\d{4}\.\d{1,2}\.\d{1,2}$"), F.try_to_date(v, "y.M.d"))


def parse_int(c) -> Column:
    """Whole number from trimmed text, NULL when it is not one."""
    v = clean(c)
    return F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast("int"))


def parse_long(c) -> Column:
    v = clean(c)
    return F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast("bigint"))
