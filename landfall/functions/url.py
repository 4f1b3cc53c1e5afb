"""URL and session-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query(url: Column) -> Column:
    """The URL up to, not including, its first '?'; the whole URL when it has none.

    ``substring_index`` takes a literal delimiter, unlike ``split``, whose
    argument is a regex in which '?' is a quantifier.
    """
    return F.substring_index(url, "?", 1)


def utm_source(url: Column) -> Column:
    """Lower-cased value of the first non-empty ``utm_source=`` parameter, or NULL.

    The value runs to the next '&' or the end and is not percent-decoded.
    ``regexp_extract`` returns '' when nothing matches, hence the ``nullif``.
    """
    raw = F.regexp_extract(url, r"utm_source=([^&]+)", 1)
    return F.lower(F.nullif(raw, F.lit("")))


def session_key(upid: Column, session_id: Column) -> Column:
    """``upid-session_id``; NULL when either part is NULL.

    ``concat`` propagates NULL, whereas ``concat_ws`` would skip it and
    invent a key such as ``'-123'``.
    """
    return F.concat(upid, F.lit("-"), session_id.cast("string"))


def anchor_candidate(url: Column, anchor_regex: str) -> Column:
    """The stripped URL when the full URL matches the anchor pattern, else NULL."""
    return F.when(url.rlike(anchor_regex), strip_query(url))


def contains_all(url: Column, parts: tuple[str, ...], regexes: tuple[str, ...] = ()) -> Column:
    """True when the URL contains every literal part and matches every regex.

    NULL URLs give false, so the result can be used directly in ``count_if``.
    """
    cond = F.lit(True)
    for p in parts:
        cond = cond & url.contains(p)
    for r in regexes:
        cond = cond & url.rlike(r)
    return F.coalesce(cond, F.lit(False))
