"""URL lists against a plain as-of rule, on captures and lists made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from urllib.parse import urlsplit

from orderlake.llm.url_lists import match_url_lists

START = datetime(2024, 1, 1)
URLS = [
    "http://example.com/", "https://Sub.Example.com/ads/x?q=1", "http://example.com/adsense", "http://notexample.com/ads",
    "http://user@example.com:8080/ads", "http://example.com.", "http://com/", "ftp://other.org/a/b#c", "not a url", "", None, "http://",
]
CHANGES = [
    ("spam", "example.com", 3, True), ("spam", "example.com", 6, False), ("spam", "example.com", 9, True),
    ("ads", "example.com/ads/", 0, True), ("ads", "example.com/ads/", 5, False), ("ads", "example.com/ads/", 5, True),
    ("old", "other.org", 1, False), ("old", "Other.org", 2, True), ("old", "other.org", 2, True),
    ("bad", None, 1, True), (None, "example.com", 1, True), ("bad", "example.com", None, True), ("bad", "", 1, True),
]


def plain(url, at):
    """Latest change at or before the time, entry by entry."""
    parts = urlsplit(url or "")
    host = (parts.hostname or "").removesuffix(".")
    found = set()
    for name, entry in {c[:2] for c in CHANGES if None not in c[:3] and c[1]}:
        past = [c for c in CHANGES if c[:2] == (name, entry) and c[2] is not None and c[2] <= at]
        known, _, path = entry.rstrip("/").partition("/")
        if past and max((c[2], c[3]) for c in past)[1] and f".{host}".endswith("." + known.lower()):
            if not path or f"{parts.path}/".startswith(f"/{path}/"):
                found.add(name)
    return sorted(found)


def test_matches_plain_rule(spark):
    captures = [(u, START + timedelta(days=d), d, "x") for u in URLS for d in range(-1, 12)] + [(URLS[0], None, 99, "x")]
    df = spark.createDataFrame(captures + captures[:1], "url string, fetched_at timestamp, day int, host string")
    changes = spark.createDataFrame(
        [(n, e, None if d is None else START + timedelta(days=d), on) for n, e, d, on in CHANGES],
        "list string, entry string, changed_at timestamp, listed boolean",
    )
    out = match_url_lists(df, changes)
    assert out.columns == [*df.columns, "lists", "blocked"]
    rows = out.collect()
    assert len(rows) == len(captures) + 1
    for r in rows:
        expected = [] if r.fetched_at is None else plain(r.url, r.day)
        assert (r.lists, r.blocked) == (expected, bool(expected)), (r.url, r.day)
    assert match_url_lists(df.where("false"), changes).count() == 0
    assert match_url_lists(df, changes.where("false")).where("blocked").count() == 0
