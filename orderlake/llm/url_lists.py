"""URL filters that judge a capture by the lists of its day.

Lists change: an entry is added, removed and added again. Its dated changes
become intervals in which it holds, and every capture is joined as of its fetch
time to the entries that were active then. Only built-in Spark functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import hot_keys, split_join

AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*"


def host_of(url: str) -> Column:
    """Lower-case host of an absolute URL, without a final dot; empty if there is none."""
    return F.lower(F.regexp_replace(F.regexp_extract(url, AUTHORITY, 1), r"\.$", ""))


def path_of(url: str) -> Column:
    """Path of an absolute URL, without query and fragment."""
    return F.regexp_extract(url, AUTHORITY + r"([^?#]*)", 2)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry of each list held: ``list``, ``host``, ``path``, ``from``, ``to``.

    ``changes`` has ``list``, ``entry``, ``changed_at`` and ``listed``. An
    interval starts with a change that lists the entry and ends with its next
    change; ``to`` is null while it holds. If an entry is both added and removed
    at one time, it counts as added. Changes without list, entry or time are
    ignored.
    """
    changes = (
        changes.where("list is not null and entry is not null and changed_at is not null")
        .groupBy("list", "entry", "changed_at")
        .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    following = F.lead("changed_at").over(Window.partitionBy("list", "entry").orderBy("changed_at"))
    return (
        changes.withColumn("to", following)
        .where("listed")
        .select(
            "list",
            F.lower(F.regexp_extract("entry", "^[^/]*", 0)).alias("host"),
            F.regexp_extract("entry", "^[^/]*(/.*?)/?$", 1).alias("path"),
            F.col("changed_at").alias("from"),
            "to",
        )
    )


def match_url_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to every capture the ``lists`` that held its URL when it was fetched, and ``blocked``.

    ``captures`` needs ``url`` and ``fetched_at``. An entry such as
    ``example.com`` covers the host and all hosts below it; with a path, as in
    ``example.com/ads``, it covers the path and what lies below it. An entry
    holds from its change on, up to but not including the next one.

    All columns of ``captures`` are kept; earlier ``lists`` and ``blocked`` are
    replaced. ``lists`` is sorted and free of repeats, empty if nothing
    matches. A capture without a URL, host or time matches nothing. Repeated
    captures are judged once and all returned. An empty table gives an empty one.
    """
    judged = captures.where("fetched_at is not null and url is not null").select("url", "fetched_at").distinct()
    labels = F.split(host_of("url"), r"\.")
    # The host and every domain above it.
    hosts = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    keys = judged.withColumn("labels", labels).select("url", "fetched_at", path_of("url").alias("url_path"), F.explode(hosts).alias("host"))
    active = (F.col("fetched_at") >= F.col("from")) & (F.col("to").isNull() | (F.col("fetched_at") < F.col("to")))
    covered = (F.col("path") == "") | F.startswith(F.concat("url_path", F.lit("/")), F.concat("path", F.lit("/")))
    entries = validity_intervals(changes).where("host <> ''")
    # The captures of a popular host, or of an ending such as com, are spread over many tasks.
    found = (
        split_join(keys, entries, "host", hot_keys(keys, "host"), "inner", spread_by="url")
        .where(active & covered)
        .groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_fetched_at"))
        .agg(F.array_sort(F.collect_set("list")).alias("_lists"))
    )
    kept = [F.col(f"`{c}`") for c in captures.columns if c.lower() not in ("lists", "blocked")]
    return captures.join(found, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_fetched_at")), "left").select(
        *kept, F.coalesce("_lists", F.array().cast("array<string>")).alias("lists"), F.col("_lists").isNotNull().alias("blocked")
    )
