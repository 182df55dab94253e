"""Not-modified captures of a web archive, resolved to the response that they stand for.

A crawler that revisits an unchanged page stores a 304 record without a body.  Each such record is
joined as of its time to the latest earlier full response of the same canonical URL; if the validators
agree, it gets that response's body and headers, updated by the headers that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UPDATABLE_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
"""Header fields that a 304 response may bring up to date."""


def canonical_url(url: str | Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment, campaign parameters and closing slash, host lower-cased."""
    text = F.trim(F.col(url) if isinstance(url, str) else url)
    text = F.regexp_replace(text, r"#.*$", "")
    text = F.regexp_replace(text, r"^(?i)https?://(www\.)?", "")
    text = F.regexp_replace(text, r"(?<=[?&])utm_[^&]*(&|$)", "")
    text = F.regexp_replace(text, r"[?&]+$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(text, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(text, r"^[^/?]*(.*)$", 1), r"/$", ""))


def _lower_names(headers: Column) -> Column:
    """The headers with lower-case names; of names that differ in case alone, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(
        named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"])
    )
    return F.map_from_entries(last)


def resolve_revisits(captures: DataFrame, span_seconds: int = 86_400) -> DataFrame:
    """``captures`` with ``canonical_url``, ``resolution``, ``source_id`` and ``merged_headers``.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status`` and ``headers`` (a map).
    ``resolution`` is ``full`` for responses with status 200; for 304 records ``resolved``, ``changed`` if neither
    ETag nor (without ETags) Last-Modified agrees with the latest earlier full response, or ``missing`` if there is
    none; ``other`` for the rest.  ``source_id`` is the capture that holds the body.  Earlier means at an earlier time;
    of several full responses at one time the one with the greatest id counts.  Captures without URL or time match
    nothing.  Repeated rows are resolved each, and columns with the names of results are replaced.

    The latest full response is carried from one span of ``span_seconds`` to the next before captures are compared within
    their span, so a URL that is captured very often is spread over many tasks.
    """
    results = ("canonical_url", "resolution", "source_id", "merged_headers")
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.drop(*results).withColumns(
        {
            "canonical_url": canonical_url("url"),
            "_headers": _lower_names(F.col("headers")),
            "_at": at,
            "_span": F.floor(at / (1_000_000 * span_seconds)),
        }
    )
    placed = rows.where("canonical_url is not null and captured_at is not null")
    unplaced = rows.where("canonical_url is null or captured_at is null")
    body = F.struct(
        F.col("_at").alias("at"), F.col("capture_id").alias("id"), F.array_sort(F.map_entries("_headers")).alias("headers")
    )
    full = F.when(F.col("status") == 200, body)
    in_url = Window.partitionBy("canonical_url").orderBy("_span")
    carried = (
        placed.where("status = 200")
        .groupBy("canonical_url", "_span")
        .agg(F.max(body).alias("_latest"))
        .unionByName(placed.groupBy("canonical_url", "_span").agg(F.lit(None).cast("int").alias("_none")), True)
        .groupBy("canonical_url", "_span")
        .agg(F.max("_latest").alias("_latest"))
        .withColumn("_carried", F.max("_latest").over(in_url.rowsBetween(Window.unboundedPreceding, -1)))
        .drop("_latest")
    )
    earlier = Window.partitionBy("canonical_url", "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    known = placed.withColumn("_own", F.max(full).over(earlier)).join(carried, ["canonical_url", "_span"])
    known = known.withColumn("_source", F.coalesce("_own", "_carried")).drop("_own", "_carried")
    known = known.unionByName(unplaced.withColumn("_source", F.lit(None).cast(known.schema["_source"].dataType)))

    stored, fresh = F.map_from_entries(F.col("_source.headers")), F.col("_headers")
    tags = [F.regexp_replace(headers["etag"], "^W/", "") for headers in (stored, fresh)]
    same = F.coalesce(tags[0] == tags[1], stored["last-modified"] == fresh["last-modified"], F.lit(False))
    resolution = (
        F.when(F.col("status") == 200, "full")
        .when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
        .when(F.col("_source").isNull(), "missing")
        .when(same, "resolved")
        .otherwise("changed")
    )
    updates = F.map_filter(fresh, lambda name, _: name.isin(*UPDATABLE_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name))
    known = known.withColumn("resolution", resolution)
    resolved = F.col("resolution") == "resolved"
    source = F.when(resolved, F.col("_source.id")).when(F.col("resolution") == "full", F.col("capture_id"))
    known = known.withColumns(
        {"source_id": source, "merged_headers": F.when(resolved, F.map_concat(kept, updates)).otherwise(fresh)}
    )
    return known.select(*(F.col(f"`{c}`") for c in captures.columns if c not in results), *results)
