"""Give "not modified" captures of a web archive the response they stand for.

A crawler that asks whether a page has changed and hears "not modified" stores
a revisit record without content. Its content is that of the latest full
response of the same URL before it. An as-of join finds that response,
provided that the validators of both agree, and brings its headers up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.llm.storage import written

#: Headers that describe the transfer or the stored content; a revisit doesn't change them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url):
    """Scheme and host in lower case, no default port, no fragment, at least ``/`` as path."""
    parts = F.regexp_extract
    pattern = r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    scheme, host = F.lower(parts(url, pattern, 1)), F.lower(parts(url, pattern, 2))
    host = F.when(scheme == "http", F.regexp_replace(host, r":(80)?$", "")).when(
        scheme == "https", F.regexp_replace(host, r":(443)?$", "")
    ).otherwise(host)
    path = F.when(parts(url, pattern, 3) == "", "/").otherwise(parts(url, pattern, 3))
    return F.when(scheme != "", F.concat(scheme, F.lit("://"), host, path, parts(url, pattern, 4))).otherwise(F.trim(url))


def _lower_keys(headers):
    """Headers with names in lower case; of names that then agree, the last."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(pairs, lambda e: e["key"] == n), -1)["value"])
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """A row for every revisit among ``records``: ``record_id``, ``url`` in
    canonical form, ``fetched_at``, ``outcome``, ``response_id``, ``status``,
    ``payload_digest`` and the merged ``headers``.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``kind`` (response
    or revisit; others are ignored), ``status``, ``headers`` (a map) and
    ``payload_digest``. A full response has a status from 200 to 299 but 206.
    Among records of one time the larger ``record_id`` is the later one.

    The outcome is ``resolved``; ``no response`` if there is no earlier full
    response, or the URL or time is null; or ``changed`` if the entity tags
    differ, or, where one has no tag, the modification times. Without a
    resolved response the last columns are null, but for the revisit's own
    headers. Repeated revisits give repeated rows; repeated responses change
    nothing. Other columns are ignored, and an empty table gives an empty result.

    A URL may hold any share of the records: they are cut into ranges of URL
    and time, each range is searched by itself, and the last response of a URL
    is handed on to the ranges in which the URL continues."""
    lower = _lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    full = (F.col("kind") == "response") & F.col("status").between(200, 299) & (F.col("status") != 206) & F.col("fetched_at").isNotNull()
    rows = written(
        records.where(F.col("kind").isin("response", "revisit"))
        .select("record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", "kind", "status", lower.alias("headers"), "payload_digest")
        .where(full | (F.col("kind") == "revisit"))
        .withColumn("response", F.when(F.col("kind") == "response", F.struct("record_id", "status", "headers", "payload_digest")))
        .drop("status", "payload_digest")
        .repartitionByRange("url", "fetched_at", "record_id")
        .withColumn("part", F.spark_partition_id()),
        "captures",
    )
    in_time = ["fetched_at", "record_id"]
    before = Window.partitionBy("part", "url").orderBy(*in_time).rowsBetween(Window.unboundedPreceding, -1)

    # URLs that continue in another range: at most one for each range's end.
    ranges = rows.where(F.col("url").isNotNull()).groupBy("url", "part").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.struct(*in_time))).alias("last")
    )
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        ranges.withColumn("handed_on", F.last("last", ignorenulls=True).over(earlier))
        .where(F.col("handed_on").isNotNull()).select("url", "part", "handed_on")
    )
    found = (
        rows.withColumn("found", F.last("response", ignorenulls=True).over(before))
        .where(F.col("kind") == "revisit")
        .join(F.broadcast(handed_on), ["url", "part"], "left")
        .withColumn("found", F.when(F.col("url").isNotNull() & F.col("fetched_at").isNotNull(), F.coalesce("found", "handed_on")))
    )
    tag = lambda headers: F.regexp_replace(F.trim(headers["etag"]), r"^[Ww]/", "")
    tags_differ = tag(F.col("headers")) != tag(F.col("found.headers"))
    times_differ = F.trim(F.col("headers")["last-modified"]) != F.trim(F.col("found.headers")["last-modified"])
    outcome = (
        F.when(F.col("found").isNull(), "no response")
        .when(F.coalesce(tags_differ, times_differ, F.lit(False)), "changed")
        .otherwise("resolved")
    )
    news = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    old = F.map_filter("found.headers", lambda name, _: ~F.map_contains_key(news, name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "outcome",
        *(F.when(resolved, F.col(f"found.{c}")).alias(n) for c, n in (("record_id", "response_id"), ("status", "status"), ("payload_digest", "payload_digest"))),
        F.when(resolved, F.map_concat(old, news)).otherwise(F.col("headers")).alias("headers"),
    )
