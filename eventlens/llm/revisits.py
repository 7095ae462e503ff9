"""Completing "not modified" records of a web archive.

A crawler that finds a page unchanged stores a revisit record with a few headers and no body. Its
body is that of the latest earlier full response of the same canonical URL, provided that their validators agree.

The search is an as-of join on keys alone; bodies are joined afterwards by record id. A URL's captures are
cut into periods. One row per period carries the latest response forward, so a URL that
holds a large part of all records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that describe its own transfer or the missing body; they never replace the stored ones.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port or fragment, and ``/`` for an empty path."""
    url = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    site = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rest = F.substring(url, F.length(site) + 1, F.length(url))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(site, F.when((site != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


def _headers(column: str) -> Column:
    """Header names in lower case; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(column), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    value = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    return F.coalesce(F.map_from_entries(F.transform(names, lambda n: F.struct(n, value(n)))), F.create_map().cast("map<string,string>"))


def latest_response(keys: DataFrame, period: str = "day") -> DataFrame:
    """Adds ``earlier`` to (url, at, id, full): the id of the URL's latest full response before each record."""
    keys = keys.withColumn("period", F.date_trunc(period, "at"))
    full = F.when(F.col("full"), F.struct("at", "id"))
    ends = keys.groupBy("url", "period").agg(F.max(full).alias("end"))
    ends = ends.withColumn("before", F.max("end").over(Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)))
    ends = ends.select("url", "period", "before")
    order = keys.withColumn("micros", F.unix_micros("at"))
    earlier = F.max(full).over(Window.partitionBy("url", "period").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1))
    order = order.withColumn("within", earlier).join(ends, ["url", "period"], "left")
    return order.select("url", "at", "id", "full", F.coalesce("within.id", "before.id").alias("earlier"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with status 304 and what it stands for.

    ``records``: record_id, url, at (timestamp), type (``response`` or ``revisit``), status, headers (map) and body. Returns record_id, url
    (canonical), at, response_id, matched (``etag``, ``last-modified``, or ``none`` where the two share no validator), headers and body.
    Where no earlier response exists or a validator differs, response_id and body are null and the headers
    are the revisit's own. Weak and strong forms of an ETag are equal. Revisits without URL or time stay unresolved.
    Every revisit gives one row, also if it is repeated. Records that share an id but differ are told apart by their content.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url"), "at", "type", "status", _headers("headers").alias("headers"), "body")
    content = F.xxhash64("url", F.unix_micros("at"), "type", "status", F.to_json("headers"), "body")
    rows = rows.withColumn("id", F.struct("record_id", content.alias("content")))
    full = F.coalesce((F.col("type") == "response") & (F.col("status") == 200), F.lit(False))
    revisit = F.coalesce((F.col("type") == "revisit") & (F.col("status") == 304), F.lit(False))
    keys = rows.where((full | revisit) & F.col("url").isNotNull() & F.col("at").isNotNull()).select("url", "at", "id", full.alias("full")).distinct()
    found = latest_response(keys).where("not full and earlier is not null").select("id", "earlier")
    responses = rows.where(full).select(F.col("id").alias("earlier"), F.col("headers").alias("stored"), F.col("body").alias("stored_body"))
    responses = responses.withColumn("copy", F.row_number().over(Window.partitionBy("earlier").orderBy("earlier"))).where("copy = 1").drop("copy")
    out = rows.where(revisit).drop("body", "type", "status").join(found, "id", "left").join(responses, "earlier", "left").withColumn("response_id", F.col("earlier.record_id"))

    tag = lambda c: F.regexp_replace(F.col(c)["etag"], "^W/", "")
    date = lambda c: F.col(c)["last-modified"]
    same_tag, same_date = tag("headers") == tag("stored"), date("headers") == date("stored")
    matched = F.when(same_tag.isNotNull(), F.when(same_tag, "etag")).when(same_date.isNotNull(), F.when(same_date, "last-modified")).otherwise("none")
    out = out.withColumn("matched", F.when(F.col("earlier").isNotNull(), matched))
    good = F.col("matched").isNotNull()
    newer = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(newer, name))
    return out.select(
        "record_id",
        "url",
        "at",
        F.when(good, F.col("response_id")).alias("response_id"),
        "matched",
        F.when(good, F.map_concat(kept, newer)).otherwise(F.col("headers")).alias("headers"),
        F.when(good, F.col("stored_body")).alias("body"),
    )
