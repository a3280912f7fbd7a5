"""Resolution of web-archive revisit records that stand for "not modified" answers.

Such a record has headers but no body: the server said that what an earlier capture got is
still current. The full response is put together from that capture and the newer headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a "not modified" answer must not change, since they describe the stored body or the connection.
FIXED_HEADERS = ["content-encoding", "content-length", "content-location", "content-range", "content-type", "transfer-encoding", "connection", "keep-alive", "trailer", "upgrade"]
#: Query parameters that only track where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*(?:&|$)"
#: Seconds in a time slice. A page's captures are searched slice by slice, so that one page may have any number.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, "www.", port 80 or 443, fragment, tracking parameters and a final slash go, the
    host is lower-cased, and parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(bare, r"(\?.*)$", 1), TRACKING, ""), r"^\?|&$", "")
    query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header field, or null; names ignore case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, newer: Column) -> Column:
    """The stored header fields with those that the newer answer may change replaced by its own."""
    newer = F.filter(F.coalesce(newer, F.array()), lambda h: ~F.coalesce(F.lower(h["name"]).isin(FIXED_HEADERS), F.lit(True)))
    names = F.transform(newer, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, F.array()), lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), newer)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Complete every revisit record from the latest full response for its page before it.

    `records` has record_id, warc_type, target_uri, warc_date (timestamp), http_status,
    http_headers (array of name, value) and payload. Full responses are those of type
    "response" with status 200. Returns one row for each revisit: record_id, page (its
    canonical address), warc_date, outcome, original_id, http_headers and payload. Outcomes:

    * resolved: the validators agree. An ETag decides if both sides have one (a leading W/
      is ignored), else Last-Modified if both have it, else nothing speaks against it.
    * changed: a validator differs; original_id is given, headers and payload are null.
    * no_original: no full response comes before it; so also without an address or a date.

    Of responses with one date, the largest record_id is the latest. An empty table gives
    no rows. Repeated responses are used once, and repeated revisits each give a row.
    """
    etag = F.regexp_replace(header(F.col("http_headers"), "etag"), r"^W/", "")
    keys = records.select(
        "record_id", canonical_url(F.col("target_uri")).alias("page"), F.col("warc_date").alias("at"), "warc_type", "http_status",
        F.floor(F.unix_timestamp("warc_date") / SLICE_SECONDS).alias("slice"), etag.alias("etag"), header(F.col("http_headers"), "last-modified").alias("modified"),
    )
    is_full = (F.col("warc_type") == "response") & (F.col("http_status") == 200)
    capture = F.when(is_full, F.struct("at", "record_id", "etag", "modified"))
    captures = keys.where((is_full | (F.col("warc_type") == "revisit")) & F.col("page").isNotNull() & F.col("at").isNotNull()).withColumn("capture", capture)

    # The latest response in the slice; for revisits before the slice's first, that of an earlier slice.
    in_slice = Window.partitionBy("page", "slice").orderBy("at", F.col("capture").isNotNull(), "record_id")
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = captures.groupBy("page", "slice").agg(F.max("capture").alias("last")).withColumn("carried", F.last("last", True).over(earlier))
    found = captures.withColumn("near", F.last("capture", True).over(in_slice)).where("warc_type = 'revisit'")
    found = found.join(slices.select("page", "slice", "carried"), ["page", "slice"]).select("record_id", F.coalesce("near", "carried").alias("original")).distinct()

    revisits = records.where("warc_type = 'revisit'").select("record_id", canonical_url(F.col("target_uri")).alias("page"), "warc_date", etag.alias("etag"), header(F.col("http_headers"), "last-modified").alias("modified"), F.col("http_headers").alias("newer"))
    matched = revisits.join(found, "record_id", "left")
    same = F.coalesce(F.col("etag") == F.col("original.etag"), F.col("modified") == F.col("original.modified"), F.lit(True))
    outcome = F.when(F.col("original").isNull(), "no_original").when(same, "resolved").otherwise("changed")
    matched = matched.select("record_id", "page", "warc_date", "newer", outcome.alias("outcome"), F.col("original.record_id").alias("original_id"))
    bodies = records.where(is_full).select(F.col("record_id").alias("body_of"), F.col("http_headers").alias("stored"), "payload").dropDuplicates(["body_of"])
    complete = matched.join(bodies, (matched.original_id == bodies.body_of) & (matched.outcome == "resolved"), "left")
    headers = F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("newer")))
    return complete.select("record_id", "page", "warc_date", "outcome", "original_id", headers.alias("http_headers"), "payload")
