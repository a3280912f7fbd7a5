"""Audits of the landed feed: responses, fetch days, revisions and bad input.

``responses`` is one row per landed response (``source_file``, ``fetched_at``,
``requested_since``, ``http_status``, ``geojson_type``, ``error_message``);
``features`` is one row per landed feature (see ``roadpulse.operators.normalize``).
Per-file and per-key figures are grouped aggregations with map-side partial
steps, so one oversized response (a backfill holding a tenth of all features)
or one hot key never has to fit in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.parsing import date_text_shape
from roadpulse.functions.time import utc_date
from roadpulse.operators.merge import LATEST_PER_KEY_SQL
from roadpulse.operators.normalize import (
    ARRIVAL,
    CANONICAL_FEATURES_SQL,
    DATE_SQL,
    KEYED_SQL,
    TIME_SQL,
    X_SQL,
    Y_SQL,
    canonical_features,
    clock_time,
    coordinate_pair,
    coordinate_source,
    has_key,
    key_text,
    keyed,
    occurrence_instant,
    prop,
    with_coordinates,
    COORDINATES,
)
from roadpulse.schema import DATE, KEY, MUNICIPALITY, TIME, VALUE_COLUMNS


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def rows_equal(left: str, right: str, columns: list[str] = VALUE_COLUMNS) -> Column:
    """Null-safe equality of two row structs over the given fields."""
    return reduce(lambda acc, c: acc & _same(F.col(f"{left}.{c}"), F.col(f"{right}.{c}")), columns, F.lit(True))


# ---------------------------------------------------------------- per response


def payload_audit(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Per landed response: status, top-level type, feature count, first properties."""
    per_file = features.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("feature_count"),
        F.min(F.struct("feature_pos", "properties")).alias("_first"),
    )
    return responses.join(per_file, "source_file", "left").select(
        "source_file",
        "http_status",
        "geojson_type",
        F.coalesce("feature_count", F.lit(0)).alias("feature_count"),
        F.to_json(F.col("_first.properties"), {"ignoreNullFields": "false"}).alias("sample_properties"),
    )


PAYLOAD_AUDIT_SQL = (
    "WITH f AS (SELECT source_file, count(*) AS n, first(properties ORDER BY feature_pos) AS p FROM feed_features "
    "GROUP BY source_file) SELECT r.source_file, r.http_status, r.geojson_type, "
    "CAST(coalesce(f.n, 0) AS BIGINT) AS feature_count, CAST(to_json(f.p) AS VARCHAR) AS sample_properties "
    "FROM feed_responses r LEFT JOIN f USING (source_file)"
)


def relanded_responses(features: DataFrame) -> DataFrame:
    """Responses whose whole content repeats an earlier landed response.

    Content is the set of ``(feature_pos, feature_type, feature_id,
    properties, geometry)`` rows. Each file gets an order-independent
    signature (row count and XOR of two independent row hashes), computed by
    aggregation without collecting any file's features. Files sharing a
    signature are then checked exactly, row by row, against the earliest file
    of that signature; only verified copies are reported.
    """
    content = ["feature_pos", "feature_type", "feature_id", "properties", "geometry"]
    signatures = features.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(*content)).alias("h1"),
        F.bit_xor(F.hash(*content).cast("long")).alias("h2"),
    )
    by_signature = Window.partitionBy("n", "h1", "h2")
    candidates = (
        signatures.withColumn("original_file", F.min("source_file").over(by_signature))
        .where(F.col("source_file") > F.col("original_file"))
        .select("source_file", "original_file", "n")
    )
    copy = features.select(*content, F.col("source_file").alias("_copy_file"))
    orig = features.select(*[F.col(c).alias(f"o_{c}") for c in content], F.col("source_file").alias("_orig_file"))
    matched = (
        candidates.join(copy, candidates.source_file == copy._copy_file)
        .join(
            orig,
            (F.col("original_file") == F.col("_orig_file")) & (F.col("feature_pos") == F.col("o_feature_pos")),
        )
        .where(reduce(lambda a, c: a & _same(F.col(c), F.col(f"o_{c}")), content[1:], F.lit(True)))
        .groupBy("source_file", "original_file", "n")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return matched.where(F.col("matched") == F.col("n")).select("source_file", "original_file")


RELANDED_RESPONSES_SQL = (
    "WITH c AS (SELECT source_file, list(struct_pack(feature_pos := feature_pos, feature_type := feature_type, "
    "feature_id := feature_id, properties := properties, geometry := geometry) ORDER BY feature_pos) AS content "
    "FROM feed_features GROUP BY source_file) "
    "SELECT a.source_file, min(b.source_file) AS original_file FROM c a JOIN c b "
    "ON b.source_file < a.source_file AND a.content IS NOT DISTINCT FROM b.content GROUP BY a.source_file"
)


def duplicate_keys_in_response(features: DataFrame) -> DataFrame:
    """Keys occurring in two or more features of one response, and whether the copies agree."""
    return (
        keyed(features)
        .groupBy("source_file", key_text().alias(KEY))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("properties", "geometry")).alias("_versions"),
            F.min("feature_pos").alias("first_pos"),
            F.max("feature_pos").alias("last_pos"),
        )
        .where(F.col("copies") >= 2)
        .select("source_file", KEY, "copies", (F.col("_versions") == 1).alias("identical"), "first_pos", "last_pos")
    )


DUPLICATE_KEYS_IN_RESPONSE_SQL = (
    "SELECT source_file, properties.UniqueIdentifier AS unique_identifier, CAST(count(*) AS BIGINT) AS copies, "
    "count(DISTINCT struct_pack(p := properties, g := geometry)) = 1 AS identical, "
    "min(feature_pos) AS first_pos, max(feature_pos) AS last_pos "
    f"FROM feed_features WHERE {KEYED_SQL} GROUP BY 1, 2 HAVING count(*) >= 2"
)


# ---------------------------------------------------------------- per fetch day


def _fetch_dates(responses: DataFrame) -> DataFrame:
    return responses.select("source_file", utc_date(F.col("fetched_at")).alias("fetch_date"), "http_status", "error_message")


def daily_ingest_counts(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Run log of the daily ingest: per fetch date, responses, features and keyed features."""
    days = _fetch_dates(responses)
    per_day_responses = days.groupBy("fetch_date").agg(F.count(F.lit(1)).alias("responses"))
    per_day_features = (
        features.select("source_file", F.when(has_key(), key_text()).alias("_key"))
        .join(days.select("source_file", "fetch_date"), "source_file")
        .groupBy("fetch_date")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.count("_key").alias("keyed_features"),
            F.count_distinct("_key").alias("distinct_keys"),
        )
    )
    return per_day_responses.join(per_day_features, "fetch_date", "left").select(
        "fetch_date",
        "responses",
        F.coalesce("features", F.lit(0)).alias("features"),
        F.coalesce("keyed_features", F.lit(0)).alias("keyed_features"),
        F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
    )


DAILY_INGEST_COUNTS_SQL = (
    "WITH r AS (SELECT source_file, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date FROM feed_responses), "
    "f AS (SELECT r.fetch_date, CASE WHEN "
    + KEYED_SQL.replace("properties", "ff.properties")
    + " THEN ff.properties.UniqueIdentifier END AS k FROM feed_features ff JOIN r USING (source_file)) "
    "SELECT d.fetch_date, CAST(d.n AS BIGINT) AS responses, CAST(coalesce(x.features, 0) AS BIGINT) AS features, "
    "CAST(coalesce(x.keyed, 0) AS BIGINT) AS keyed_features, CAST(coalesce(x.dk, 0) AS BIGINT) AS distinct_keys "
    "FROM (SELECT fetch_date, count(*) AS n FROM r GROUP BY 1) d LEFT JOIN "
    "(SELECT fetch_date, count(*) AS features, count(k) AS keyed, count(DISTINCT k) AS dk FROM f GROUP BY 1) x "
    "USING (fetch_date)"
)


def fetch_day_coverage(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Every calendar day of the feed period with responses, failures and features.

    The calendar is generated from the first to the last fetch date, so a
    day without any response appears with zero counts and ``missed``.
    """
    days = _fetch_dates(responses)
    failed = (F.col("http_status") != 200) | F.col("error_message").isNotNull()
    per_day = days.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(failed, 1)).alias("failed_responses"),
        F.count(F.when(~failed, 1)).alias("_good"),
    )
    per_day_features = (
        features.select("source_file")
        .join(days.select("source_file", "fetch_date"), "source_file")
        .groupBy("fetch_date")
        .agg(F.count(F.lit(1)).alias("features"))
    )
    calendar = days.agg(F.min("fetch_date").alias("a"), F.max("fetch_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("fetch_date")
    )
    return (
        calendar.join(per_day, "fetch_date", "left")
        .join(per_day_features, "fetch_date", "left")
        .select(
            "fetch_date",
            F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
            F.coalesce("failed_responses", F.lit(0)).cast("long").alias("failed_responses"),
            F.coalesce("features", F.lit(0)).cast("long").alias("features"),
            (F.coalesce("_good", F.lit(0)) == 0).alias("missed"),
        )
    )


FETCH_DAY_COVERAGE_SQL = (
    "WITH r AS (SELECT source_file, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS d, "
    "(http_status <> 200 OR error_message IS NOT NULL) AS failed FROM feed_responses), "
    "cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM r), "
    "pr AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE failed) AS nf, count(*) FILTER (WHERE NOT failed) AS ng "
    "FROM r GROUP BY d), pf AS (SELECT r.d, count(*) AS nfe FROM feed_features f JOIN r USING (source_file) GROUP BY r.d) "
    "SELECT cal.d AS fetch_date, CAST(coalesce(pr.n, 0) AS BIGINT) AS responses, "
    "CAST(coalesce(pr.nf, 0) AS BIGINT) AS failed_responses, CAST(coalesce(pf.nfe, 0) AS BIGINT) AS features, "
    "coalesce(pr.ng, 0) = 0 AS missed FROM cal LEFT JOIN pr USING (d) LEFT JOIN pf USING (d)"
)


def lookback_violations(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Features dated before the window their request asked for."""
    windows = responses.select("source_file", "requested_since")
    return (
        features.select(*ARRIVAL, key_text().alias(KEY), occurrence_instant().alias(DATE))
        .where(F.col(DATE).isNotNull())
        .join(windows, "source_file")
        .where(F.col(DATE) < F.to_timestamp(F.col("requested_since")))
        .select(*ARRIVAL, KEY, DATE, "requested_since")
    )


LOOKBACK_VIOLATIONS_SQL = (
    f"SELECT * FROM (SELECT f.source_file, f.feature_pos, f.properties.UniqueIdentifier AS unique_identifier, "
    f"{DATE_SQL.replace('properties.', 'f.properties.')} AS occurrence_date, r.requested_since "
    "FROM feed_features f JOIN feed_responses r USING (source_file)) "
    "WHERE occurrence_date IS NOT NULL AND occurrence_date < CAST(requested_since AS TIMESTAMPTZ)"
)


# ---------------------------------------------------------------- per key


def revision_history(features: DataFrame) -> DataFrame:
    """Per key: appearances in the feed, distinct versions, first and last file."""
    return (
        canonical_features(features)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .withColumn("revised", F.col("versions") > 1)
    )


_VALUES_STRUCT = ", ".join(f"{c} := {c}" for c in VALUE_COLUMNS)
REVISION_HISTORY_SQL = (
    "SELECT unique_identifier, CAST(count(*) AS BIGINT) AS appearances, "
    f"CAST(count(DISTINCT struct_pack({_VALUES_STRUCT})) AS BIGINT) AS versions, "
    "min(source_file) AS first_file, max(source_file) AS last_file, "
    f"count(DISTINCT struct_pack({_VALUES_STRUCT})) > 1 AS revised FROM ({CANONICAL_FEATURES_SQL}) GROUP BY 1"
)


def field_change_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per value column: stored events the batch would change, and change to NULL."""
    pairs = stored.select(KEY, F.struct(*VALUE_COLUMNS).alias("s")).join(
        batch.select(KEY, F.struct(*VALUE_COLUMNS).alias("b")), KEY
    )
    aggs = []
    for c in VALUE_COLUMNS:
        s, b = F.col(f"s.{c}"), F.col(f"b.{c}")
        aggs.append(F.count(F.when(~_same(s, b), 1)).alias(f"{c}__changed"))
        aggs.append(F.count(F.when(b.isNull() & s.isNotNull(), 1)).alias(f"{c}__null"))
    wide = pairs.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__changed").alias("changed_keys"),
                        F.col(f"{c}__null").alias("to_null"),
                    )
                    for c in VALUE_COLUMNS
                ]
            )
        ).alias("r")
    ).select("r.*")


FIELD_CHANGE_COUNTS_SQL = (
    f"WITH b AS ({LATEST_PER_KEY_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE s.{c} IS DISTINCT FROM b.{c}) AS BIGINT) AS changed_keys, "
        f"CAST(count(*) FILTER (WHERE b.{c} IS NULL AND s.{c} IS NOT NULL) AS BIGINT) AS to_null "
        f"FROM event_snapshot s JOIN b USING (unique_identifier)"
        for c in VALUE_COLUMNS
    )
)


def merge_change_summary(features: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landed response in arrival order: keys it inserts, changes and leaves unchanged.

    Each (file, key) is first reduced to its last version in that file and
    its feature count (one pass over the features); the previous version of
    a key is then the last version of the key's previous file (a ``lag`` over
    at most one row per file holding the key), or the stored row for its
    first file.
    """
    file_keys = canonical_features(features).groupBy("source_file", KEY).agg(
        F.max(F.struct("feature_pos", *VALUE_COLUMNS)).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    per_key = Window.partitionBy(KEY).orderBy("source_file")
    with_prev = file_keys.withColumn("p", F.lag("v").over(per_key)).join(
        stored.select(KEY, F.struct(*VALUE_COLUMNS).alias("s")), KEY, "left"
    )
    first_in_feed = F.col("p").isNull()
    is_new = first_in_feed & F.col("s").isNull()
    unchanged = F.when(first_in_feed, rows_equal("v", "s")).otherwise(rows_equal("v", "p"))
    status = F.when(is_new, "new").when(unchanged, "unchanged").otherwise("changed")
    return (
        with_prev.select("source_file", "n", status.alias("status"))
        .groupBy("source_file")
        .agg(
            F.sum("n").alias("keyed_features"),
            F.count(F.when(F.col("status") == "new", 1)).alias("new_keys"),
            F.count(F.when(F.col("status") == "changed", 1)).alias("changed_keys"),
            F.count(F.when(F.col("status") == "unchanged", 1)).alias("unchanged_keys"),
        )
    )


_V = ", ".join(VALUE_COLUMNS)
MERGE_CHANGE_SUMMARY_SQL = (
    f"WITH c AS ({CANONICAL_FEATURES_SQL}), "
    f"fk AS (SELECT source_file, unique_identifier, arg_max(struct_pack({_VALUES_STRUCT}), feature_pos) AS v "
    "FROM c GROUP BY 1, 2), "
    "wp AS (SELECT fk.*, lag(v) OVER (PARTITION BY unique_identifier ORDER BY source_file) AS p FROM fk), "
    f"j AS (SELECT wp.*, CASE WHEN s.unique_identifier IS NULL THEN NULL ELSE struct_pack("
    + ", ".join(f"{c} := s.{c}" for c in VALUE_COLUMNS)
    + ") END AS s FROM wp LEFT JOIN event_snapshot s USING (unique_identifier)), "
    "st AS (SELECT source_file, CASE WHEN p IS NULL AND s IS NULL THEN 'new' "
    "WHEN p IS NULL THEN (CASE WHEN "
    + " AND ".join(f"v.{c} IS NOT DISTINCT FROM s.{c}" for c in VALUE_COLUMNS)
    + " THEN 'unchanged' ELSE 'changed' END) "
    "ELSE (CASE WHEN "
    + " AND ".join(f"v.{c} IS NOT DISTINCT FROM p.{c}" for c in VALUE_COLUMNS)
    + " THEN 'unchanged' ELSE 'changed' END) END AS status FROM j) "
    "SELECT k.source_file, CAST(k.n AS BIGINT) AS keyed_features, "
    "CAST(count(*) FILTER (WHERE status = 'new') AS BIGINT) AS new_keys, "
    "CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed_keys, "
    "CAST(count(*) FILTER (WHERE status = 'unchanged') AS BIGINT) AS unchanged_keys "
    "FROM (SELECT source_file, count(*) AS n FROM c GROUP BY 1) k JOIN st USING (source_file) GROUP BY k.source_file, k.n"
)


def first_sightings(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Per key: first fetch date, and date and municipality of its first-arriving feature."""
    fetch = responses.select("source_file", utc_date(F.col("fetched_at")).alias("fetch_date"))
    return (
        keyed(features)
        .select(*ARRIVAL, key_text().alias(KEY), occurrence_instant().alias(DATE), prop(MUNICIPALITY).alias(MUNICIPALITY))
        .join(fetch, "source_file")
        .groupBy(KEY)
        .agg(
            F.min("fetch_date").alias("first_seen"),
            F.min(F.struct(*ARRIVAL, DATE, MUNICIPALITY)).alias("first"),
        )
        .select(KEY, "first_seen", F.col(f"first.{DATE}").alias(DATE), F.col(f"first.{MUNICIPALITY}").alias(MUNICIPALITY))
    )


def report_delays(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Per dated key: days from occurrence (UTC date) to first fetch, with its municipality."""
    return (
        first_sightings(responses, features)
        .where(F.col(DATE).isNotNull())
        .select(KEY, MUNICIPALITY, F.datediff("first_seen", utc_date(F.col(DATE))).cast("long").alias("delay_days"))
    )


def report_delay_by_municipality(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Days from occurrence to first appearance in the feed, per municipality."""
    return report_delays(responses, features).groupBy(MUNICIPALITY).agg(
        F.count(F.lit(1)).alias("keys"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


_FIRST_SIGHTINGS_SQL = (
    "WITH k AS (SELECT f.source_file, f.feature_pos, f.properties.UniqueIdentifier AS k, "
    f"{DATE_SQL.replace('properties.', 'f.properties.')} AS d, f.properties.municipality AS m, "
    "CAST(r.fetched_at AT TIME ZONE 'UTC' AS DATE) AS fd FROM feed_features f JOIN feed_responses r USING (source_file) "
    f"WHERE {KEYED_SQL.replace('properties', 'f.properties')}), "
    "s AS (SELECT k, min(fd) AS first_seen, first(d ORDER BY source_file, feature_pos) AS d, "
    "first(m ORDER BY source_file, feature_pos) AS m FROM k GROUP BY k), "
    "dl AS (SELECT m, CAST(first_seen - CAST(d AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS delay FROM s WHERE d IS NOT NULL) "
)
REPORT_DELAY_BY_MUNICIPALITY_SQL = (
    _FIRST_SIGHTINGS_SQL
    + "SELECT m AS municipality, CAST(count(*) AS BIGINT) AS keys, avg(delay) AS mean_delay_days, "
    "max(delay) AS max_delay_days FROM dl GROUP BY m"
)


# ---------------------------------------------------------------- input shapes and validation


def coordinate_source_mix(features: DataFrame) -> DataFrame:
    """Where features' coordinates come from, or why there are none."""
    return with_coordinates(features).groupBy(coordinate_source().alias("source")).agg(
        F.count(F.lit(1)).alias("features")
    )


def date_text_profile(features: DataFrame) -> DataFrame:
    """Shapes of occurrence-date text and how many of each parse."""
    return features.groupBy(date_text_shape(prop(DATE)).alias("shape")).agg(
        F.count(F.lit(1)).alias("features"), F.count(occurrence_instant()).alias("parsed")
    )


DATE_TEXT_PROFILE_SQL = (
    "SELECT shape, CAST(count(*) AS BIGINT) AS features, CAST(count(d) AS BIGINT) AS parsed FROM (SELECT "
    "CASE WHEN properties.occ_date IS NULL THEN 'null' WHEN properties.occ_date = '' THEN 'empty' "
    "WHEN regexp_matches(properties.occ_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN 'iso_date' "
    "WHEN regexp_matches(properties.occ_date, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:\\d{2})?$') THEN 'iso_datetime' "
    "WHEN regexp_matches(properties.occ_date, '^\\d{8}$') THEN 'compact_date' "
    "WHEN regexp_matches(properties.occ_date, '^\\d{8}T\\d{6}$') THEN 'compact_datetime' "
    "WHEN regexp_matches(properties.occ_date, '^\\d{4}-\\d{3}$') THEN 'ordinal_date' "
    "WHEN regexp_matches(properties.occ_date, '^\\d+$') THEN 'digits_other' ELSE 'other' END AS shape, "
    f"{DATE_SQL} AS d FROM feed_features) GROUP BY shape"
)

COORDINATE_SOURCE_MIX_SQL = (
    "SELECT source, CAST(count(*) AS BIGINT) AS features FROM (SELECT CASE "
    "WHEN properties.x IS NOT NULL AND properties.y IS NOT NULL THEN 'properties' "
    "WHEN geometry IS NOT NULL AND geometry.type = 'Point' AND TRY_CAST(geometry.coordinates AS DOUBLE[])[1] IS NOT NULL AND TRY_CAST(geometry.coordinates AS DOUBLE[])[2] IS NOT NULL THEN 'geometry' "
    "WHEN geometry IS NULL THEN 'none_null_geometry' WHEN geometry.type IS DISTINCT FROM 'Point' THEN 'none_not_point' "
    "ELSE 'none_short_point' END AS source FROM feed_features) GROUP BY source"
)

QUARANTINE_REASONS = ["no_properties", "no_key", "bad_date", "bad_time", "no_coordinates", "out_of_range"]


def quarantine_rules() -> list[tuple[str, Column]]:
    """Each validation rule as (reason code, Column true when the feature fails it)."""
    date_text, time_text = prop(DATE), prop(TIME)
    xy = coordinate_pair()
    x, y = xy.getField("x"), xy.getField("y")
    rules = [
        ("no_properties", F.col("properties").isNull()),
        ("no_key", F.col("properties").isNotNull() & (key_text().isNull() | (key_text() == F.lit("")))),
        ("bad_date", date_text.isNotNull() & (date_text != F.lit("")) & occurrence_instant().isNull()),
        ("bad_time", time_text.isNotNull() & (time_text != F.lit("")) & clock_time(time_text).isNull()),
        ("no_coordinates", x.isNull() | y.isNull()),
        ("out_of_range", (x < -180) | (x > 180) | (y < -90) | (y > 90)),
    ]
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]


def feature_quarantine(features: DataFrame) -> DataFrame:
    """One row per (feature, failed rule) with a reason code; valid features give none.

    The rule flags are computed in one projection (whole-stage codegen,
    shared sub-expressions), then unpivoted with ``explode`` and filtered.
    """
    flags = with_coordinates(features).select(
        *ARRIVAL, key_text().alias(KEY), *[cond.alias(name) for name, cond in quarantine_rules()]
    )
    checks = F.array(*[F.struct(F.lit(name).alias("reason"), F.col(name).alias("failed")) for name in QUARANTINE_REASONS])
    return (
        flags.select(*ARRIVAL, KEY, F.explode(checks).alias("c"))
        .where(F.col("c.failed"))
        .select(*ARRIVAL, KEY, F.col("c.reason").alias("reason"))
    )


def passing_features(features: DataFrame) -> DataFrame:
    """Features that fail no quarantine rule."""
    failed = reduce(lambda a, b: a | b, [cond for _, cond in quarantine_rules()])
    return with_coordinates(features).where(~failed).drop(COORDINATES)


FEATURE_QUARANTINE_SQL = (
    "WITH f AS (SELECT source_file, feature_pos, properties.UniqueIdentifier AS k, properties IS NULL AS np, "
    "properties.UniqueIdentifier AS kt, properties.occ_date AS dt, properties.time_est AS tt, "
    f"{DATE_SQL} AS d, {TIME_SQL} AS t, {X_SQL} AS x, {Y_SQL} AS y FROM feed_features) "
    "SELECT source_file, feature_pos, k AS unique_identifier, reason FROM ("
    "SELECT *, 'no_properties' AS reason FROM f WHERE np UNION ALL "
    "SELECT *, 'no_key' FROM f WHERE NOT np AND (kt IS NULL OR kt = '') UNION ALL "
    "SELECT *, 'bad_date' FROM f WHERE dt IS NOT NULL AND dt <> '' AND d IS NULL UNION ALL "
    "SELECT *, 'bad_time' FROM f WHERE tt IS NOT NULL AND tt <> '' AND t IS NULL UNION ALL "
    "SELECT *, 'no_coordinates' FROM f WHERE x IS NULL OR y IS NULL UNION ALL "
    "SELECT *, 'out_of_range' FROM f WHERE x < -180 OR x > 180 OR y < -90 OR y > 90)"
)


def feed_window(responses: DataFrame) -> tuple:
    """First requested date and last fetch date (UTC) of the successful responses."""
    good = responses.where((F.col("http_status") == 200) & F.col("error_message").isNull() & F.col("geojson_type").isNotNull())
    bounds = good.agg(F.min("requested_since").alias("a"), F.max(utc_date(F.col("fetched_at"))).alias("b")).first()
    return bounds["a"], bounds["b"]


def withdrawn_events(stored: DataFrame, responses: DataFrame, features: DataFrame) -> DataFrame:
    """Stored events dated inside the period the feed covered that the feed never carried.

    The feed re-sends every event of its look-back window, so an event dated
    within the covered period whose key appears in no keyed feature was
    dropped or re-keyed at the source, while the table keeps it forever.
    The period runs from the first requested date to the last fetch date of
    successful responses (two scalars); the check is an anti-join on the key.
    """
    first, last = feed_window(responses)
    if first is None:
        return stored.limit(0).select(KEY, DATE, MUNICIPALITY, "road_safety_occurrence_type")
    day = utc_date(F.col(DATE))
    dated = stored.where(F.col(DATE).isNotNull() & (day >= F.lit(first)) & (day <= F.lit(last)))
    seen = keyed(features).select(key_text().alias(KEY))
    return dated.join(seen, KEY, "left_anti").select(KEY, DATE, MUNICIPALITY, "road_safety_occurrence_type")
