"""Incidents behind repeated reports, and municipalities filled in from the nearest event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geo import EARTH_RADIUS_M, haversine_metres
from roadpulse.operators.components import connected_components
from roadpulse.operators.geo import NEAR_DUPLICATE_EVENTS_SQL, near_duplicate_events
from roadpulse.schema import DATE, KEY, MUNICIPALITY, TYPE, X, Y
from roadpulse.sources.workspace import stored

#: Edges, in metres, of the nested cubes in which the nearest event is looked for. The largest
#: is wider than the earth's radius, so eight of them hold every place.
CUBES = [1 << bits for bits in (24, 20, 17, 14, 11, 8, 5)]


def incident_groups(ev: DataFrame, max_seconds: int = 600, max_metres: float = 50.0) -> DataFrame:
    """Every event with the incident that it reports and how many reports that incident has.

    Events are linked if they have the same type and lie within both limits; an incident is
    everything that links connect, named by its smallest key. Events without a date, type or
    finite position stand alone. Reports that agree in type, instant and position are one
    point while links are looked for, so many copies of one report form no pairs.
    """
    spot = [TYPE, DATE, X, Y]
    finite = (F.abs(X) < float("inf")) & (F.abs(Y) < float("inf"))
    spots = stored(ev.where(finite).dropna(subset=spot).groupBy(*spot).agg(F.min(KEY).alias(KEY)), "event-spots")
    links = near_duplicate_events(spots, max_seconds, max_metres).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    named = spots.join(connected_components(links), F.col(KEY) == F.col("id"), "left").select(
        *spot, F.coalesce("component", KEY).alias("incident_key")
    )
    events = ev.select(KEY, *spot).join(named, spot, "left").select(KEY, F.coalesce("incident_key", KEY).alias("incident_key"))
    sizes = events.groupBy("incident_key").agg(F.count("*").alias("reports"))
    return events.join(sizes, "incident_key").select(KEY, "incident_key", "reports")


def _chord(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum(((p - q) * (p - q) for p, q in zip(a, b)), F.lit(0.0)))


def _cube(edge: int) -> Column:
    return F.struct(*[F.floor(F.col(p) / F.lit(float(edge))).cast("long").alias(p) for p in ("px", "py", "pz")])


def _with_position(places: DataFrame) -> DataFrame:
    """Add the point on a globe, in metres from its centre; straight lines there sort like distances."""
    lat, lon, radius = F.radians(Y), F.radians(X), F.lit(EARTH_RADIUS_M)
    return places.withColumns(
        {"px": radius * F.cos(lat) * F.cos(lon), "py": radius * F.cos(lat) * F.sin(lon), "pz": radius * F.sin(lat)}
    )


def municipality_gaps(ev: DataFrame) -> DataFrame:
    """The nearest named municipality for every located event that names none.

    The globe is cut into nested cubes. From the largest down, each gap keeps only the cubes
    that may hold its nearest donor, judged by the distance to one donor known to lie in them,
    so the search is exact at any distance and few cubes are left at every step. Donors, and
    gaps, at one position count once. Equal distances go to the smallest donor key. Without
    any donor the other columns are NULL.
    """
    places = ev.where(F.col(X).between(-180, 180) & F.col(Y).between(-90, 90)).select(KEY, X, Y, MUNICIPALITY)
    named = places.where(F.col(MUNICIPALITY).rlike(r"(?U)\S"))
    donors = stored(_with_position(named.groupBy(X, Y).agg(F.min(F.struct(KEY, MUNICIPALITY)).alias("donor"))), "donors")
    gaps = places.where(F.col(MUNICIPALITY).isNull()).select(KEY, X, Y)

    octants = [F.struct(*[F.lit(i).cast("long").alias(p) for p, i in zip(("px", "py", "pz"), (a, b, c))])
               for a in (-1, 0) for b in (-1, 0) for c in (-1, 0)]
    near = _with_position(gaps.select(X, Y).distinct()).withColumn("cube", F.explode(F.array(*octants)))
    here = [F.col(p) for p in ("px", "py", "pz")]
    for outer, edge in zip(CUBES, CUBES[1:]):
        inner = donors.groupBy(_cube(outer).alias("cube"), _cube(edge).alias("inner")).agg(
            F.min(F.struct("px", "py", "pz")).alias("known")
        )
        sides = [F.col(f"inner.{p}") * F.lit(float(edge)) for p in ("px", "py", "pz")]
        closest = [F.least(F.greatest(h, s), s + F.lit(float(edge))) for h, s in zip(here, sides)]
        reach = F.min(_chord(here, [F.col(f"known.{p}") for p in ("px", "py", "pz")])).over(Window.partitionBy(X, Y))
        near = (
            near.join(inner, "cube")
            .withColumn("reach", reach)
            # A millimetre covers rounding.
            .where(_chord(here, closest) <= F.col("reach") + 0.001)
            .select(X, Y, "px", "py", "pz", F.col("inner").alias("cube"))
        )
    sites = donors.select(_cube(CUBES[-1]).alias("cube"), F.col(X).alias("donor_x"), F.col(Y).alias("donor_y"), "donor")
    metres = haversine_metres(F.col(Y), F.col(X), F.col("donor_y"), F.col("donor_x"))
    nearest = (
        near.join(sites, "cube")
        .groupBy(X, Y)
        .agg(F.min(F.struct(metres.alias("metres"), "donor")).alias("best"))
    )
    return gaps.join(nearest, [X, Y], "left").select(
        KEY,
        F.col(f"best.donor.{MUNICIPALITY}").alias(MUNICIPALITY),
        F.col(f"best.donor.{KEY}").alias("donor_key"),
        F.col("best.metres").alias("metres_apart"),
    )


def with_gaps_filled(ev: DataFrame, gaps: DataFrame) -> DataFrame:
    """The events with the municipalities that `municipality_gaps` found, all else unchanged."""
    found = gaps.select(KEY, F.col(MUNICIPALITY).alias("_found"))
    filled = ev.join(found, KEY, "left").withColumn(MUNICIPALITY, F.coalesce(MUNICIPALITY, "_found"))
    return filled.select(*ev.columns)


INCIDENT_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({NEAR_DUPLICATE_EVENTS_SQL}),
links AS (SELECT key_a AS a, key_b AS b FROM pairs UNION ALL SELECT key_b, key_a FROM pairs),
reached AS (
  SELECT unique_identifier AS k, unique_identifier AS r FROM event_snapshot
  UNION SELECT k, b FROM reached JOIN links ON r = a),
named AS (SELECT k, min(r) AS incident_key FROM reached GROUP BY k)
SELECT k AS unique_identifier, incident_key, CAST(count(*) OVER (PARTITION BY incident_key) AS BIGINT) AS reports FROM named"""

MUNICIPALITY_GAPS_SQL = r"""
WITH located AS (
  SELECT unique_identifier AS k, municipality AS m, radians(y) AS la, radians(x) AS lo FROM event_snapshot
  WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90),
donors AS (SELECT * FROM located WHERE regexp_matches(m, '\S')),
measured AS (
  SELECT g.k AS unique_identifier, d.m AS municipality, d.k AS donor_key, 2 * 6371008.8 * asin(sqrt(least(1.0,
    pow(sin((d.la - g.la) / 2), 2) + cos(g.la) * cos(d.la) * pow(sin((d.lo - g.lo) / 2), 2)))) AS metres_apart
  FROM located g LEFT JOIN donors d ON true WHERE g.m IS NULL)
SELECT * FROM measured QUALIFY row_number() OVER (PARTITION BY unique_identifier ORDER BY metres_apart, donor_key) = 1"""
