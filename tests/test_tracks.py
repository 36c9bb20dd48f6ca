"""Track segments, zone periods, airline exposure and closest points on rows made up for the tests."""

import datetime as dt
import math

import pytest

from aerofence import jobs
from aerofence.operators import geofence, risk, tracks
from aerofence.sources.tables import SCHEMAS
from tests.oracle import duckdb_rows

UTC = dt.timezone.utc
NOON = dt.datetime(2025, 6, 14, 12, tzinfo=UTC)


def _report(icao24="abc123", lat=0.0, lon=0.0, time=None, created=NOON, callsign=None, altitude=30000.0):
    return icao24, callsign, lat, lon, altitude, 90.0, 400.0, 0.0, time, created


def _flights(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["flights"])


def test_segments_join_consecutive_points(spark):
    rows = [
        _report(lon=0.0, time="2025-06-14T23:30:00+00:00"),
        _report(lon=0.0, time="2025-06-14T23:30:00+00:00", created=NOON + dt.timedelta(hours=1)),
        _report(lon=1.0, time="2025-06-15T00:30:00.5+00:00"),
        _report(lon=1.0, lat=1.0, time="2025-06-15T00:30:00.5+00:00"),
        _report(lon=2.0, time="2025-06-20T00:00:00+00:00"),
        _report(lon=3.0, time="not a time"),
        _report(lon=200.0), _report(lat=math.nan), _report(icao24=""), _report(icao24="", lon=1.0),
        _report(icao24="alone1"),
    ]
    got = tracks.track_segments(_flights(spark, rows)).orderBy("from_time", "from_latitude").collect()
    assert [(r.from_longitude, r.to_longitude) for r in got] == [(3.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 2.0)]
    hour = got[1]
    degree_m = math.pi / 180 * 6371010
    assert hour.seconds == 3600.5
    assert math.isclose(hour.miles, degree_m * 0.000621371, rel_tol=1e-12)
    assert math.isclose(hour.knots, degree_m / 1852 / (3600.5 / 3600), rel_tol=1e-12)
    assert got[2].seconds == 0 and got[2].knots is None
    assert tracks.track_segments(_flights(spark, [])).count() == 0


def test_closest_points_of_a_box(spark):
    zones = spark.createDataFrame([("Boxland", None, 10.0, 12.0, 20.0, 22.0, "CLOSED", None, NOON)], SCHEMAS["restricted_airspace"])
    borders = spark.createDataFrame([], SCHEMAS["country_borders"])
    reports = _flights(spark, [_report("in", 11.0, 21.0), _report("west", 11.0, 19.0), _report("corner", 9.0, 19.0)])
    got = {r.icao24: r for r in risk.closest_points(reports, zones, borders).collect()}
    assert (got["in"].closest_latitude, got["in"].closest_longitude, got["in"].dist_miles) == (11.0, 21.0, 0.0)
    assert abs(got["west"].closest_longitude - 20) < 1e-9 and abs(got["west"].closest_latitude - 11) < 0.01
    assert abs(got["corner"].closest_latitude - 10) < 1e-9 and abs(got["corner"].closest_longitude - 20) < 1e-9
    distances = {r.icao24: r.dist_miles for r in risk.zone_distance(reports, zones, borders).collect()}
    assert distances == {name: r.dist_miles for name, r in got.items()}


def test_borders_around_the_poles(spark):
    def circle(lat):
        return [[[(float(lon), lat) for lon in [*range(-180, 180, 10), -180]]]]

    borders = spark.createDataFrame([("North", None, None, circle(80.0)), ("South", None, None, circle(-80.0))], SCHEMAS["country_borders"])
    rows = [_report(f"{lat}", float(lat), lon) for lat in (88, 65, 0, -65, -88) for lon in (-180.0, 3.3)]
    found = geofence.reports_in_borders(_flights(spark, rows), borders).collect()
    assert sorted((r.icao24, r.country_name) for r in found) == [("-88", "South")] * 2 + [("88", "North")] * 2
    zones = spark.createDataFrame([("North", None, 60.0, 90.0, -180.0, 180.0, "CLOSED", None, NOON)], SCHEMAS["restricted_airspace"])
    assert {r.icao24: r.zone_status for r in risk.flight_risk(_flights(spark, rows), zones, borders).collect()} == {"88": "INSIDE"}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_segments_match_sql(spark, data_dir, name):
    def exact(row):
        return tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row[:8])

    folder = f"{data_dir}/{name}"
    got = sorted(map(tuple, jobs.aircraft_track_segments(spark, folder).collect()), key=exact)
    expected = sorted(duckdb_rows(folder, tracks.TRACK_SEGMENTS_SQL, ["flights"]), key=exact)
    assert [exact(r) for r in got] == [exact(r) for r in expected]
    for ours, theirs in zip(got, expected):
        assert ours[8] == pytest.approx(theirs[8], abs=1e-6) and ours[9] == pytest.approx(theirs[9], rel=1e-6, abs=1e-6)
