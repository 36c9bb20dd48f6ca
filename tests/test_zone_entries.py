"""Zone entries against plain Python over the measured pairs, and across micro-batches."""

import datetime as dt

import pytest

from aerofence import jobs
from aerofence.operators import risk
from aerofence.sources.tables import Tables

NOON = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_entries_match_plain_python(spark, data_dir, name):
    t = Tables(spark, f"{data_dir}/{name}")
    flights = t.flights.where("icao24 <> '' AND created_at IS NOT NULL")
    seen, miles = {}, {}
    for r in risk.airborne(flights).select("icao24", "created_at").distinct().collect():
        seen.setdefault(r.icao24, []).append(r.created_at)
    for r in risk.zone_distance(flights, t.restricted_airspace, t.country_borders, recent_only=False).collect():
        key = r.icao24, r.created_at, r.restricted_zone
        miles[key] = min(r.dist_miles, miles.get(key, 1e9))
    expected = set()
    for (aircraft, time, zone), distance in miles.items():
        before = max((x for x in seen[aircraft] if time - dt.timedelta(minutes=30) <= x < time), default=None)
        if distance == 0 and miles.get((aircraft, before, zone)) != 0:
            expected.add((aircraft, zone, time, (aircraft, before, zone) in miles))
    found = jobs.zone_entry_events(spark, f"{data_dir}/{name}").collect()
    assert expected and len(found) == len(expected)
    assert {(r.icao24, r.restricted_zone, r.entered_at, r.previous_status is not None) for r in found} == expected
