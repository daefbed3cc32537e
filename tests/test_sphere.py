import math

from brisa.operators.sphere import nearest_place
from brisa.plans import airports
from brisa.sources.tables import read_table

COLUMNS = "airport_id long, type string, latitude_deg double, longitude_deg double"


def km(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def brute_force(rows):
    found = {}
    for row in rows:
        here = row.latitude_deg, row.longitude_deg
        others = [] if None in here else [
            (km(here, (x.latitude_deg, x.longitude_deg)), x.airport_id) for x in rows
            if x.type == "large_airport" and x.airport_id != row.airport_id and None not in (x.latitude_deg, x.longitude_deg)]
        least = min(others)[0] if others else None
        found[row.airport_id] = (min(i for d, i in others if d <= least + 1e-6), least) if others else (None, None)
    return found


def check(got, rows):
    want = brute_force(rows)
    assert len(got) == len(rows)
    for row in got:
        nearest, distance = want[row.airport_id]
        assert row.nearest_id == nearest, row
        assert distance is None and row.distance_km is None or abs(row.distance_km - distance) < 1e-5


def test_equals_brute_force(spark, sf001):
    check(airports.nearest_large_airport(spark, sf001).collect(), read_table(spark, sf001, "airports").collect())


def test_date_line_poles_ties_and_shared_places(spark):
    large = "large_airport"
    rows = spark.createDataFrame(
        [(1, large, 0.0, 179.9), (2, "heliport", 0.0, -179.9), (3, large, 0.0, 170.0), (4, large, 90.0, 10.0),
         (5, large, 90.0, -120.0), (6, "closed", 89.0, 0.0), (7, large, 50.0, 5.0), (8, large, 50.0, 5.0),
         (9, large, 50.0, 5.0), (10, "closed", None, 5.0), (11, large, None, 1.0)], COLUMNS)
    got = nearest_place(rows, rows.where("type = 'large_airport'"), "airport_id", "latitude_deg", "longitude_deg")
    check(got.collect(), rows.collect())


def test_no_target(spark):
    rows = spark.createDataFrame([(1, "heliport", 1.0, 1.0)], COLUMNS)
    got = nearest_place(rows, rows.where("false"), "airport_id", "latitude_deg", "longitude_deg").first()
    assert (got.nearest_id, got.distance_km) == (None, None)
