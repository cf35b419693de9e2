"""Nearest places and connected parts on made-up positions and graphs."""

import math
import random

import pytest

from geotally.operators.graphs import connected_parts
from geotally.operators.nearest import nearest_place
from geotally.plans.maps import map_tiles, tweet_hotspots


def kilometres(a, b):
    lat, lon, other, far = map(math.radians, (*a, *b))
    x = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin((lon - far) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(x)))


@pytest.mark.parametrize("places", [1, 5, 300])
def test_nearest_places_equal_a_full_comparison(spark, places):
    rng = random.Random(places)
    cities = [(f"c{i:03}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(places)]
    cities += [("twin", *cities[0][1:]), ("pole", 90.0, 13.0)]
    points = [(i, math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(400)]
    points += [(900, 90.0, 0.0), (901, -90.0, 77.0), (902, 10.0, 180.0), (903, 10.0, -180.0), (904, *cities[0][1:])]
    found = nearest_place(
        spark.createDataFrame(points, "id int, latitude double, longitude double"),
        spark.createDataFrame(cities, "name string, latitude double, longitude double"),
        ["name"],
    ).collect()
    assert sorted(r.id for r in found) == sorted(p[0] for p in points)
    for row in found:
        distances = {name: kilometres((row.latitude, row.longitude), place) for name, *place in cities}
        nearest = min(distances.values())
        assert row.distance_km == pytest.approx(nearest, abs=1e-4)
        assert row.name == min(n for n, km in distances.items() if km <= nearest + 1e-6)


def test_parts_of_chains_stars_and_single_nodes(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(8, 60)] + [(500, 499), (499, 500), (3, 3)]
    random.Random(1).shuffle(links)
    nodes = {n for link in links for n in link} | {1}
    found = connected_parts(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(links, "a long, b long"))
    parts = {r.node: r.part for r in found.collect()}
    assert parts == {n: 100 if 100 <= n <= 400 else 7 if 7 <= n < 60 else 499 if n > 400 else n for n in nodes}


def test_hotspots_reach_across_the_date_line(spark):
    spots = [(10.01, 179.95), (10.02, -180.0), (10.03, 180.0), (10.15, -179.85), (-45.0, 0.0)]
    rows = [(100 * i + j, lat, lon) for i, (lat, lon) in enumerate(spots) for j in range(11)]
    tweets = spark.createDataFrame([*rows, *rows[:5], (9999, None, 3.0)], "tweet_id long, latitude double, longitude double")
    assert sorted(map(tuple, tweet_hotspots(tweets).collect())) == [(-450, 0, 1, 11), (100, -1800, 3, 44)]
    assert tweet_hotspots(tweets.limit(3)).count() == 0


def test_tiles_count_accounts_once_at_every_zoom(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abc"), rng.choice([-60.0, 10.0, 10.5, 80.0]), rng.choice([-180.0, 0.1, 0.2, 90.0])) for i in range(40)]
    tweets = spark.createDataFrame(rows, "tweet_id long, username string, latitude double, longitude double")
    finest, tiles = 5, {}
    for _, user, lat, lon in rows:
        f = math.radians(lat)
        for zoom in range(finest + 1):
            x = math.floor((lon + 180) / 360 * 2**zoom)
            y = math.floor((1 - math.log(math.tan(f) + 1 / math.cos(f)) / math.pi) / 2 * 2**zoom)
            tiles.setdefault((zoom, x, y), []).append(user)
    found = map_tiles(tweets, finest)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {t: (len(u), len(set(u))) for t, u in tiles.items()}
    # Accounts are not laid out once for every zoom.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "username" not in plan[: plan.index("Generate")]
    assert "username" not in plan[plan.index("Generate") :].split("\n")[1]
