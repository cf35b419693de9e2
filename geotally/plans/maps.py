"""Tweets by their position on the map, whatever places they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.cleaning import one_row_per_key, with_blank_strings
from geotally.operators.graphs import connected_parts
from geotally.operators.nearest import nearest_place
from geotally.plans.places import city_centroids
from geotally.sinks.tables import stored

CELLS_PER_DEGREE = 10
CELLS_AROUND = 360 * CELLS_PER_DEGREE


def _located(tweets: DataFrame, max_latitude: float = 90.0) -> DataFrame:
    """Tweets with a possible position, one row each; longitude 180 is -180."""
    placed = one_row_per_key(tweets).where(F.abs("latitude") <= max_latitude).where(F.abs("longitude") <= 180)
    return placed.withColumn("longitude", F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude")))


def nearest_city(tweets: DataFrame) -> DataFrame:
    """The city nearest to every tweet that names another kind of place, and the distance in km.

    Cities are those with more than ten tweets, at their mean position.
    """
    cities = city_centroids(tweets).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    others = with_blank_strings(tweets).where("place_type != 'city'").select("tweet_id", "latitude", "longitude")
    return nearest_place(_located(others), cities, ["country_code", "place_name"]).drop("latitude", "longitude")


def tweet_hotspots(tweets: DataFrame, more_than: int = 10) -> DataFrame:
    """Connected areas of map cells, a tenth of a degree wide, with more than ``more_than`` tweets each.

    Cells are connected by a side or a corner, across the date line too. An
    area is named by its busiest cell. The map has 6.5 million cells, which bounds
    the graph however many tweets there are.
    """
    cell = [F.floor(F.col(c) * CELLS_PER_DEGREE).alias(name) for c, name in (("latitude", "lat_cell"), ("longitude", "lon_cell"))]
    counts = _located(tweets.select("tweet_id", "latitude", "longitude")).groupBy(*cell).agg(F.count(F.lit(1)).alias("tweets"))
    number = F.col("lat_cell") * CELLS_AROUND + F.pmod("lon_cell", F.lit(CELLS_AROUND))
    busy = stored(counts.where(F.col("tweets") > more_than).withColumn("node", number), "busy_cells")
    # Half of the neighbours: the others have this cell as theirs.
    steps = F.array(*(F.struct(F.lit(up).alias("up"), F.lit(right).alias("right")) for up, right in ((0, 1), (1, -1), (1, 0), (1, 1))))
    beside = busy.select("node", "lat_cell", "lon_cell", F.explode(steps).alias("step")).select(
        F.col("node").alias("a"),
        ((F.col("lat_cell") + F.col("step.up")) * CELLS_AROUND + F.pmod(F.col("lon_cell") + F.col("step.right"), F.lit(CELLS_AROUND))).alias("b"),
    )
    links = beside.join(busy.select(F.col("node").alias("b")), "b", "left_semi")
    busiest = F.min(F.struct(-F.col("tweets"), "lat_cell", "lon_cell")).alias("busiest")
    areas = busy.join(connected_parts(busy, links), "node").groupBy("part")
    areas = areas.agg(busiest, F.count(F.lit(1)).alias("cell_count"), F.sum("tweets").alias("tweet_count"))
    return areas.select("busiest.lat_cell", "busiest.lon_cell", "cell_count", "tweet_count")


def map_tiles(tweets: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Tweets and accounts per tile of the square web map, at every zoom from 0 to ``max_zoom``.

    An account's finest tiles are put in the order in which the map is cut into
    quarters: a coarser tile then is a run of neighbours, and the account is
    new to it where the run begins. So accounts are counted at every zoom from
    one row for each account and finest tile, and only tiles are laid out by zoom.
    """
    side, lat = 2**max_zoom, F.radians("latitude")
    across = F.floor((F.col("longitude") + 180) / 360 * side).alias("x")
    down = F.floor((1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.lit(3.141592653589793)) / 2 * side).alias("y")
    located = _located(tweets.select("tweet_id", "username", "latitude", "longitude"), 85.0511)
    finest = located.groupBy("username", across, down).agg(F.count(F.lit(1)).alias("tweets"))

    # Two bits for each cut: which half across and which half down.
    cuts = [f"shiftleft(shiftright(x, {i}) & 1, {2 * i + 1}) | shiftleft(shiftright(y, {i}) & 1, {2 * i})" for i in range(max_zoom)]
    quarters = finest.withColumn("quarters", F.expr(" | ".join(cuts) or "0L"))
    before = F.lag("quarters").over(Window.partitionBy("username").orderBy("quarters"))
    steps = quarters.withColumn("changed", F.when(before.isNotNull(), F.col("quarters").bitwiseXOR(before)))
    new = [F.count_if(F.col("changed").isNull() | (F.shiftright("changed", 2 * (max_zoom - z)) != 0)) for z in range(max_zoom + 1)]
    tiles = steps.groupBy("x", "y").agg(F.sum("tweets").alias("tweets"), F.array(*new).alias("new"))
    zooms = tiles.select("x", "y", "tweets", F.posexplode("new").alias("zoom", "users"))
    tile = [F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(f"tile_{c}") for c in ("x", "y")]
    return zooms.groupBy("zoom", *tile).agg(F.sum("tweets").alias("tweet_count"), F.sum("users").alias("user_count"))
