"""Point-in-polygon lookup of device positions against time-zone areas.

Spark has no spatial join, so the lookup is an equi-join on a grid cell.  Each
cell lists the zones that may contain its points, ordered by ``zone_id``, and of
each zone only the edges that decide the ray-casting test within the cell: those
that touch it, and what the edges east of it add up to.  Cells with many edges
are cut finer, so the cost of a lookup and the size of a cell do not grow with
the detail of the borders.  The table is broadcast only when its measured size
allows it; beyond that the same join shuffles.  A cell key is unique, so no
auction row is ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.text import zone_city, zone_continent
from bidlens.functions.tzrules import rules_frame, zone_rules
from bidlens.session import checkpoint_table

CELL_EDGES = 64             # cells with more edges are cut finer
FINEST = 1024               # cells to a degree, at most
MAX_BROADCAST_BYTES = 256 << 20
EDGE_BYTES, ENTRY_BYTES = 48, 300
MAX_ZONE_NAMES = 100_000
FAR = "1000D"               # a degree beyond every position


# A polygon's edges from a to b, with the longitude of the next vertex beyond either end.
RING_EDGES = """
transform(sequence(0, size(ring) - 1), i -> named_struct(
    'ax', ring[i].lon, 'ay', ring[i].lat,
    'bx', ring[(i + size(ring) - 1) % size(ring)].lon, 'by', ring[(i + size(ring) - 1) % size(ring)].lat,
    'a_next', ring[(i + 1) % size(ring)].lon, 'b_next', ring[(i + size(ring) - 2) % size(ring)].lon))"""

# Edges that touch a cell; a neighbour east of the cell now stands as the end of a chain.
NEAR_EDGES = """
transform(filter(edges, e -> greatest(e.ax, e.bx) >= _west AND least(e.ax, e.bx) <= _east), e -> named_struct(
    'ax', e.ax, 'ay', e.ay, 'bx', e.bx, 'by', e.by,
    'a_next', if(least(e.ax, e.a_next) > _east, -{far}, e.a_next),
    'b_next', if(least(e.bx, e.b_next) > _east, -{far}, e.b_next)))"""

# Ends of chains east of a cell, each as an edge from its latitude down.
CHAIN_ENDS = """
transform(filter(_beyond, e -> e.{end}_next <= _east AND e.{end}y > _low AND e.{end}y < _high), e -> named_struct(
    'ax', {far}, 'ay', e.{end}y, 'bx', {far}, 'by', -{far}, 'a_next', -{far}, 'b_next', -{far}))"""

# One edge that every ray of the cell crosses, if an odd number of edges east of it reach above the cell.
ALWAYS_CROSSED = """
if(size(filter(_beyond, e -> (e.ay >= _high) != (e.by >= _high))) % 2 = 1, array(named_struct(
    'ax', {far}, 'ay', {far}, 'bx', {far}, 'by', -{far}, 'a_next', -{far}, 'b_next', -{far})), array())"""

# The first candidate for which a ray east from (_x, _y) crosses an odd number of edges.
FIRST_ZONE = """
get(filter(_candidates, c -> size(filter(c.edges, e -> (e.ay > _y) != (e.by > _y)
    AND _x < (e.bx - e.ax) * (_y - e.ay) / (e.by - e.ay) + e.ax)) % 2 = 1), 0)"""


def cut_into_cells(areas: DataFrame) -> DataFrame:
    """One row per area and cell ``_cx``, ``_cy`` it may reach, with the edges that matter there.

    ``areas`` has ``zone``, its ``edges``, the number of cells to a degree ``_per`` and the
    range of cells ``_x0`` to ``_x1`` and ``_y0`` to ``_y1``.  Edges west of a
    cell, above or below it never cross a ray from its points.  Edges east of it
    cross whenever they span the point's latitude, so a chain of them counts like
    one edge between its ends: only ends within the cell's latitudes are kept, as
    edges far in the east, and the rest is one edge that always or never crosses.
    """
    keep = ["zone", "_per", "_cy", "_low", "_high"]
    bands = (areas.selectExpr("*", "explode(sequence(_y0, _y1)) AS _cy")
             .selectExpr("*", "_cy / _per AS _low", "(_cy + 1) / _per AS _high")
             .selectExpr(*keep, "_x0", "_x1", "filter(edges, e -> least(e.ay, e.by) < _high "
                                              "AND greatest(e.ay, e.by) > _low) AS edges"))
    cells = (bands.selectExpr(*keep, "edges", "explode(sequence(_x0, _x1)) AS _cx")
             .selectExpr("*", "_cx / _per AS _west", "(_cx + 1) / _per AS _east")
             .selectExpr("*", "filter(edges, e -> least(e.ax, e.bx) > _east) AS _beyond"))
    parts = [NEAR_EDGES, CHAIN_ENDS.replace("{end}", "a"), CHAIN_ENDS.replace("{end}", "b"), ALWAYS_CROSSED]
    kept = f"concat({', '.join(parts)}) AS edges".replace("{far}", FAR)
    return cells.selectExpr("zone", "_per", "_cx", "_cy", kept).filter("size(edges) > 0")


def country_lookup(countries: DataFrame) -> DataFrame:
    """Name -> country: every NAME and alias, lowest ISO3 when a name repeats.

    Columns: ``name``, ``ISO3``, ``first_language`` (null when none).
    """
    names = countries.select(
        F.explode(F.array_union(F.array(F.col("NAME")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))).alias("name"),
        "ISO3", F.get(F.col("languages"), 0).alias("first_language"))
    return (names.filter(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.min_by(F.struct("ISO3", "first_language"), F.col("ISO3")).alias("c"))
            .select("name", "c.ISO3", "c.first_language"))


def _degree_cells(zones: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Zones with their country facts, cut into cells of one degree."""
    if countries is not None:
        facts = country_lookup(countries).withColumnRenamed("name", "country_name")
        zones = zones.join(F.broadcast(facts), "country_name", "left")
    else:
        zones = zones.withColumns({c: F.lit(None).cast("string") for c in ("ISO3", "first_language")})
    return cut_into_cells(zones.filter("size(ring) >= 3 AND NOT exists(ring, p -> p.lon IS NULL OR p.lat IS NULL)").selectExpr(
        "struct(zone_id, zone_name, country_name, ISO3, first_language) AS zone", f"{RING_EDGES} AS edges", "1 AS _per",
        "int(floor(array_min(ring.lon))) AS _x0", "int(floor(array_max(ring.lon))) AS _x1",
        "int(floor(array_min(ring.lat))) AS _y0", "int(floor(array_max(ring.lat))) AS _y1"))


def _finer(cells: DataFrame, densities: DataFrame) -> DataFrame:
    """Cuts every cell of one degree into as many as ``densities`` says."""
    return cut_into_cells(cells.drop("_per").join(F.broadcast(densities), ["_cx", "_cy"]).selectExpr(
        "zone", "edges", "_finer AS _per", "_cx * _finer AS _x0", "(_cx + 1) * _finer - 1 AS _x1",
        "_cy * _finer AS _y0", "(_cy + 1) * _finer - 1 AS _y1"))


def zone_rules_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """``zone_name`` -> weekly UTC offset history, for the names that the time-zone database knows."""
    return rules_frame(spark, [n for n in names if zone_rules(n)])


def locate(df: DataFrame, zones: DataFrame, countries: DataFrame | None = None,
           lon: str = "longitude", lat: str = "latitude", cell_edges: int = CELL_EDGES) -> DataFrame:
    """Adds the containing zone of each row's position (lowest ``zone_id`` on overlap).

    New columns: ``zone_id``, ``zone_name``, ``Country_name``, ``ISO3``,
    ``first_language`` and ``zone_rules`` (UTC offset history); all null when no ring contains the point or a
    coordinate is null.  Row count is unchanged.  Cells of one degree with more than ``cell_edges``
    edges are cut finer.
    """
    spark = df.sparkSession
    cells = _degree_cells(zones, countries)
    by_cell = cells.groupBy("_cx", "_cy").agg(F.sum(F.size("edges")).alias("edges"), F.count("*").alias("entries"),
                                              F.collect_set("zone.zone_name").alias("names"))
    sizes = by_cell.agg(F.max("edges").alias("most"), F.sum("edges").alias("edges"), F.sum("entries").alias("entries"),
                        F.array_distinct(F.flatten(F.collect_set("names"))).alias("names")).first()
    names = sizes["names"] or []
    if len(names) > MAX_ZONE_NAMES:
        raise ValueError("too many distinct zone names for a rules table")
    keyed = df.withColumns({"_x": F.when(F.abs(lon) <= 180, F.col(lon)), "_y": F.when(F.abs(lat) <= 90, F.col(lat))})
    if (sizes["most"] or 0) > cell_edges:
        # at most one row for each square degree; powers of two keep cell borders exact
        finer = f"int(least(greatest(pow(2, ceil(log2(edges / {cell_edges}) / 2)), 1), {FINEST})) AS _finer"
        densities = checkpoint_table(by_cell.selectExpr("_cx", "_cy", finer), spark, "zone-densities")
        cells = checkpoint_table(_finer(cells, densities), spark, "zone-cells")
        sizes = cells.agg(F.sum(F.size("edges")).alias("edges"), F.count("*").alias("entries")).first()
        keyed = (keyed.selectExpr("*", "int(floor(_x)) AS _cx", "int(floor(_y)) AS _cy")
                 .join(F.broadcast(densities), ["_cx", "_cy"], "left").drop("_cx", "_cy")
                 .withColumnRenamed("_finer", "_per"))
    else:
        keyed = keyed.withColumn("_per", F.lit(1))
    table = cells.groupBy("_per", "_cx", "_cy").agg(F.expr(
        "array_sort(collect_list(struct(zone.*, transform(edges, e -> struct(e.ax, e.ay, e.bx, e.by)) AS edges)))"
    ).alias("_candidates"))
    if EDGE_BYTES * (sizes["edges"] or 0) + ENTRY_BYTES * (sizes["entries"] or 0) <= MAX_BROADCAST_BYTES:
        table = F.broadcast(table)
    located = (keyed.selectExpr("*", "int(floor(_x * _per)) AS _cx", "int(floor(_y * _per)) AS _cy")
               .join(table, ["_per", "_cx", "_cy"], "left").withColumn("_zone", F.expr(FIRST_ZONE))
               .withColumns({"zone_id": F.col("_zone.zone_id"), "zone_name": F.col("_zone.zone_name"),
                             "Country_name": F.col("_zone.country_name"), "ISO3": F.col("_zone.ISO3"),
                             "first_language": F.col("_zone.first_language")})
               .drop("_per", "_cx", "_cy", "_x", "_y", "_candidates", "_zone"))
    # One row per name of the time-zone database, which has some 600.
    return located.join(F.broadcast(zone_rules_table(spark, sorted(names))), "zone_name", "left")


def with_zone_parts(df: DataFrame, zone_col: str = "zone_name") -> DataFrame:
    """Adds ``Continent`` and ``City`` derived from the zone name."""
    z = F.col(zone_col)
    return df.withColumn("Continent", zone_continent(z)).withColumn("City", zone_city(z))
