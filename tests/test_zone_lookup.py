"""Positions fall into the same zones as by ray casting over whole rings, however detailed the borders are."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidlens.operators import geo

ZONES = "zone_id bigint, zone_name string, country_name string, ring array<struct<lon: double, lat: double>>"


def star(rng, lon, lat, radius, n, ragged=0.4):
    """A simple polygon around one point, whose border varies by the share ``ragged`` of its radius."""
    angles = np.sort(rng.uniform(0, 2 * math.pi, n))
    reach = radius * rng.uniform(1 - ragged, 1.0, n)
    return [(float(lon + r * math.cos(a)), float(lat + r * math.sin(a))) for a, r in zip(angles, reach)]


def inside(ring, x, y):
    """Ray casting over the whole ring for arrays of points."""
    odd = np.zeros(len(x), bool)
    for (ax, ay), (bx, by) in zip(ring, ring[-1:] + ring[:-1]):
        if ay != by:
            odd ^= ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
    return odd


@pytest.mark.parametrize("cell_edges", [4, 64, 1_000_000])
def test_same_zones_as_whole_rings(spark, cell_edges):
    rng = np.random.default_rng(7)
    rings = [star(rng, 2.5, 47.5, 6.0, 3000), star(rng, 5.0, 45.0, 3.0, 700), star(rng, -60.0, -20.0, 9.0, 40),
             [(10.0, 40.0), (14.0, 40.0), (14.0, 44.0), (10.0, 44.0)], [(0.0, 0.0), (1.0, 1.0)],
             [(170.0, 80.0), (180.0, 80.0), (180.0, 90.0), (170.0, 90.0)]]
    zones = spark.createDataFrame([(i, "Europe/Paris" if i % 2 else f"Made/Up{i}", "France", r)
                                   for i, r in enumerate(rings)], ZONES)
    x = np.concatenate([rng.uniform(-4, 15, 6000), rng.uniform(-70, -50, 1000), rng.uniform(165, 180, 500)])
    y = np.concatenate([rng.uniform(39, 55, 6000), rng.uniform(-30, -10, 1000), rng.uniform(75, 90, 500)])
    points = spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "longitude": x, "latitude": y}))
    odd = spark.createDataFrame([(-1, None, 45.0), (-2, 2.5, None), (-3, 500.0, 45.0), (-4, float("nan"), 45.0)],
                                points.schema)
    located = geo.locate(points.union(odd), zones, cell_edges=cell_edges)
    got = {r["id"]: r for r in located.withColumn("zone_rules", F.size("zone_rules")).collect()}
    assert len(got) == len(x) + 4
    expected = np.full(len(x), -1)
    for i in reversed(range(len(rings))):
        if len(rings[i]) > 2:
            expected[inside(rings[i], x, y)] = i
    assert [-1 if got[i]["zone_id"] is None else got[i]["zone_id"] for i in range(len(x))] == expected.tolist()
    assert all(got[i]["zone_id"] is None for i in (-1, -2, -3, -4))
    assert all(((r["zone_rules"] or 0) > 0) == (r["zone_name"] == "Europe/Paris") for r in got.values())


def test_cells_stay_small_and_a_large_table_is_not_broadcast(spark, monkeypatch):
    rng = np.random.default_rng(3)
    zones = spark.createDataFrame([(1, "Europe/Paris", "France", star(rng, 2.5, 47.5, 0.4, 20_000, 0.01))], ZONES)
    points = spark.createDataFrame([(1, 2.5, 47.5), (2, 2.5, 49.0)], "id int, longitude double, latitude double")
    cells = geo._degree_cells(zones, None)
    densities = cells.select("_cx", "_cy", F.lit(32).alias("_finer"))
    sizes = geo._finer(cells, densities).agg(F.sum(F.size("edges")).alias("all"), F.count("*").alias("n")).first()
    assert sizes["all"] < 3 * 20_000 + 3 * sizes["n"]
    monkeypatch.setattr(geo, "MAX_BROADCAST_BYTES", 0)
    assert [r["zone_id"] for r in geo.locate(points, zones).orderBy("id").collect()] == [1, None]


def test_no_zones(spark):
    points = spark.createDataFrame([(1, 2.5, 47.5)], "id int, longitude double, latitude double")
    assert geo.locate(points, spark.createDataFrame([], ZONES)).first()["zone_id"] is None
