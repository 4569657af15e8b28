"""Proximity operators: nearest place and radius (theta) join.

Neither uses a Cartesian product.  Both bucket points into cubes on the
sphere (x, y, z in km): a chord is never longer than its arc, so every point
within arc distance ``s`` of a point lies in one of the 27 cubes of side ``s``
around it.  The smaller side is copied into those 27 cubes and equi-joined
with the other side's own cube, then the exact haversine distance filters.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.session import checkpointed
from martworks.functions.geo import EARTH_RADIUS_KM, haversine_km, sphere_xyz

#: Largest place list inlined into the plan as a literal array.
MAX_LITERAL_PLACES = 500

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _cell(lat: Column, lon: Column, size_km: float) -> Column:
    x, y, z = sphere_xyz(lat, lon)
    s = F.lit(float(size_km))
    return F.struct(
        F.floor(x / s).cast("long").alias("cx"),
        F.floor(y / s).cast("long").alias("cy"),
        F.floor(z / s).cast("long").alias("cz"),
    )


def _neighbour_cells(lat: Column, lon: Column, size_km: float) -> Column:
    """Array of the 27 cubes around the point."""
    c = _cell(lat, lon, size_km)
    return F.array(*[
        F.struct(
            (c["cx"] + dx).alias("cx"), (c["cy"] + dy).alias("cy"), (c["cz"] + dz).alias("cz")
        )
        for dx, dy, dz in _OFFSETS
    ])


def _within_reach(x: Column, y: Column, z: Column, cell: Column, size_km: float) -> Column:
    """Whether a point of the sphere at most ``size_km`` from (x, y, z) can lie
    in ``cell``: the cube must come that near and must hold some of the surface.
    A millimetre is added for rounding."""
    gap = centre = F.lit(0.0)
    for p, c in ((x, cell["cx"]), (y, cell["cy"]), (z, cell["cz"])):
        low = c * F.lit(size_km)
        off, middle = F.greatest(low - p, p - low - size_km, F.lit(0.0)), low + size_km / 2
        gap, centre = gap + off * off, centre + middle * middle
    half_diagonal = 0.8661 * size_km
    return (gap <= (size_km * (1 + 1e-6) + 1e-6) ** 2) & (F.abs(F.sqrt(centre) - EARTH_RADIUS_KM) <= half_diagonal + 1e-6)


def nearest_place(points: DataFrame, places: DataFrame, lat: str = "lat", lon: str = "lon",
                  place_id: str = "id", place_lat: str = "lat", place_lon: str = "lng",
                  out_id: str = "place_id", out_distance: str = "distance_km",
                  max_literal: int = MAX_LITERAL_PLACES) -> DataFrame:
    """Label each located point with the nearest place (ties to the smaller
    id) and its haversine distance.  Points without coordinates are dropped.

    A place list of at most ``max_literal`` rows (checked with a count) is
    inlined into one projection: the points are neither shuffled nor
    joined.  A longer list goes through the grid search
    of :func:`_nearest_by_grid`.
    """
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    clean = places.select(
        F.col(place_id).alias("_pid"), F.col(place_lat).alias("_plat"), F.col(place_lon).alias("_plon")
    ).where(F.col("_pid").isNotNull() & F.col("_plat").isNotNull() & F.col("_plon").isNotNull())
    n_places = clean.limit(max_literal + 1).count()
    if n_places <= max_literal:
        rows = clean.collect()
        if not rows:
            return located.withColumn(out_id, F.lit(None)).withColumn(out_distance, F.lit(None).cast("double"))
        # The haversine term a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)
        # grows with distance, so the nearest place has the least a.  One
        # double per place, a primitive ``least`` and a first-match CASE
        # (places in id order, so ties go to the smaller id) compile into
        # one generated projection; the distance is 2R asin(sqrt(a)).
        rows = sorted(rows, key=lambda r: r["_pid"])
        phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
        cos_phi = F.cos(phi)
        terms = []
        for r in rows:
            p_phi, p_lmb = F.radians(F.lit(float(r["_plat"]))), F.radians(F.lit(float(r["_plon"])))
            s_phi, s_lmb = F.sin((p_phi - phi) / 2), F.sin((p_lmb - lmb) / 2)
            terms.append(s_phi * s_phi + cos_phi * F.cos(p_phi) * (s_lmb * s_lmb))
        names = [f"_a{i}" for i in range(len(rows))]
        staged = located.select("*", *[t.alias(n) for t, n in zip(terms, names)])
        smallest = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
        staged = staged.withColumn("_amin", smallest)
        pick = F.when(F.col(names[0]) == F.col("_amin"), F.lit(rows[0]["_pid"]))
        for n, r in zip(names[1:], rows[1:]):
            pick = pick.when(F.col(n) == F.col("_amin"), F.lit(r["_pid"]))
        dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(F.col("_amin"))))
        return staged.withColumn(out_id, pick).withColumn(out_distance, dist).drop(*names, "_amin")
    return _nearest_by_grid(located, clean, lat, lon, out_id, out_distance)


def _nearest_by_grid(points: DataFrame, places: DataFrame, lat: str, lon: str, out_id: str, out_distance: str,
                     start_km: float = 50.0) -> DataFrame:
    """Exact nearest place for a long place list.

    Round k searches the 27 cubes of side s_k around each unresolved point.
    A best candidate within s_k is final (nothing nearer can lie outside
    those cubes); the rest retry with s_{k+1} = 8 s_k.  Once s reaches the
    earth's diameter every place is a candidate, so the loop ends after at
    most five rounds.
    """
    keyed = checkpointed(points.withColumn("_ptid", F.monotonically_increasing_id()))
    size = start_km
    pending = keyed
    results = []
    while True:
        final = size >= 2 * EARTH_RADIUS_KM
        spread = places.select("_pid", "_plat", "_plon", F.explode(_neighbour_cells(F.col("_plat"), F.col("_plon"), size)).alias("_cell"))
        probe = pending.select("_ptid", lat, lon, _cell(F.col(lat), F.col(lon), size).alias("_cell"))
        cand = probe.join(spread, "_cell").select(
            "_ptid", F.struct(haversine_km(F.col(lat), F.col(lon), F.col("_plat"), F.col("_plon")).alias("d"),
                              F.col("_pid").alias("id")).alias("_c"))
        best = cand.groupBy("_ptid").agg(F.min("_c").alias("_best"))
        done = best.where(F.lit(final) | (F.col("_best.d") <= F.lit(size)))
        results.append(done)
        if final:
            break
        pending = checkpointed(pending.join(done.select("_ptid"), "_ptid", "left_anti"))
        size *= 8
    found = results[0]
    for r in results[1:]:
        found = found.unionByName(r)
    return (keyed.join(found, "_ptid")
            .withColumn(out_id, F.col("_best.id")).withColumn(out_distance, F.col("_best.d"))
            .drop("_best", "_ptid"))


def radius_join(left: DataFrame, right: DataFrame, km: float, left_lat: str = "lat", left_lon: str = "lon",
                right_lat: str = "lat", right_lon: str = "lon", distance_col: str = "distance_km",
                extra_keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """All pairs (left row, right row) at most ``km`` apart by haversine.

    The right side is copied into the cubes of side ``km`` around it that a
    match can lie in (about half of 27) and equi-joined on the left side's own
    cube (plus any ``extra_keys`` pairs of equal columns), then filtered by
    exact distance.  Each pair is found
    exactly once; rows without coordinates never match.  Column names of the
    two sides must not clash.
    """
    size = max(float(km), 1e-6)
    l = left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull()) \
        .withColumn("_cell", _cell(F.col(left_lat), F.col(left_lon), size))
    # The steps to the 27 cubes are constants and the point's place is a column,
    # or the place would be worked out again for every cube.
    x, y, z = sphere_xyz(F.col(right_lat), F.col(right_lon))
    steps = F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(offset, ("cx", "cy", "cz"))]) for offset in _OFFSETS])
    r = right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull()) \
        .withColumns({"_x": x, "_y": y, "_z": z, "_own": _cell(F.col(right_lat), F.col(right_lon), size)}) \
        .withColumn("_step", F.explode(steps)) \
        .withColumn("_cell", F.struct(*[(F.col(f"_own.{c}") + F.col(f"_step.{c}")).alias(c) for c in ("cx", "cy", "cz")])) \
        .where(_within_reach(F.col("_x"), F.col("_y"), F.col("_z"), F.col("_cell"), size)).drop("_x", "_y", "_z", "_own", "_step")
    cond = l["_cell"] == r["_cell"]
    for lk, rk in extra_keys or []:
        cond = cond & (l[lk] == r[rk])
    joined = l.join(r, cond).drop(l["_cell"]).drop(r["_cell"])
    dist = haversine_km(F.col(left_lat), F.col(left_lon), F.col(right_lat), F.col(right_lon))
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= F.lit(float(km)))
