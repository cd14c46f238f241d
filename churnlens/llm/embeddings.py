"""Near-duplicate embeddings by cosine, compared tile by tile in the order of principal components.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other. The leading
components cut space into tiles; a vector has its home in one and visits those within that
distance. In a tile, products are summed over the leading components first. What the rest can add
is at most the product of the vectors' remaining norms, so most pairs are given up early.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.components import connected_components
from churnlens.sources.tables import stored

STEP = 16
BLOCK = 1024
DEALT = 8192  # rows that are dealt to tiles at once
SLACK = 1e-9


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The commonest vector length, the mean unit vector, and the principal axes as columns, most
    variance first. Each task sums up its own rows; the sums are added up by Spark."""
    common = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    length = common["length"]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((length + 1, length))
        for batch in batches:
            if len(batch):
                units = _units(batch["embedding"])
                total += np.vstack([units.sum(0), units.T @ units])
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = (vectors.where(F.size("embedding") == length).select("embedding").mapInPandas(add, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    total = sums["value"].to_numpy().reshape(length + 1, length) / common["count"]
    _, axes = np.linalg.eigh(total[1:] - np.outer(total[0], total[0]))
    return length, total[0], axes[:, ::-1].copy()


def visited_tiles(place: np.ndarray, reach: float) -> list[int]:
    """A point's own tile, then the tiles with smaller numbers within ``reach``. ``place`` holds its
    distances from the cuts; bit i of a tile's number is set on the positive side of cut i."""
    own = sum(1 << i for i, x in enumerate(place) if x > 0)
    near = [(own, 0.0)]
    for i, x in enumerate(place):
        near += [(tile ^ 1 << i, far + x * x) for tile, far in near if far + x * x <= reach * reach + SLACK]
    return [own, *(tile for tile, _ in near if tile < own)]


def dealt_rows(part: pd.DataFrame, tiles: Iterable[list[int]]) -> Iterator[pd.DataFrame]:
    """Each row of ``part`` once for every tile it visits, the first of which is its home. A vector may
    visit very many tiles, so the rows come in frames of ``DEALT`` rows or one vector's tiles more."""
    held: list[list[int]] = []
    first = rows = 0
    for at, own in enumerate(tiles, 1):
        held.append(own)
        rows += len(own)
        if rows >= DEALT or at == len(part):
            sizes = np.array([len(x) for x in held])
            home = np.zeros(rows, bool)
            home[np.cumsum(sizes) - sizes] = True
            yield part.iloc[np.repeat(np.arange(first, at), sizes)].assign(tile=np.concatenate(held).astype(np.int64), home=home)
            held, first, rows = [], at, 0


def linked_pairs(units: np.ndarray, turned: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``least``. ``turned`` are the same
    vectors along the principal axes. The last word has the product of the vectors themselves."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, turned.shape[1], STEP):
        total += turned[a, at:at + STEP] @ turned[b, at:at + STEP].T
        rest = [np.linalg.norm(turned[x, at + STEP:], axis=1) for x in (a, b)]
        rows, columns = np.nonzero(total + np.outer(*rest) >= least - SLACK)
        if len(rows) * 50 < total.size:
            break
    pairs = [(rows[i:i + 65536], columns[i:i + 65536]) for i in range(0, len(rows), 65536)]
    good = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", units[a[r]], units[b[c]]) >= least for r, c in pairs)])
    return a[rows[good]], b[columns[good]]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each row's smallest known companion) after linking the rows ``a`` and ``b``."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]


def near_vectors(vectors: DataFrame, least: float = 0.95, tile_rows: int = 4096) -> DataFrame:
    """Groups of near-duplicate vectors: ``vec_id``, ``n_links`` (other vectors with a cosine of at
    least ``least``), ``component_id`` (the smallest id that links reach) and ``kept`` (whether that
    is the vector's own).

    One row per row of ``vectors``, which needs ``vec_id`` and ``embedding``; other columns are
    ignored. Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and neither do vectors of different lengths. Equal vectors are compared once. Rows with
    equal ids are vectors of their own.

    The number of tiles follows the number of vectors. A tile that is still large, because very
    many vectors are alike, is compared in pairs of chunks, so no task holds more than a few times
    ``tile_rows`` vectors. Of the links in a task only each vector's count and group leave it."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.coalesce(sound, F.lit(False)))
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()))
    n = distinct.count()
    length, mean, axes = principal_axes(distinct)
    cuts = min(length, max(0, ceil(log2(max(1, n / tile_rows)))))
    reach = sqrt(2 - 2 * least)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                tiles = ([0] for _ in range(len(part)))
                if size == length:
                    tiles = (visited_tiles(x, reach) for x in (_units(part["embedding"]) - mean) @ axes[:, :cuts])
                for rows in dealt_rows(part.assign(length=size), tiles):
                    yield rows[["length", "tile", "home", "node", "copies", "embedding"]]

    element = distinct.schema["embedding"].dataType.simpleString()
    members = distinct.select("node", "copies", "embedding").mapInPandas(
        deal, f"length int, tile long, home boolean, node long, copies long, embedding {element}")
    chunks = members.groupBy("length", "tile").agg(F.ceil(F.count("*") / (4 * tile_rows)).alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    dealt = (members.join(stored(chunks), ["length", "tile"]).withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
             .repartition("length", "tile", "low", "high"))  # else the chunks of a tile stay in one task

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units = _units(rows["embedding"])
        turned = units @ axes if units.shape[1] == length else units
        home, copies, node = (rows[c].to_numpy() for c in ("home", "copies", "node"))
        order = np.argsort(~home, kind="stable")
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        side = rows["chunk"].to_numpy()[order]
        first, second = order[side == low], order[side == high]
        links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i in range(0, len(first), BLOCK):
            for j in range(i if low == high else 0, len(second), BLOCK):
                a, b = first[i:i + BLOCK], second[j:j + BLOCK]
                if not (home[a[0]] or home[b[0]]):
                    continue
                a, b = linked_pairs(units, turned, a, b, least)
                own = home[a] | home[b]
                if low == high and i == j:
                    own &= a < b
                a, b = a[own], b[own]
                if len(a):
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    group = join_groups(group, a, b)
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found], "companion": node[group[found]]})

    links = stored(dealt.groupBy("length", "tile", "low", "high").applyInPandas(compare, "node long, links long, companion long"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("companion").alias("b")))
    classes = (distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    groups = classes.groupBy("root").agg(F.min("least_id").alias("component"))
    found = classes.join(groups, "root").select("embedding", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id", "embedding").join(found, "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
