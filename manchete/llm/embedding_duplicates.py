"""Near-duplicate embeddings by product quantisation, with exact confirmation.

Vectors lie in coarse cells; what is left after subtracting a cell's centre is coded piece by
piece.  A vector looks into its own cell and into every cell that the similarity threshold lets a
partner lie in.  There, distances come from tables by code; those that the coding error can't rule
out are confirmed by their cosine.  Both bounds are exact, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.components import connected_components
from manchete.llm.groups import by_group, consecutive, spanning_links
from manchete.llm.storage import prepare, store

COSINE = 0.98
#: Vectors that cells and codes are fitted on at most.
SAMPLE_VECTORS = 20_000

_CELLS, _PIECES, _CODES, _TURNS = 64, 8, 64, 12
#: Vectors on each side of one comparison.
_PART = 1024
#: Unit vectors with that cosine are at most so far apart; the rest covers rounding.
_REACH = float(np.sqrt(2 - 2 * COSINE)) + 1e-9


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two tables."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


def _centres(rows: np.ndarray, count: int) -> np.ndarray:
    """Centres of up to ``count`` clusters, by Lloyd's method from evenly drawn rows."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(count, len(centres))).astype(int)]
    for _ in range(_TURNS):
        nearest = _squares(rows, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class Quantiser:
    """Coarse centres, and codes for the pieces of what is left."""

    def __init__(self, rows: np.ndarray):
        self.cells = _centres(rows, _CELLS)
        rest = rows - self.cells[_squares(rows, self.cells).argmin(1)]
        self.columns = np.array_split(np.arange(rows.shape[1]), min(_PIECES, rows.shape[1]))
        self.codes = [_centres(rest[:, c], _CODES) for c in self.columns]

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's cell, its codes, and how far the coded vector is from it."""
        cell = _squares(rows, self.cells).argmin(1)
        rest = rows - self.cells[cell]
        codes = np.stack([_squares(rest[:, c], table).argmin(1) for c, table in zip(self.columns, self.codes)], axis=1)
        error = sum(((rest[:, c] - table[k]) ** 2).sum(1) for c, table, k in zip(self.columns, self.codes, codes.T))
        return cell, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, rows: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Which cells can hold a partner: those whose border with the own cell is within reach."""
        squares = _squares(rows, self.cells)
        apart = np.sqrt(_squares(self.cells, self.cells))[cell]
        return squares - squares[np.arange(len(rows)), cell][:, None] <= 2 * _REACH * apart + 1e-9

    def distances(self, rows: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distances of full rows to coded vectors of one cell, summed from one table per piece."""
        rest = rows - self.cells[cell]
        return np.sqrt(sum(_squares(rest[:, c], table)[:, k] for c, table, k in zip(self.columns, self.codes, codes.T)))


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long vectors, in double precision and of length one."""
    rows = np.array(column.to_pylist(), np.float64)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows /= largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _confirm(quantiser: dict[int, Quantiser]):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per probe the copies linked to it, and enough links to connect what the group connects."""
        for group in consecutive(batches, ["size", "label", "cell", "part", "block"]):
            probe = group.column("probe").to_numpy()
            if probe.all() or not probe.any():
                continue
            left, right = group.filter(pa.array(probe)), group.filter(pa.array(~probe))
            rows, others = _unit(left.column("embedding")), _unit(right.column("embedding"))
            ids, copies = right.column("vec_id").to_numpy(), right.column("copies").to_numpy()
            codes = np.frombuffer(b"".join(right.column("codes").to_pylist()), np.uint8).reshape(len(ids), -1)
            coder = quantiser[group.column("size")[0].as_py()]
            near = coder.distances(rows, group.column("cell")[0].as_py(), codes) <= _REACH + right.column("error").to_numpy() + 1e-9
            x, y = np.nonzero(near)
            own = left.column("vec_id").to_numpy()
            similar = (rows @ others.T)[x, y] >= COSINE
            x, y = x[similar & (own[x] != ids[y])], y[similar & (own[x] != ids[y])]
            counts = np.bincount(x, weights=copies[y], minlength=len(own)).astype(np.int64)
            known, places = np.unique(np.concatenate([own, ids]), return_inverse=True)
            a, b = spanning_links(places[x], places[len(own) + y], len(known))
            columns = [np.concatenate(c) for c in ((own, known[a]), (np.full(len(own), -1), known[b]), (counts, np.zeros(len(a), np.int64)))]
            linked = np.concatenate([counts > 0, np.ones(len(a), bool)])
            links = np.concatenate([np.zeros(len(own), bool), np.ones(len(a), bool)])
            yield pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (*columns, links)], names=["a", "b", "n", "link"])

    return confirm


def _place(quantiser: dict[int, Quantiser]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's cell and codes, and the cells to look into."""
        for batch in batches:
            for size in np.unique(batch.column("size").to_numpy()):
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                rows, coder = _unit(part.column("embedding")), quantiser[int(size)]
                cell, codes, error = coder.encode(rows)
                probes = [np.flatnonzero(x) for x in coder.probes(rows, cell)]
                added = [pa.array(cell), pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error), pa.array(probes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "cell", "codes", "error", "probes"])

    return place


def similar_embeddings(vectors: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is 0.98 or more.

    ``vectors`` has ``vec_id`` (integer), ``embedding`` (array of numbers) and ``label`` (integer).
    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the least vec_id reachable over links) and ``kept`` (``vec_id = component_id``).
    Null labels, null, empty or zero vectors and those with a null or non-finite component link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared once and counted as often
    as they occur.  A null vec_id links with nothing, has a null component and is kept.
    """
    spark = prepare(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    merged = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    merged = store(merged.withColumn("size", F.size("embedding").cast("long")), "vectors")
    quantiser = {}
    for (size,) in merged.select("size").distinct().collect():
        sample = merged.where(F.col("size") == size).orderBy(F.xxhash64("first_id", "label")).limit(SAMPLE_VECTORS)
        quantiser[size] = Quantiser(_unit(sample.select("embedding").toArrow().column("embedding")))
    found = merged.select("size", "label", F.col("first_id").alias("vec_id"), "copies", "embedding")
    found = store(found.mapInArrow(_place(quantiser), "size long, label long, vec_id long, copies long, embedding array<double>, cell long, codes binary, error double, probes array<long>"), "coded")
    cell = ["size", "label", "cell"]
    probes = found.withColumn("cell", F.explode("probes")).drop("probes", "codes", "error")
    held, asking = found.groupBy(*cell).agg(F.count(F.lit(1)).alias("held")), probes.groupBy(*cell).agg(F.count(F.lit(1)).alias("asking"))
    sizes = held.join(asking, cell).withColumn("parts", F.ceil(F.col("asking") / _PART)).withColumn("blocks", F.ceil(F.col("held") / _PART))
    deal = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    order = [*cell, "part", "block", "probe", "vec_id", "copies", "embedding", "codes", "error"]
    left = probes.join(sizes, cell).withColumn("part", deal("parts", 1)).withColumn("block", every("blocks")).withColumn("probe", F.lit(True))
    left = left.withColumn("codes", F.lit(None).cast("binary")).withColumn("error", F.lit(None).cast("double")).select(order)
    right = found.join(sizes, cell).withColumn("block", deal("blocks", 2)).withColumn("part", every("parts")).withColumn("probe", F.lit(False)).select(order)
    links = store(by_group(left.unionAll(right), [*cell, "part", "block"], _confirm(quantiser), "a long, b long, n long, link boolean"), "vector-links")
    counts = links.where("NOT link").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    keyed = usable.select("vec_id", "label", "embedding").join(merged.select("label", "embedding", "first_id", "copies"), ["label", "embedding"])
    members = store(keyed.select("vec_id", "first_id", "copies"), "members")
    equal = members.where("first_id < vec_id").select(F.col("first_id").alias("a"), F.col("vec_id").alias("b"))
    labels = connected_components(links.where("link").select("a", "b").unionAll(equal), "a", "b").withColumnRenamed("node", "vec_id")
    direct = members.join(counts, "first_id", "left").groupBy("vec_id").agg(F.sum(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = vectors.select("vec_id").join(direct, "vec_id", "left").join(labels, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
