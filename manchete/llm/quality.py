"""Quality of documents: what a text shows, weighed with what its site and path usually hold.

A classifier over short runs of bytes and style gives each document its evidence.  Summed over sites and their
paths, the evidence gives rates of good and of toxic documents.  A rate of a path with few
documents is drawn towards its site's, and a site's towards the overall rate, by as much as the
spread between sites suggests.  The rates are the prior odds for their documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm import words
from manchete.llm.storage import prepare, store

#: Labelled documents that the classifier is fitted on at most, and telling runs of bytes per label.
SAMPLE_ROWS, TELLING_RUNS = 8_000, 150
#: Standard errors below which a difference may be chance, given how many runs there are.
_CHANCE = 7
TARGETS = ("quality", "toxic")

_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_STYLES = 6
_EVIDENCE = ", ".join(f"{target}_evidence double" for target in TARGETS)


def byte_runs(text: bytes) -> np.ndarray:
    """The distinct runs of four and of eight bytes of the lower-cased text, sorted."""
    text = text.lower()
    runs = [np.ndarray(max(0, len(text) - n + 1), f"<u{n}", text, strides=(1,)) for n in (4, 8)]
    return np.unique(np.concatenate(runs, dtype=np.uint64))


def features(text: bytes | None, telling: np.ndarray) -> np.ndarray:
    """Which telling runs a text has, then its style: length, variety, and shares of capitals, digits and signs."""
    row = np.zeros(len(telling) + _STYLES)
    if not text or len(text) < 4:
        return row
    runs, size = byte_runs(text), len(text)
    row[: len(telling)] = runs[np.minimum(np.searchsorted(runs, telling), len(runs) - 1)] == telling
    share = lambda kind: 1 - len(text.translate(None, kind)) / size
    signs = len(text.translate(None, _LETTERS + _DIGITS + b" \n")) / size
    row[len(telling) :] = 1, np.log(size) / 10, len(runs) / size**0.8, share(_UPPER), share(_DIGITS), signs
    return row


def _fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a quadratic penalty."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with distinct texts, drawn by a hash of the text so that reruns agree."""
    keys = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    known = keys.join(labels.where("quality IS NOT NULL AND toxic IS NOT NULL"), "doc_id").groupBy("hash")
    known = known.agg(F.min("doc_id").alias("doc_id"), *(F.avg(t).alias(t) for t in TARGETS)).orderBy("hash").limit(SAMPLE_ROWS)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["hash"])
    return store(chosen.select("text", *((F.col(t) >= 0.5).cast("int").alias(t) for t in TARGETS)), "labelled")


def _telling_runs(sample: DataFrame) -> np.ndarray:
    """The runs of bytes whose presence differs most between the labels, measured in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, list] = {}
            for text, *labels in zip(words.text_bytes(batch.column("text")), *(batch.column(t).to_pylist() for t in TARGETS)):
                groups.setdefault(tuple(labels), []).append(byte_runs(text))
            for labels, runs in groups.items():
                found, n = np.unique(np.concatenate(runs), return_counts=True)
                columns = [found.view(np.int64), *(np.full(len(found), x, np.int32) for x in labels), n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", *TARGETS, "n"])

    totals = sample.agg(F.count(F.lit(1)), *(F.sum(t) for t in TARGETS)).first()
    counts = sample.mapInArrow(count, "run long, quality int, toxic int, n long").groupBy("run")
    counts = store(counts.agg(F.sum("n").alias("n"), *(F.sum(F.col(t) * F.col("n")).alias(t) for t in TARGETS)).where("n >= 5"), "runs")
    telling: set[int] = set()
    for target, positive in zip(TARGETS, totals[1:]):
        negative = totals[0] - (positive or 0)
        if positive and negative:
            share = F.col("n") / totals[0]
            error = F.sqrt(share * (1 - share) * (1 / positive + 1 / negative))
            gap = F.abs(F.col(target) / positive - (F.col("n") - F.col(target)) / negative)
            best = counts.where((F.col("n") < totals[0]) & (gap > _CHANCE * error)).orderBy(F.desc(gap / error), "run").limit(TELLING_RUNS)
            telling |= {row["run"] for row in best.collect()}
    return np.sort(np.array(list(telling), np.int64).view(np.uint64))


def fit_evidence(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Telling runs and, per label, the classifier's weights; all zero for a label with one value only."""
    sample = _sample(docs, labels)
    telling = _telling_runs(sample)
    width = len(telling) + _STYLES

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text, telling).tolist() for text in words.text_bytes(batch.column("text"))]
            columns = [pa.array(rows, pa.list_(pa.float32())), *(batch.column(t) for t in TARGETS)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", *TARGETS])

    found = sample.mapInArrow(measure, "row array<float>, quality int, toxic int").toArrow()
    if not found.num_rows:
        return telling, np.zeros((len(TARGETS), width))
    rows = found["row"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(float)
    fitted = [_fit(rows, y) if 0 < y.mean() < 1 else np.zeros(width) for y in (found[t].to_numpy().astype(float) for t in TARGETS)]
    return telling, np.stack(fitted)


def _logit(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(share / (1 - share))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _rates(evidence: DataFrame, target: str) -> DataFrame:
    """Per ``site`` and ``path``, how far the target's rate there moves the odds of its documents."""
    chance = _chance(F.col(f"{target}_evidence"))
    paths = evidence.groupBy("site", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("hits"))
    sites = paths.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("hits").alias("site_hits"))
    n, hits = sites.agg(F.sum("site_n"), F.sum("site_hits")).first()
    if not n:
        return paths.select("site", "path", F.lit(0.0).alias(f"{target}_prior"))
    overall = min(max(hits / n, 1e-6), 1 - 1e-6)
    # Spread between sites beyond chance, by the method of moments, gives the weight of the common rate.
    noise = overall * (1 - overall)
    gap = (F.col("site_hits") / F.col("site_n") - overall) ** 2 - noise / F.col("site_n")
    spread = max(sites.agg(F.sum(F.col("site_n") * gap) / n).first()[0], noise / 1e4)
    weight = max(noise / spread - 1, 1.0)
    site_rate = (F.col("site_hits") + weight * overall) / (F.col("site_n") + weight)
    rate = (F.col("hits") + weight * site_rate) / (F.col("n") + weight)
    prior = (_logit(rate) - _logit(F.lit(overall))).alias(f"{target}_prior")
    return paths.join(sites, "site").select("site", "path", prior)


def classify_quality(docs: DataFrame, labels: DataFrame, site: Column, path: Column) -> DataFrame:
    """Judge every whole text by its own evidence and the rates of its site and path.

    ``docs`` has ``doc_id`` and ``text``; ``site`` and ``path`` are expressions over its columns
    (null counts as a value).  ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1); rows with
    a null are left out.  Returns one row per input row: ``doc_id``, ``quality`` and ``toxic`` (chances
    from 0 to 1) and ``kept``: likely good and not likely toxic.  A text below four bytes shows nothing,
    so the rates alone decide; without labels every document is kept.
    """
    prepare(docs.sparkSession)
    telling, weights = fit_evidence(docs, labels)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(text, telling) for text in words.text_bytes(batch.column("text"))]).reshape(-1, weights.shape[1])
            columns = [*(batch.column(c) for c in ("doc_id", "site", "path")), *(pa.array(x) for x in weights @ rows.T)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "site", "path", *(f"{t}_evidence" for t in TARGETS)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    named = [F.coalesce(x.cast("string"), F.lit("")).alias(name) for name, x in (("site", site), ("path", path))]
    evidence = store(docs.select("doc_id", "text", *named).mapInArrow(weigh, f"doc_id {kind}, site string, path string, {_EVIDENCE}"), "evidence")
    priors = _rates(evidence, "quality").join(_rates(evidence, "toxic"), ["site", "path"])
    judged = evidence.join(priors, ["site", "path"])
    quality, toxic = (_chance(F.col(f"{t}_evidence") + F.col(f"{t}_prior")).alias(t) for t in TARGETS)
    return judged.select("doc_id", quality, toxic).withColumn("kept", F.expr("quality >= 0.5 AND toxic <= 0.5"))
