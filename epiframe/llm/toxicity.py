"""Toxicity by comparing two class-conditional language models.

Each class has a Kneser-Ney model over runs of five letters. The models
discount what they have seen and pass the rest to one shared model of shorter
runs, built from how many contexts each run occurs in over both classes, so a
rare expression moves the comparison little. A text's evidence is its mean
log-likelihood ratio, over the whole text and over its most toxic stretch;
a logistic curve fitted on labelled texts that the models have not seen turns
it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import stored
from epiframe.llm.words import Texts, slices
from epiframe.sources.tables import read_table

ORDER = 5
BITS = 5
RUNS = 1 << (ORDER * BITS)
STRETCH = 16
FOLDS = 4
SHARED_WEIGHT = 10  # occurrences that the shared model counts for in every context
USUAL = (-4.0, 0.0, 3.0)  # logistic weights before any text is seen

# Symbols: letters without case, then blanks, digits, other marks, and beyond ASCII the
# first byte of a character as one symbol and its further bytes as letters.
_SYMBOL = np.full(256, 29, np.int32)
_SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[[0x20, *range(0x09, 0x0E)]] = 27
_SYMBOL[0x30:0x3A] = 28
_SYMBOL[0x80:0xC0] = 1 + np.arange(64) % 26
_SYMBOL[0xC0:] = 31


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of the runs seen, those of unseen runs by their
    first four symbols, and the logistic weights (offset, whole text, worst
    stretch)."""

    runs: np.ndarray
    ratios: np.ndarray
    unseen: np.ndarray
    weights: tuple[float, float, float]

    def table(self) -> np.ndarray:
        full = np.repeat(self.unseen.astype(np.float16), 1 << BITS)
        full[self.runs] = self.ratios
        return full


def _letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code of the run that ends at each byte, and where each text's codes begin.

    Each text is preceded by blanks, so every byte ends a run.
    """
    pad = ORDER - 1
    at = texts.offsets + pad * np.arange(texts.rows + 1)
    symbols = np.full(int(at[-1]) + pad, 27, np.int32)
    place = np.arange(len(texts.data)) + np.repeat(pad * np.arange(1, texts.rows + 1), np.diff(texts.offsets))
    symbols[place] = _SYMBOL[texts.data]
    codes = np.zeros(len(symbols) - pad, np.int32)
    for i in range(ORDER):
        codes = (codes << BITS) | symbols[i : i + len(codes)]
    return codes, at


def run_counts(labelled: DataFrame) -> DataFrame:
    """Counts ``(run, label, n)`` over ``labelled(text, label)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {label: np.zeros(RUNS, np.int32) for label in (0, 1)}
        for batch in batches:
            labels = np.asarray(batch.column(1).to_pylist(), np.int64)
            for texts in slices(batch.column(0)):
                codes, at = _letter_runs(texts)
                own = np.repeat(labels[texts.first : texts.first + texts.rows], np.diff(at))
                for label, total in sums.items():
                    runs, n = np.unique(codes[: at[-1]][own == label], return_counts=True)
                    total[runs] += n.astype(np.int32)
        for label, total in sums.items():
            runs = np.flatnonzero(total)
            for i in range(0, len(runs), 1 << 18):
                part = runs[i : i + (1 << 18)]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(part), label)), pa.array(total[part].astype(np.int64))], ["run", "label", "n"])

    rows = labelled.select(F.col("text").cast("binary"), F.col("label").cast("int"))
    return rows.mapInArrow(count, "run long, label long, n long").groupBy("run").agg(*(F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)))


def _ratios(run: np.ndarray, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney log ratios of the seen runs, and of unseen ones by context."""
    contexts, size = 1 << ((ORDER - 1) * BITS), 1 << BITS
    head, tail = run >> BITS, run & (contexts - 1)
    # shared model of the last four symbols: distinct first symbols, smoothed towards the last symbol alone
    kinds = np.bincount(tail, minlength=contexts).astype(np.float64)
    base = np.bincount(tail & (size - 1), minlength=size) + 1.0
    base /= base.sum()
    by_head = kinds.reshape(-1, size)
    total = by_head.sum(1, keepdims=True)
    spare = 0.75 * (by_head > 0).sum(1, keepdims=True)
    shared = np.where(total > 0, (np.maximum(by_head - 0.75, 0) + spare * base) / np.maximum(total, 1), base).ravel()[tail]
    logs, left = [], []
    for n in counts:
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        seen = np.bincount(head, n, contexts)
        rest = (discount * np.bincount(head[n > 0], minlength=contexts) + SHARED_WEIGHT) / (seen + SHARED_WEIGHT)
        logs.append(np.log(np.maximum(n - discount, 0) / (seen[head] + SHARED_WEIGHT) + rest[head] * shared))
        left.append(np.log(rest))
    return (logs[1] - logs[0]), (left[1] - left[0])


def _evidence(texts: Texts, table: np.ndarray) -> np.ndarray:
    """Mean ratio of each text and of its worst stretch; 0 for an empty text."""
    codes, at = _letter_runs(texts)
    sums = np.concatenate(([0.0], np.cumsum(table[codes[: at[-1]]], dtype=np.float64)))
    length = np.maximum(np.diff(texts.offsets), 1)
    whole = (sums[at[1:]] - sums[at[:-1]]) / length
    stretch = np.minimum(np.arange(len(sums) - 1) + STRETCH, np.repeat(at[1:], np.diff(at)))
    means = (sums[stretch] - sums[:-1]) / STRETCH
    worst = np.maximum.reduceat(means, at[:-1]) if len(means) else whole
    empty = np.diff(texts.offsets) == 0
    return np.column_stack((np.where(empty, 0, whole), np.where(empty, 0, worst)))


def _with_evidence(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = shared.value.table() if table is None else table
            for texts in slices(batch.column(len(keep))):
                found = _evidence(texts, table)
                yield pa.RecordBatch.from_arrays([*batch.slice(texts.first, texts.rows).columns[:-1], pa.array(found[:, 0]), pa.array(found[:, 1])], [*keep, "whole", "worst"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(look, f"{fields}, whole double, worst double")


def _sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, chosen by a hash of their ids."""
    share = size / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(F.lit(11), F.coalesce(F.col("doc_id"), F.lit(0))), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit_toxicity(labelled: DataFrame, calibration_rows: int = 20_000) -> ToxicityModel:
    """Fit on ``labelled(doc_id, text, label)`` with labels 0 and 1.

    The models count every row but a quarter, of which the logistic curve is
    fitted on about ``calibration_rows`` at most, whatever order the rows are in. The number of runs that can come
    back from the tables is fixed by the alphabet. With few
    rows the curve stays close to its usual weights.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0
    found = run_counts(labelled.where(~fold)).toPandas()
    run, counts = found["run"].to_numpy(np.int64), [found[c].to_numpy(np.int64) for c in ("n0", "n1")]
    ratios, unseen = _ratios(run, counts)
    model = ToxicityModel(run, ratios.astype(np.float16), unseen.astype(np.float32), (0.0, 0.0, 0.0))
    sample = _with_evidence(_sample(labelled.where(fold), calibration_rows), model, ["label"], "text").toPandas()
    x = np.column_stack((np.ones(len(sample)), sample["whole"], sample["worst"])).astype(np.float64)
    y = sample["label"].to_numpy(np.float64)
    scale = np.array([1.0, 10.0, 1.0])
    usual = np.array(USUAL)
    w = usual.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x * scale @ w, -30, 30)))
        hessian = (x * scale).T @ ((x * scale) * (p * (1 - p))[:, None]) + 0.3 * np.eye(3)
        w += np.linalg.solve(hessian, (x * scale).T @ (y - p) - 0.3 * (w - usual))
    return ToxicityModel(run, model.ratios, model.unseen, tuple(w * scale))


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Score every whole text: ``(id_col, score, predicted)``.

    Only the text is read. A NULL or empty text has no evidence and gets the
    score of none, below the threshold.
    """
    a, b, c = model.weights
    odds: Column = F.lit(a) + F.col("whole") * b + F.col("worst") * c
    scored = _with_evidence(docs, model, [id_col], text_col).withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select(id_col, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score ``documents`` by a model that never saw a third of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    # A merge join at every size, stored because the fit reads it several times: texts move once.
    labelled = stored(docs.select("doc_id", "text").where(~held_out).join(labels.where(~held_out).hint("merge"), "doc_id"), "labelled")
    return toxicity(docs, fit_toxicity(labelled)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
