"""One-vs-rest logistic regression: reproducible split, distributed fit, scoring.

Training minimises, for every class independently,

    C * sum_i ln(1 + exp(-s_i (w . x_i + b))) + 0.5 * |w|^2      (b unpenalised)

with a per-class L-BFGS on the driver.  All classes share each data pass: one
``mapInArrow`` job evaluates loss and gradient of every class at its current
point, partition by partition, and the partial sums are added in Spark before
the driver sees them.  The driver only ever holds the (terms + 1) x classes
parameter matrix; the feature matrix stays distributed.

Scoring multiplies each batch of sparse rows by the same matrix inside the tasks
(numpy over Arrow batches), so prediction needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import split_bucket
from .passes import PassLog

TEST_SHARE_PERCENT = 20
SCORE_CHUNK = 2048


# ------------------------------------------------------------------ split


def split_train_test(df: DataFrame, seed: int = 0, test_percent: int = TEST_SHARE_PERCENT) -> DataFrame:
    """Add ``bucket`` (0-99, from md5 of 'seed:question_id') and ``held_out``."""
    b = split_bucket(F.col("question_id"), seed)
    return df.withColumn("bucket", b).withColumn("held_out", F.col("bucket") < test_percent)


# ------------------------------------------------------------------ model


@dataclass
class LinearModel:
    """Per-class linear scores over a fixed vocabulary: margin = x . W[:, c] + b[c]."""

    classes: list[str]
    terms: list[str]
    idf: list[float]
    coef: np.ndarray  # (n_terms, n_classes)
    intercept: np.ndarray  # (n_classes,)
    thresholds: np.ndarray | None = None  # (n_classes,); without them a margin above 0 decides
    info: dict = field(default_factory=dict)

    def coefficient_rows(self):
        for c, tag in enumerate(self.classes):
            for i, term in enumerate(self.terms):
                yield (tag, term, float(self.coef[i, c]))

    def class_rows(self):
        for c, tag in enumerate(self.classes):
            yield (tag, c, float(self.intercept[c]))


def _csr(batch_idx: pa.Array, batch_val: pa.Array):
    lengths = batch_idx.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    idx = batch_idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    val = batch_val.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, idx, val, len(lengths)


def _dense(rows, idx, val, n, n_terms, lo, hi):
    sel = (rows >= lo) & (rows < hi)
    x = np.zeros((hi - lo, n_terms))
    x[rows[sel] - lo, idx[sel]] = val[sel]
    return x


def score_margins(vectors: DataFrame, model: LinearModel, key: str = "question_id") -> DataFrame:
    """(key, margins array<double>) in class order for every row of ``vectors`` (key, idx, val)."""
    coef = model.coef
    b = model.intercept
    n_terms = len(model.terms)
    key_type = vectors.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("margins", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            rows, idx, val, n = _csr(batch.column("idx"), batch.column("val"))
            parts = []
            for lo in range(0, n, SCORE_CHUNK):
                hi = min(n, lo + SCORE_CHUNK)
                x = _dense(rows, idx, val, n, n_terms, lo, hi)
                with np.errstate(invalid="ignore"):
                    m = x @ coef if n_terms else np.zeros((hi - lo, len(b)))
                    m = m + b
                parts.append(m)
            m = np.vstack(parts) if parts else np.zeros((0, len(b)))
            margins = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n + 1) * len(b), len(b), dtype=np.int32)), pa.array(m.ravel())
            )
            yield pa.RecordBatch.from_arrays([batch.column(key), margins], names=[key, "margins"])

    return vectors.select(key, "idx", "val").mapInArrow(run, out_schema)


def known_terms_sql(text_col: str, terms: list[str]) -> str:
    """SQL: the TF-IDF terms of ``text_col`` that belong to the vocabulary, in order."""
    from ..functions.text import TERM, _sql_str

    extract = f"regexp_extract_all(lower(`{text_col}`), {_sql_str(TERM)}, 0)"
    if not terms:
        return f"filter({extract}, t -> false)"
    return f"filter({extract}, t -> t IN ({', '.join(_sql_str(t) for t in terms)}))"


def score_texts(df: DataFrame, model: LinearModel, key: str, text_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """(key, *carry, margins) for free text, with no join and no shuffle.

    Vocabulary terms are picked out in the JVM (one hash-set lookup per term);
    each Arrow batch then counts them, applies idf, scales every row to unit
    length and multiplies by the coefficient matrix in numpy.  Equal to
    building the sparse TF-IDF vectors and scoring them.
    """
    import pandas as pd

    terms = list(model.terms)
    idf = np.asarray(model.idf, dtype=np.float64)
    coef = model.coef
    b = model.intercept
    n_terms = len(terms)
    cols = [key, *carry]
    staged = df.select(*cols, F.expr(known_terms_sql(text_col, terms)).alias("__known"))
    fields = [df.schema[c] for c in cols] + [T.StructField("margins", T.ArrayType(T.DoubleType()))]

    def run(batches):
        index = pd.Index(terms)
        for batch in batches:
            known = batch.column("__known")
            n = batch.num_rows
            lengths = known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = known.flatten().to_numpy(zero_copy_only=False)
            where = index.get_indexer(flat) if len(flat) else np.zeros(0, dtype=np.int64)
            rows = np.repeat(np.arange(n), lengths)
            parts = []
            for lo in range(0, n, SCORE_CHUNK):
                hi = min(n, lo + SCORE_CHUNK)
                sel = (rows >= lo) & (rows < hi)
                x = np.zeros((hi - lo, n_terms))
                np.add.at(x, (rows[sel] - lo, where[sel]), 1.0)
                x *= idf
                norm = np.sqrt((x * x).sum(axis=1, keepdims=True))
                x = np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)
                with np.errstate(invalid="ignore"):
                    parts.append((x @ coef if n_terms else np.zeros((hi - lo, len(b)))) + b)
            m = np.vstack(parts) if parts else np.zeros((0, len(b)))
            margins = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n + 1) * len(b), len(b), dtype=np.int32)), pa.array(m.ravel(), type=pa.float64())
            )
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in cols] + [margins], names=cols + ["margins"])

    return staged.mapInArrow(run, T.StructType(fields))


def predicted_tags(margins: F.Column, classes: list[str], thresholds: np.ndarray | None = None) -> F.Column:
    """Classes whose margin is strictly positive, or else at or above their threshold, in class order."""
    if not classes:
        return F.array().cast("array<string>")
    names = F.array(*[F.lit(c) for c in classes])
    if thresholds is not None:
        least = F.array(*[F.lit(float(t)) for t in thresholds])
        return F.filter(names, lambda _t, i: F.element_at(margins, i + 1) >= F.element_at(least, i + 1))
    # Spark takes NaN for greater than any number.
    return F.filter(names, lambda _t, i: (F.element_at(margins, i + 1) > 0) & ~F.isnan(F.element_at(margins, i + 1)))


# ------------------------------------------------------------------ training


def pack_rows(train: DataFrame, n_classes: int) -> DataFrame:
    """Pack each Arrow batch of (idx, val, labels) rows into one compact CSR block.

    Gradient passes then read raw numpy buffers instead of converting every row
    again; the block table is what gets cached between passes.
    """

    def run(batches):
        for batch in batches:
            lengths = batch.column("idx").value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int32)
            idx = batch.column("idx").flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            val = batch.column("val").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            lab = batch.column("labels").flatten().to_numpy(zero_copy_only=False).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([len(lengths)], type=pa.int32()),
                    pa.array([lengths.tobytes()], type=pa.binary()),
                    pa.array([idx.tobytes()], type=pa.binary()),
                    pa.array([val.tobytes()], type=pa.binary()),
                    pa.array([lab.tobytes()], type=pa.binary()),
                ],
                names=["n", "lengths", "idx", "val", "labels"],
            )

    schema = "n int, lengths binary, idx binary, val binary, labels binary"
    return train.select("idx", "val", "labels").mapInArrow(run, schema)


def _partial_sums(
    blocks: DataFrame, theta: np.ndarray, c_value: float, n_terms: int, n_classes: int, n_parts: int
) -> np.ndarray:
    """Sum over all rows of [loss_c ; d loss / d W ; d loss / d b] at ``theta`` (one Spark job)."""
    coef = theta[:n_terms]
    b = theta[n_terms]
    width = n_classes + (n_terms + 1) * n_classes

    def run(batches):
        acc = np.zeros(width)
        for batch in batches:
            for j in range(batch.num_rows):
                n = batch.column("n")[j].as_py()
                lengths = np.frombuffer(batch.column("lengths")[j].as_py(), dtype=np.int32)
                idx = np.frombuffer(batch.column("idx")[j].as_py(), dtype=np.int32)
                val = np.frombuffer(batch.column("val")[j].as_py(), dtype=np.float64)
                y_all = np.frombuffer(batch.column("labels")[j].as_py(), dtype=np.int8).reshape(n, n_classes)
                rows = np.repeat(np.arange(n), lengths)
                for lo in range(0, n, SCORE_CHUNK):
                    hi = min(n, lo + SCORE_CHUNK)
                    x = _dense(rows, idx, val, n, n_terms, lo, hi)
                    y = y_all[lo:hi].astype(np.float64)
                    m = x @ coef + b
                    s = 2.0 * y - 1.0
                    loss = np.logaddexp(0.0, -s * m).sum(axis=0)
                    r = c_value * (1.0 / (1.0 + np.exp(-m)) - y)
                    acc[:n_classes] += c_value * loss
                    acc[n_classes : n_classes + n_terms * n_classes] += (x.T @ r).ravel()
                    acc[n_classes + n_terms * n_classes :] += r.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([acc.tobytes()], type=pa.binary())], names=["partial"])

    partials = blocks.mapInArrow(run, "partial binary")
    return sum_partials(partials, width, n_parts)


def sum_partials(partials: DataFrame, width: int, n_parts: int, n_slices: int = 4) -> np.ndarray:
    """Add equal-length float64 vectors (raw bytes, one per partition).

    Each vector is cut into slices, and equal slices are added inside the cluster, in the
    order of their partitions.  So the driver receives one vector, whatever the number of partitions.
    """
    if n_parts == 1:
        return np.frombuffer(partials.first()["partial"])
    size = 8 * -(-width // n_slices)
    cut = F.array(*[F.substring("partial", 1 + i * size, size) for i in range(n_slices)])
    sliced = partials.select(F.spark_partition_id().alias("part"), F.posexplode(cut).alias("slice", "partial"))

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v) for v in table.sort_by("part")["partial"].to_pylist())
        return pa.table({"slice": table["slice"][:1], "partial": pa.array([total.tobytes()], pa.binary())})

    sums = sliced.repartition(n_slices, "slice").groupBy("slice").applyInArrow(add, "slice int, partial binary")
    return np.concatenate([np.frombuffer(r["partial"]) for r in sorted(sums.collect(), key=lambda r: r["slice"])])


def fit_one_vs_rest(
    train: DataFrame,
    classes: list[str],
    n_terms: int,
    c_value: float = 1.0,
    max_iter: int = 1000,
    gtol: float = 1e-5,
    history: int = 20,
    start: tuple[np.ndarray, np.ndarray] | None = None,
    log: PassLog | None = None,
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Fit every class on ``train`` (idx, val, labels) and return (coef, intercept, info).

    ``start`` (coef, intercept) warm-starts the search, e.g. from the optimum for
    another C; the optimum found is the same, only reached in fewer passes.

    With a ``log``, passes are stored, and those stored by a fit that was stopped are not repeated.

    A class on every training row gets intercept +inf, on none -inf, and zero
    coefficients; the other classes share the L-BFGS passes.
    """
    k = len(classes)
    counts = train.select(F.col("labels")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.element_at("labels", c + 1)).alias(f"p{c}") for c in range(k)],
    ).first()
    n = int(counts["n"])
    pos = np.array([int(counts[f"p{c}"] or 0) for c in range(k)])
    # One block partition per core: every pass is then a single wave of tasks.
    cores = train.sparkSession.sparkContext.defaultParallelism
    blocks = pack_rows(train, k)
    if train.rdd.getNumPartitions() > cores:
        blocks = blocks.coalesce(cores)
    blocks = blocks.persist()
    n_parts = blocks.rdd.getNumPartitions()

    def data_terms(theta_full):
        read_rows = lambda: _partial_sums(blocks, theta_full, c_value, n_terms, k, n_parts)
        sums = log.sums(theta_full, read_rows) if log else read_rows()
        f = sums[:k].copy()
        g = np.vstack([sums[k : k + n_terms * k].reshape(n_terms, k), sums[k + n_terms * k :].reshape(1, k)])
        return f, g

    try:
        found = solve_one_vs_rest(
            data_terms, n, pos, n_terms, max_iter=max_iter, gtol=gtol, history=history, start=start, c_value=c_value,
            passed=log.passed if log else None,
        )
        if log:
            log.store()
        return found
    finally:
        blocks.unpersist()


def solve_one_vs_rest(
    data_terms,
    n: int,
    pos: np.ndarray,
    n_terms: int,
    max_iter: int = 1000,
    gtol: float = 1e-5,
    history: int = 20,
    start: tuple[np.ndarray, np.ndarray] | None = None,
    c_value: float = 1.0,
    passed: Callable[[np.ndarray], None] | None = None,
):
    """Per-class L-BFGS on C * sum(logloss) + 0.5 |w|^2 sharing one data pass per step.

    ``data_terms(theta)`` returns the data part of the objective and its gradient
    for every class at ``theta`` ((n_terms + 1) x k, intercept last).  Each class
    runs its own L-BFGS with a backtracking (Armijo) line search; classes that
    have converged keep their point while the others continue.  The objective is
    1-strongly convex in w, so a gradient below ``gtol`` bounds the distance to the
    optimum by about ``gtol`` whatever the number of rows.  ``passed`` is given the objective
    of every class (0 for constant ones) after each step.
    """
    k = len(pos)
    coef = np.zeros((n_terms, k))
    intercept = np.zeros(k)
    constant = (pos == 0) | (pos == n)
    intercept[constant & (pos == n)] = np.inf
    intercept[constant & (pos == 0)] = -np.inf
    active = ~constant
    passed = passed or (lambda objective: None)
    info = {"objective": np.zeros(k), "n_train": n, "n_positive": pos.tolist(), "passes": 0, "iterations": [0] * k, "backtracks": [0] * k}
    if n == 0 or not active.any():
        return coef, intercept, info
    dim = n_terms + 1

    def evaluate(theta_mat):
        full = np.zeros((dim, k))
        full[:, active] = theta_mat[:, active]
        f, g = data_terms(full)
        info["passes"] += 1
        w = theta_mat[:n_terms]
        f = f + 0.5 * (w * w).sum(axis=0)
        g = g.copy()
        g[:n_terms] += w
        return f, g

    theta = np.zeros((dim, k))
    # Start each intercept at the log-odds of its class: the optimum when w = 0.
    with np.errstate(divide="ignore"):
        theta[n_terms, active] = np.log(pos[active] / (n - pos[active]))
    if start is not None:
        coef0, b0 = start
        ok = active & np.isfinite(b0)
        theta[:n_terms, ok] = coef0[:, ok]
        theta[n_terms, ok] = b0[ok]
    f, g = evaluate(theta)
    passed(np.where(active, f, 0.0))
    s_hist = [[] for _ in range(k)]
    y_hist = [[] for _ in range(k)]
    step = np.ones(k)
    direction = np.zeros((dim, k))
    done = ~active | (np.abs(g).max(axis=0) < gtol)
    iters = np.zeros(k, dtype=int)
    backtracks = np.zeros(k, dtype=int)

    def lbfgs_direction(c):
        q = g[:, c].copy()
        alphas = []
        for s, yv in zip(reversed(s_hist[c]), reversed(y_hist[c])):
            rho = 1.0 / yv.dot(s)
            a = rho * s.dot(q)
            alphas.append((a, rho, s, yv))
            q -= a * yv
        if s_hist[c]:
            s, yv = s_hist[c][-1], y_hist[c][-1]
            q *= s.dot(yv) / yv.dot(yv)
        else:
            # First step: scale by a curvature estimate of the loss (at most C * n / 4 per unit x).
            q /= max(1.0, 0.25 * c_value * n)
        for a, rho, s, yv in reversed(alphas):
            beta = rho * yv.dot(q)
            q += s * (a - beta)
        return -q

    for c in range(k):
        if not done[c]:
            direction[:, c] = lbfgs_direction(c)
    stall = np.zeros(k, dtype=int)
    while not done.all():
        trial = theta.copy()
        trial[:, ~done] = theta[:, ~done] + step[~done] * direction[:, ~done]
        f_new, g_new = evaluate(trial)
        for c in np.flatnonzero(~done):
            slope = g[:, c].dot(direction[:, c])
            if slope >= 0:
                s_hist[c].clear()
                y_hist[c].clear()
                direction[:, c] = -g[:, c] / max(1.0, 0.25 * c_value * n)
                step[c] = 1.0
                continue
            if f_new[c] <= f[c] + 1e-4 * step[c] * slope or step[c] < 1e-12:
                s = trial[:, c] - theta[:, c]
                yv = g_new[:, c] - g[:, c]
                rel = abs(f[c] - f_new[c]) / max(1.0, abs(f[c]))
                stall[c] = stall[c] + 1 if rel < 1e-15 else 0
                theta[:, c] = trial[:, c]
                f[c] = f_new[c]
                g[:, c] = g_new[:, c]
                if s.dot(yv) > 1e-12:
                    s_hist[c].append(s)
                    y_hist[c].append(yv)
                    if len(s_hist[c]) > history:
                        s_hist[c].pop(0)
                        y_hist[c].pop(0)
                iters[c] += 1
                if np.abs(g[:, c]).max() < gtol or iters[c] >= max_iter or stall[c] >= 5:
                    done[c] = True
                    continue
                direction[:, c] = lbfgs_direction(c)
                step[c] = 1.0
            else:
                backtracks[c] += 1
                # Quadratic interpolation of the step, kept within [0.1, 0.5] of the last one.
                denom = 2.0 * (f_new[c] - f[c] - step[c] * slope)
                guess = -slope * step[c] ** 2 / denom if denom > 0 else 0.5 * step[c]
                step[c] = min(0.5 * step[c], max(0.1 * step[c], guess))
        passed(np.where(active, f, 0.0))
    coef[:, active] = theta[:n_terms, active]
    intercept[active] = theta[n_terms, active]
    info["objective"] = np.where(active, f, 0.0)
    info["iterations"] = iters.tolist()
    info["backtracks"] = backtracks.tolist()
    info["max_abs_gradient"] = float(np.abs(g[:, active]).max()) if active.any() else 0.0
    return coef, intercept, info
