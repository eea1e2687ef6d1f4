"""Balanced L2 logistic regression on TF-IDF features, fitted on Spark.

The objective is ``C * sum_i w_i * logloss_i + 0.5 * ||beta||^2`` with a free
intercept. Each optimiser pass is one Spark job: every partition turns its
Arrow batches of sparse rows into NumPy arrays and returns loss, gradient and
Hessian diagonal; the partial sums are added on the executors, chunk by chunk,
and a preconditioned L-BFGS step is taken on the Spark driver, which only ever
holds vectors of the vocabulary's size.

Many fits can share one design table: rows carry a ``part`` number, and a
*problem* is a part plus its own C. All problems advance in lockstep, so one
pass over the data serves every fit of a regularisation sweep, a vocabulary
sweep or a learning curve, instead of one pass per fit. Parts that differ only
in their labels share their rows: a row with several labels belongs to as many
parts, from its ``part`` on.

MLlib's ``LogisticRegression`` optimises on variance-scaled features even
with ``standardization=False``, which makes the penalty on rare terms badly
conditioned and leaves it far from the optimum after 500 iterations at a
50,000-term vocabulary; a diagonal preconditioner on the unscaled problem
converges in far fewer passes.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tocsin.operators.features import BROADCAST_VOCABULARY, idf_table, ngram_counts, term_vectors, vocabulary

_PARTIAL_FIELDS = [
    ("problem", pa.int32()), ("chunk", pa.int32()), ("loss", pa.float64()), ("grad", pa.binary()), ("hdiag", pa.binary()),
]
_PARTIAL_SCHEMA = "problem int, chunk int, loss double, grad binary, hdiag binary"
# Coefficients per chunk of a partial sum; chunks are added by different tasks.
CHUNK = 4096


BLOCK_SCHEMA = "part int, n int, label binary, w binary, indptr binary, idx binary, val binary"
_BLOCK_FIELDS = [
    ("part", pa.int32()), ("n", pa.int32()), ("label", pa.binary()), ("w", pa.binary()),
    ("indptr", pa.binary()), ("idx", pa.binary()), ("val", pa.binary()),
]
# Rows per block: large enough that per-row overhead vanishes, small enough
# that a block's arrays stay a few megabytes.
BLOCK_ROWS = 4096


def _to_blocks(batches):
    """Pack sparse rows (those of a part side by side) into NumPy blocks.

    A block holds rows of one part as CSR arrays in binary columns, so each
    optimiser pass hands whole arrays to NumPy without per-row conversion.
    Labels and weights are stored label by label, each for all rows.
    """
    pending: list[pa.RecordBatch] = []
    pending_part, pending_rows = None, 0

    def by_label(column, n):
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1).T.tobytes()

    def flush(part, chunks):
        tbl = pa.Table.from_batches(chunks).combine_chunks()
        idx_col, val_col = tbl.column("idx").combine_chunks(), tbl.column("val").combine_chunks()
        lengths = pc.fill_null(pc.list_value_length(idx_col), 0).to_numpy(zero_copy_only=False)
        indptr = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return pa.RecordBatch.from_pydict(
            {
                "part": [int(part)],
                "n": [tbl.num_rows],
                "label": [by_label(tbl.column("label"), tbl.num_rows)],
                "w": [by_label(tbl.column("w"), tbl.num_rows)],
                "indptr": [indptr.tobytes()],
                "idx": [pc.list_flatten(idx_col).to_numpy(zero_copy_only=False).astype(np.int32).tobytes()],
                "val": [pc.list_flatten(val_col).to_numpy(zero_copy_only=False).astype(np.float64).tobytes()],
            },
            schema=pa.schema(_BLOCK_FIELDS),
        )

    for batch in batches:
        if batch.num_rows == 0:
            continue
        parts = batch.column("part").to_numpy(zero_copy_only=False)
        start = 0
        while start < len(parts):
            part = parts[start]
            end = start
            while end < len(parts) and parts[end] == part:
                end += 1
            piece = batch.slice(start, end - start)
            if pending and (part != pending_part or pending_rows + piece.num_rows > BLOCK_ROWS):
                yield flush(pending_part, pending)
                pending, pending_rows = [], 0
            pending.append(piece)
            pending_part, pending_rows = part, pending_rows + piece.num_rows
            start = end
    if pending:
        yield flush(pending_part, pending)


def _partial_batch(acc: dict[tuple[int, int], list]) -> pa.RecordBatch:
    """Sums ``{(problem, chunk): [loss, grad, hdiag]}`` as Arrow rows."""
    ks = sorted(acc)
    return pa.RecordBatch.from_pydict(
        {
            "problem": [k for k, _ in ks],
            "chunk": [chunk for _, chunk in ks],
            "loss": [acc[k][0] for k in ks],
            "grad": [acc[k][1].tobytes() for k in ks],
            "hdiag": [acc[k][2].tobytes() for k in ks],
        },
        schema=pa.schema(_PARTIAL_FIELDS),
    )


def _partial_sums(bc):
    """Per-partition function: loss, gradient and Hessian diagonal per problem.

    ``bc`` holds ``{problem: (part, dim, coefficients)}`` for the problems
    still being optimised.
    """

    def run(batches):
        problems = bc.value
        by_part: dict[int, list[int]] = {}
        for k, (part, _, _) in problems.items():
            by_part.setdefault(part, []).append(k)
        acc = {k: [0.0, np.zeros(dim + 1), np.zeros(dim + 1)] for k, (_, dim, _) in problems.items()}
        seen = set()  # parts with rows in this partition
        for batch in batches:
            parts, sizes = batch.column("part").to_pylist(), batch.column("n").to_pylist()
            arrays = {c: batch.column(c) for c in ("label", "w", "indptr", "idx", "val")}

            def view(name, j, dtype):
                # A zero-copy view of the block's bytes inside the Arrow batch.
                return np.frombuffer(arrays[name][j].as_buffer(), dtype=dtype)

            for j in range(batch.num_rows):
                n = sizes[j]
                labels, weights = (view(name, j, np.float64).reshape(-1, n) for name in ("label", "w"))
                ks = [(k, target) for target in range(len(labels)) for k in by_part.get(parts[j] + target, ())]
                if not ks:
                    continue
                indptr = view("indptr", j, np.int64)
                flat_idx = view("idx", j, np.int32).astype(np.int64)  # converted once for all problems
                flat_val = view("val", j, np.float64)
                row = np.repeat(np.arange(n), np.diff(indptr))
                sq = flat_val * flat_val
                for k, target in ks:
                    part, dim, coef = problems[k]
                    seen.add(part)
                    y, w = labels[target], weights[target]
                    a = acc[k]
                    z = np.bincount(row, weights=flat_val * coef[flat_idx], minlength=n) + coef[dim]
                    a[0] += float(np.sum(w * np.logaddexp(0.0, (1.0 - 2.0 * y) * z)))
                    p = 0.5 * (1.0 + np.tanh(0.5 * z))
                    r = w * (p - y)
                    a[1][:dim] += np.bincount(flat_idx, weights=flat_val * r[row], minlength=dim)
                    a[1][dim] += float(r.sum())
                    c = w * p * (1.0 - p)
                    a[2][:dim] += np.bincount(flat_idx, weights=sq * c[row], minlength=dim)
                    a[2][dim] += float(c.sum())
        yield _partial_batch(
            {
                (k, at // CHUNK): [loss if at == 0 else 0.0, grad[at : at + CHUNK], hdiag[at : at + CHUNK]]
                for k, (loss, grad, hdiag) in acc.items()
                if problems[k][0] in seen
                for at in range(0, len(grad), CHUNK)
            }
        )

    return run


def _add_partials(batches):
    """Sum partial results per problem and chunk within a partition."""
    acc: dict[tuple[int, int], list] = {}
    for batch in batches:
        cols = [batch.column(c).to_pylist() for c in ("problem", "chunk", "loss", "grad", "hdiag")]
        for problem, chunk, loss, g, h in zip(*cols):
            k = problem, chunk
            gv, hv = np.frombuffer(g, dtype=np.float64), np.frombuffer(h, dtype=np.float64)
            if k in acc:
                acc[k][0] += loss
                acc[k][1] += gv
                acc[k][2] += hv
            else:
                acc[k] = [loss, gv.copy(), hv.copy()]
    if acc:
        yield _partial_batch(acc)


# Gradient norm at which a fit stops; coefficients are then within 1e-4 of the optimum.
TOLERANCE = 5e-5


@dataclass
class FitResult:
    coef: np.ndarray
    intercept: float
    iterations: int
    converged: bool
    grad_norm: float
    history: list[float] = field(default_factory=list)


class SparseDesign:
    """Sparse training rows ``(part, label, w, idx, val)``, packed into blocks.

    ``label`` and ``w`` are numbers, or arrays with one for each of several
    parts that share the row: the first is that of ``part``, the next that of
    ``part + 1`` and so on.

    The blocks are written to the session's checkpoint folder and read back
    (cutting the lineage of the feature shuffles, so a lost executor only
    re-reads its blocks), then cached for the optimiser passes.
    """

    def __init__(self, rows: DataFrame, dims: dict[int, int], entries_per_partition: int = 1_000_000):
        from tocsin.session import shared_dir

        shared_dir(rows.sparkSession)
        several = isinstance(rows.schema["label"].dataType, ArrayType)
        label, w = ("label", "w") if several else (F.array("label").alias("label"), F.array("w").alias("w"))
        rows = rows.select(F.col("part").cast("int").alias("part"), label, w, "idx", "val")
        # Blocks are built with the rows' own parallelism and written once.
        blocks = rows.mapInArrow(_to_blocks, BLOCK_SCHEMA).checkpoint(eager=True)
        stats = blocks.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            # a row's numbers are used once for each of its labels
            F.coalesce(F.sum(F.octet_length("idx") / 4 * F.octet_length("label") / 8 / F.col("n")), F.lit(0)).alias("nnz"),
        ).first()
        # Few tasks (so little fixed cost per optimiser pass) when small. Never more
        # than run at once, as each one sends a whole gradient per fit.
        want = max(1, math.ceil((stats["nnz"] + stats["n"]) / entries_per_partition))
        want = min(want, rows.sparkSession.sparkContext.defaultParallelism)
        # Dealt out evenly: every pass takes as long as its largest task.
        self.rows = blocks.repartition(want).persist()
        self.dims = dict(dims)
        self.n_rows = int(stats["n"])
        self.n_parts = self.rows.rdd.getNumPartitions()

    @property
    def dim(self) -> int:
        return max(self.dims.values()) if self.dims else 0

    def release(self) -> None:
        self.rows.unpersist()

    def evaluate_many(self, points: dict[int, tuple[int, np.ndarray]]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        """``{problem: (part, coefficients)}`` -> ``{problem: (loss, grad, hdiag)}`` in one pass."""
        spark = self.rows.sparkSession
        payload = {k: (part, self.dims[part], coef) for k, (part, coef) in points.items()}
        bc = spark.sparkContext.broadcast(payload)
        try:
            partials = self.rows.mapInArrow(_partial_sums(bc), _PARTIAL_SCHEMA)
            if self.n_parts > 1:
                # Each chunk is added up by one task, so the Spark driver gets
                # one vector per problem however many partitions there are.
                partials = partials.repartition(max(2, int(math.sqrt(self.n_parts))), "problem", "chunk").mapInArrow(
                    _add_partials, _PARTIAL_SCHEMA
                )
            rows = partials.collect()
        finally:
            bc.unpersist()
        out = {k: [0.0, np.zeros(self.dims[part] + 1), np.zeros(self.dims[part] + 1)] for k, (part, _) in points.items()}
        for r in rows:
            o, at = out[r["problem"]], r["chunk"] * CHUNK
            o[0] += r["loss"]
            for total, name in ((o[1], "grad"), (o[2], "hdiag")):
                values = np.frombuffer(r[name], dtype=np.float64)
                total[at : at + len(values)] += values
        return {k: (v[0], v[1], v[2]) for k, v in out.items()}


class _Lbfgs:
    """One preconditioned L-BFGS minimisation, driven one evaluation at a time.

    ``point()`` is the next place the objective is needed (``None`` when
    finished) and ``observe`` takes the data loss, gradient and Hessian
    diagonal there. Stops when the gradient norm is below ``tol`` (the
    coefficient error is then below ``tol``, as the penalty makes the
    objective 1-strongly convex in ``beta``), when no step decreases the
    objective any more, or after ``max_iter`` evaluations.
    """

    def __init__(self, dim: int, C: float, init: np.ndarray | None, max_iter: int, tol: float, memory: int = 30):
        self.dim, self.C, self.max_iter, self.tol, self.memory = dim, C, max_iter, tol, memory
        self.x = np.zeros(dim + 1) if init is None else init.astype(np.float64).copy()
        self.penalty = np.ones(dim + 1)
        self.penalty[dim] = 0.0
        self.s_hist: list[np.ndarray] = []
        self.y_hist: list[np.ndarray] = []
        self.f = self.g = self.precond = None
        self.trial = self.x
        self.direction = None
        self.step = 1.0
        self.slope = 0.0
        self.passes = 0
        self.done = False
        self.converged = False
        self.history: list[float] = []

    def point(self) -> np.ndarray | None:
        return None if self.done else self.trial

    def _objective(self, loss, grad, hdiag, v):
        f = self.C * loss + 0.5 * float(np.dot(self.penalty * v, v))
        return f, self.C * grad + self.penalty * v, self.C * hdiag + self.penalty

    def _finish(self, converged: bool) -> None:
        self.converged = converged
        self.done = True

    def _new_direction(self) -> None:
        g, precond = self.g, self.precond
        q = g.copy()
        alphas = []
        for s, yv in reversed(list(zip(self.s_hist, self.y_hist))):
            rho = 1.0 / float(np.dot(yv, s))
            a = rho * float(np.dot(s, q))
            alphas.append((rho, a))
            q -= a * yv
        if self.s_hist:
            s, yv = self.s_hist[-1], self.y_hist[-1]
            gamma = float(np.dot(s, yv)) / float(np.dot(yv, precond * yv))
        else:
            gamma = 1.0
        r = gamma * precond * q
        for (s, yv), (rho, a) in zip(zip(self.s_hist, self.y_hist), reversed(alphas)):
            r += s * (a - rho * float(np.dot(yv, r)))
        direction = -r
        slope = float(np.dot(g, direction))
        if slope >= 0:
            self.s_hist, self.y_hist = [], []
            direction = -precond * g
            slope = float(np.dot(g, direction))
        self.direction, self.slope, self.step = direction, slope, 1.0
        self.trial = self.x + direction

    def observe(self, loss: float, grad: np.ndarray, hdiag: np.ndarray) -> None:
        self.passes += 1
        f_new, g_new, h_new = self._objective(loss, grad, hdiag, self.trial)
        if self.f is None:
            self.f, self.g = f_new, g_new
            self.precond = 1.0 / np.maximum(h_new, 1e-12)
            self.history.append(f_new)
            if np.linalg.norm(g_new) <= self.tol:
                return self._finish(True)
            self._new_direction()
            return None
        if f_new <= self.f + 1e-4 * self.step * self.slope:
            s_vec, y_vec = self.trial - self.x, g_new - self.g
            if float(np.dot(s_vec, y_vec)) > 1e-12:
                self.s_hist.append(s_vec)
                self.y_hist.append(y_vec)
                if len(self.s_hist) > self.memory:
                    self.s_hist.pop(0)
                    self.y_hist.pop(0)
            stalled = abs(self.f - f_new) <= 1e-16 * max(1.0, abs(self.f))
            self.x, self.f, self.g = self.trial, f_new, g_new
            # The Hessian diagonal at the new point keeps the preconditioner
            # matched to the current curvature as probabilities move to 0 or 1.
            self.precond = 1.0 / np.maximum(h_new, 1e-12)
            self.history.append(f_new)
            gnorm = float(np.linalg.norm(g_new))
            if gnorm <= self.tol:
                return self._finish(True)
            if stalled:
                return self._finish(gnorm <= self.tol * 100)
            if self.passes >= self.max_iter:
                return self._finish(False)
            self._new_direction()
            return None
        self.step *= 0.5
        if self.step < 1e-20 or self.passes >= self.max_iter:
            return self._finish(float(np.linalg.norm(self.g)) <= self.tol * 100)
        self.trial = self.x + self.step * self.direction
        return None

    def result(self) -> FitResult:
        d = self.dim
        return FitResult(
            coef=self.x[:d].copy(), intercept=float(self.x[d]), iterations=self.passes,
            converged=self.converged, grad_norm=float(np.linalg.norm(self.g)), history=self.history,
        )


@dataclass
class Problem:
    """One fit over a design: which part of the rows, and its C."""

    part: int
    C: float = 1.0
    init: np.ndarray | None = None


def fit_many(
    design: SparseDesign, problems: Sequence[Problem], max_iter: int = 500, tol: float = TOLERANCE
) -> list[FitResult]:
    """Minimise every problem's objective; each pass evaluates all unfinished ones."""
    solvers = [_Lbfgs(design.dims[p.part], p.C, p.init, max_iter, tol) for p in problems]
    while True:
        points = {k: (problems[k].part, s.point()) for k, s in enumerate(solvers) if not s.done}
        if not points:
            break
        for k, (loss, g, h) in design.evaluate_many(points).items():
            solvers[k].observe(loss, g, h)
    return [s.result() for s in solvers]


# -- the TF-IDF + logistic-regression model --------------------------------------


def model_terms(counts: DataFrame, n_docs: int, max_features: int, ranked: DataFrame | None = None) -> DataFrame:
    """``(term, idx, idf)`` of the fitted vocabulary; ``idx`` is rank - 1.

    ``ranked`` may hold an already ranked, larger vocabulary of the same
    documents; cutting it at ``max_features`` gives the same terms.
    """
    vocab = vocabulary(counts, max_features) if ranked is None else ranked.filter(F.col("rank") <= max_features)
    return vocab.join(idf_table(vocab, n_docs), "term").select(
        "term", (F.col("rank") - 1).alias("idx"), "idf"
    )


def balanced_weights(docs: DataFrame, label_col: str = "label") -> dict[int, float]:
    """``{label: n / (2 * n_label)}`` over the classes present."""
    counts = {r[label_col]: int(r["n"]) for r in docs.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items()}


def _weight(label: Column, weights: dict[int, float] | None) -> Column:
    """The weight of a row's class; 1 without ``weights``."""
    known = [F.when(label == F.lit(c), F.lit(float(v))) for c, v in sorted((weights or {}).items())]
    return F.coalesce(*known, F.lit(1.0))


def design_rows(
    docs: DataFrame, terms: DataFrame, dim: int, weights: dict[int, float] | None,
    part: int = 0, id_col: str = "comment_id", text_col: str = "text", label_col: str = "label",
) -> DataFrame:
    """Sparse TF-IDF rows ``(part, label, w, idx, val)`` of ``docs``.

    Weights are count × idf over vocabulary terms, L2-normalised per document.
    Documents without a known term keep an empty row, as they still weigh on
    the intercept. Only a vocabulary too large for every task is joined.
    """
    if dim <= BROADCAST_VOCABULARY:
        rows = term_vectors(docs.select(label_col, text_col), terms, text_col)
    else:
        kept = ngram_counts(docs, id_col, text_col).join(terms.select("term", "idx", "idf"), "term")
        x = F.col("count") * F.col("idf")
        vectors = kept.groupBy(id_col).agg(
            F.sort_array(F.collect_list(F.struct("idx", x.alias("x")))).alias("e"), F.sqrt(F.sum(x * x)).alias("norm")
        )
        rows = docs.select(id_col, label_col).join(vectors, id_col, "left").select(
            label_col,
            F.coalesce(F.col("e.idx"), F.array().cast("array<int>")).cast("array<int>").alias("idx"),
            F.coalesce(F.transform("e.x", lambda v: v / F.col("norm")), F.array().cast("array<double>")).alias("val"),
        )
    return rows.select(F.lit(part).cast("int").alias("part"), F.col(label_col).alias("label"), _weight(F.col(label_col), weights).alias("w"), "idx", "val")


@dataclass
class TextLogReg:
    """A fitted TF-IDF + logistic-regression model.

    ``terms`` is a Spark table ``(term, idx, idf, coefficient)`` bounded by the
    vocabulary size; ``intercept`` and the fit parameters live on the driver.
    """

    terms: DataFrame
    intercept: float
    params: dict

    def coefficients(self) -> DataFrame:
        """``(term, coefficient)``, plus the intercept as the row with a null term."""
        spark = self.terms.sparkSession
        icpt = spark.createDataFrame([(None, float(self.intercept))], "term string, coefficient double")
        return self.terms.select("term", "coefficient").unionByName(icpt)

    def score(self, docs: DataFrame, id_col: str = "comment_id", text_col: str = "text") -> DataFrame:
        """``(id, score, prediction)``; prediction is 1 when ``score > 0.5``.

        One broadcast join of the term rows with the model table and one
        per-document aggregate (norm and dot product together); documents with
        no known term get ``sigmoid(intercept)``.
        """
        counts = ngram_counts(docs, id_col, text_col)
        table = self.terms.select("term", "idf", "coefficient")
        if int(self.params.get("dim", 0)) <= BROADCAST_VOCABULARY:
            table = F.broadcast(table)
        w = F.col("count") * F.col("idf")
        per_doc = counts.join(table, "term").groupBy(id_col).agg(
            F.sum(w * w).alias("sq"), F.sum(w * F.col("coefficient")).alias("dot")
        )
        margin = F.coalesce(F.col("dot") / F.sqrt(F.col("sq")), F.lit(0.0)) + F.lit(float(self.intercept))
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        out = docs.select(id_col).join(per_doc, id_col, "left").select(id_col, score.alias("score"))
        return out.withColumn("prediction", (F.col("score") > 0.5).cast("int"))

    def save(self, path: str) -> None:
        """Write the term table as Parquet and the rest as one JSON record."""
        spark = self.terms.sparkSession
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        meta = dict(self.params, intercept=float(self.intercept))
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TextLogReg":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        terms = spark.read.parquet(f"{path}/terms")
        intercept = float(meta.pop("intercept"))
        return TextLogReg(terms, intercept, meta)


def fit_text_logreg(
    docs: DataFrame,
    max_features: int = 50_000,
    C: float = 1.0,
    balanced: bool = True,
    max_iter: int = 500,
    tol: float = TOLERANCE,
    id_col: str = "comment_id",
    text_col: str = "text",
    label_col: str = "label",
) -> TextLogReg:
    """Fit vocabulary, idf, class weights and coefficients on ``docs``."""
    prepared = prepare_features(docs, max_features, balanced, id_col, text_col, label_col)
    try:
        return prepared.fit(C=C, max_iter=max_iter, tol=tol)
    finally:
        prepared.release()


class PreparedFeatures:
    """Vocabularies, idf tables and one cached design for one or more training
    sets (parts), reusable across fits that vary only the regularisation."""

    def __init__(self, terms: dict[int, DataFrame], design: SparseDesign, params: dict[int, dict]):
        self.parts = terms
        self.design = design
        self.part_params = params

    @property
    def terms(self) -> DataFrame:
        return self.parts[0]

    @property
    def params(self) -> dict:
        return self.part_params[0]

    def _model(self, part: int, C: float, res: FitResult, seconds: float) -> "TextLogReg":
        terms = self.parts[part]
        spark = terms.sparkSession
        pdf = pd.DataFrame({"idx": np.arange(len(res.coef), dtype=np.int32), "coefficient": res.coef})
        coef = spark.createDataFrame(pdf, "idx int, coefficient double")
        table = terms.join(coef, "idx").select("term", "idx", "idf", "coefficient")
        params = dict(
            self.part_params[part], C=C, iterations=res.iterations, converged=res.converged,
            grad_norm=res.grad_norm, fit_seconds=seconds,
        )
        model = TextLogReg(table, res.intercept, params)
        model.last_fit = res
        return model

    def fit_many(self, problems: Sequence[Problem], max_iter: int = 500, tol: float = TOLERANCE) -> list["TextLogReg"]:
        """One model per problem, all fitted in the same optimiser passes."""
        t0 = time.perf_counter()
        results = fit_many(self.design, problems, max_iter, tol)
        if stuck := [p.C for p, res in zip(problems, results) if not res.converged]:
            raise RuntimeError(f"no optimum after {max_iter} iterations for C in {stuck}")
        seconds = time.perf_counter() - t0
        return [self._model(p.part, p.C, r, seconds) for p, r in zip(problems, results)]

    def fit(self, C: float = 1.0, max_iter: int = 500, tol: float = TOLERANCE, init: np.ndarray | None = None,
            part: int = 0) -> "TextLogReg":
        return self.fit_many([Problem(part, C, init)], max_iter, tol)[0]

    def release(self) -> None:
        self.design.release()
        for t in self.parts.values():
            t.unpersist()


def prepare_many(
    sets: Sequence[tuple[DataFrame, int]],
    balanced: bool = True,
    id_col: str = "comment_id",
    text_col: str = "text",
    label_col: str = "label",
    counts: DataFrame | None = None,
    ranked: DataFrame | Sequence[DataFrame] | None = None,
) -> PreparedFeatures:
    """Features of several training sets in one design; part ``i`` is ``sets[i]``.

    Each set is ``(docs, max_features)`` and gets its own vocabulary, idf and
    class weights, exactly as if prepared alone. ``counts`` may hold the term
    counts of a superset of every set's documents (they are cut to each set),
    and ``ranked`` a vocabulary ranking shared by all sets (only valid when
    every set has the same documents) or a list with one for each. A single set is cached while the design
    is built; several should come from a stored or cached table.
    """
    cached = []
    try:
        terms, dims, params, rows = {}, {}, {}, None
        for part, (docs, k) in enumerate(sets):
            if len(sets) == 1:
                docs = docs.select(id_col, text_col, label_col).persist()
                cached.append(docs)
            labels = docs.select(id_col, label_col)
            if counts is None:
                own = ngram_counts(docs, id_col, text_col)
            else:
                own = counts.join(labels.select(id_col), id_col, "left_semi")
            n_docs = labels.count()
            t = model_terms(own, n_docs, k, ranked[part] if isinstance(ranked, Sequence) else ranked).persist()
            dim = t.count()
            weights = balanced_weights(labels, label_col) if balanced else None
            r = design_rows(docs, t, dim, weights, part, id_col, text_col, label_col)
            rows = r if rows is None else rows.unionByName(r)
            terms[part], dims[part] = t, dim
            params[part] = dict(max_features=k, dim=dim, n_docs=n_docs, balanced=balanced,
                                class_weights={str(c): v for c, v in (weights or {}).items()})
        design = SparseDesign(rows, dims)
    finally:
        for c in cached:
            c.unpersist()
    return PreparedFeatures(terms, design, params)


def prepare_targets(
    docs: DataFrame, targets: Sequence[str], max_features: int = 50_000, id_col: str = "comment_id", text_col: str = "text"
) -> PreparedFeatures:
    """Features for one balanced fit per 0/1 column of ``targets``; part ``i`` is ``targets[i]``.

    All fits share vocabulary, idf and one stored vector per document; only
    labels and class weights differ. ``docs`` should be a stored or cached table.
    """
    sums = docs.agg(F.count("*"), *[F.sum(c) for c in targets]).first()
    n_docs, ones = sums[0], sums[1:]
    weights = [{c: n_docs / (2.0 * k) for c, k in ((0, n_docs - one), (1, one)) if k} for one in ones]
    terms = model_terms(ngram_counts(docs, id_col, text_col), n_docs, max_features).persist()
    dim = terms.count()
    labels = docs.select(id_col, text_col, F.array(*targets).alias("label"))
    rows = design_rows(labels, terms, dim, None, 0, id_col, text_col)
    each = F.array(*[_weight(F.col("label")[i], w) for i, w in enumerate(weights)])
    parts = range(len(targets))
    params = {
        i: dict(max_features=max_features, dim=dim, n_docs=n_docs, balanced=True, class_weights={str(c): v for c, v in weights[i].items()})
        for i in parts
    }
    return PreparedFeatures({i: terms for i in parts}, SparseDesign(rows.withColumn("w", each), {i: dim for i in parts}), params)


def prepare_features(
    docs: DataFrame,
    max_features: int = 50_000,
    balanced: bool = True,
    id_col: str = "comment_id",
    text_col: str = "text",
    label_col: str = "label",
    ranked: DataFrame | None = None,
) -> PreparedFeatures:
    """Vocabulary, idf, class weights and the cached design of ``docs``."""
    return prepare_many([(docs, max_features)], balanced, id_col, text_col, label_col, ranked=ranked)


def score_many(
    models: Sequence["TextLogReg"], docs: DataFrame, id_col: str = "comment_id", text_col: str = "text"
) -> DataFrame:
    """``(model, id, score, prediction)`` of every model (by position) on every document.

    The documents' term counts are computed once and joined with all model
    tables together, so a sweep is scored in one job rather than one per model.
    """
    spark = docs.sparkSession
    counts = ngram_counts(docs, id_col, text_col)
    table = None
    for k, m in enumerate(models):
        t = m.terms.select(F.lit(k).alias("model"), "term", "idf", "coefficient")
        table = t if table is None else table.unionByName(t)
    size = sum(int(m.params.get("dim", 0)) for m in models)
    if size <= BROADCAST_VOCABULARY:
        table = F.broadcast(table)
    w = F.col("count") * F.col("idf")
    per_doc = counts.join(table, "term").groupBy("model", id_col).agg(
        F.sum(w * w).alias("sq"), F.sum(w * F.col("coefficient")).alias("dot")
    )
    icpt = spark.createDataFrame([(k, float(m.intercept)) for k, m in enumerate(models)], "model int, b double")
    every = docs.select(id_col, F.explode(F.sequence(F.lit(0), F.lit(len(models) - 1))).alias("model"))
    margin = F.coalesce(F.col("dot") / F.sqrt(F.col("sq")), F.lit(0.0)) + F.col("b")
    out = every.join(per_doc, ["model", id_col], "left").join(F.broadcast(icpt), "model").select(
        "model", id_col, (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score")
    )
    return out.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
