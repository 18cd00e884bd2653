"""Rating matrix factorization ``R ≈ U·Vᵀ``: UV coordinate descent and ALS.

Ratings are cells ``(user_id, movie_id, rating)``; factors are rows
``(id, features array<double>)``.  The two methods fit different objectives:

* UV decomposition fits the observed cells only, with no regularizer.  With
  V fixed, each user's row is fitted coordinate by coordinate, later
  coordinates seeing the new earlier ones.  All it needs per user are the
  sums ``G = Σ_j v_j v_jᵀ`` and ``b = Σ_j r_j v_j`` over the user's rated
  movies, so one join and one aggregation per half-step suffice.
* ALS fits every cell with missing ratings read as 0 and a ridge of
  ``λ·n`` (n = number of rows of the fixed side).  ``YᵀY`` is one f×f matrix
  for all rows: it is aggregated on the cluster, inverted on the driver
  (f×f numbers) and applied as literals.  The full-matrix RMSE uses
  ``Σ(u·v)² = Σ_pq (UᵀU)_pq (VᵀV)_pq``, so no user × movie product is formed.

Both take their RMSE from the sums of the movie half-step, so an iteration joins
the ratings to factors twice and never just to score them.  Each iteration checkpoints both factor tables.
Factors are broadcast up to ``FACTOR_BYTES``, as all broadcasts of a fit pass through the
driver; larger ones go to the blocks of ratings that need them (``rating_blocks``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.operators.joins import broadcast_if_small
from lodestone.operators.rating_blocks import RatingBlocks
from lodestone.session import cut_lineage

USER = "user_id"
ITEM = "movie_id"
# Bytes of factors that one half-step broadcasts at most; a fit has two for each iteration.
FACTOR_BYTES = 4 << 20


@dataclass
class FactorModel:
    """Factors of both sides and the per-iteration RMSE trace."""

    users: DataFrame  # (user_id, features)
    items: DataFrame  # (movie_id, features)
    trace: DataFrame  # (iteration, rmse)


def ones_factors(ids: DataFrame, id_col: str, rank: int) -> DataFrame:
    """All-ones starting factors."""
    return ids.select(id_col, F.array_repeat(F.lit(1.0), rank).alias("features"))


def skewed_start(ids: DataFrame, id_col: str, rank: int, modulus: int = 11) -> DataFrame:
    """Asymmetric start ``1 + ((id·(p+1)) mod 11)/10`` for p = 0..rank-1.

    An all-ones start keeps every factor column equal under ALS, so the fit
    would stay rank one; this deterministic start breaks the symmetry.
    """
    feats = F.array(
        *[(F.lit(1.0) + F.pmod(F.col(id_col) * F.lit(p + 1), F.lit(modulus)).cast("double") / F.lit(10.0)) for p in range(rank)]
    )
    return ids.select(id_col, feats.alias("features"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _with_factors(cells: DataFrame | RatingBlocks, own: str, other: str, factors: DataFrame, rank: int, rows: int | None) -> DataFrame:
    """Each rating of ``own`` with the other side's factors as ``_v``."""
    shared = factors.select(other, F.col("features").alias("_v"))
    rows = factors.count() if rows is None else rows
    if isinstance(cells, RatingBlocks):
        if rows * (rank + 2) * 8 > FACTOR_BYTES:
            return cells.with_factors(own, other, shared)
        cells = cells.cells
    return cells.select(own, other, "rating").join(broadcast_if_small(shared, rows * (rank + 2) * 8, FACTOR_BYTES), other)


def _sums(cells: DataFrame | RatingBlocks, own: str, other_factors: DataFrame, other: str, rank: int, rows: int | None) -> DataFrame:
    """Per ``own`` id: ``G_pq = Σ v_p v_q``, ``b_p = Σ r v_p``, ``Σ r²`` and the count over its cells."""
    joined = _with_factors(cells, own, other, other_factors, rank, rows)
    aggs = [F.sum(F.col("rating") * F.col("rating")).alias("_rr"), F.count("*").alias("_cells")]
    for p in range(rank):
        aggs.append(F.sum(F.col("rating") * F.col("_v")[p]).alias(f"_b{p}"))
        for q in range(p, rank):
            aggs.append(F.sum(F.col("_v")[p] * F.col("_v")[q]).alias(f"_g{p}_{q}"))
    return joined.groupBy(own).agg(*aggs)


def _product(p: int, q: int) -> Column:
    """The sum ``G_pq``, which is also ``G_qp``."""
    return F.col(f"_g{min(p, q)}_{max(p, q)}")


def coordinate_sweep(
    cells: DataFrame | RatingBlocks,
    own_factors: DataFrame,
    own: str,
    other_factors: DataFrame,
    other: str,
    rank: int,
    freeze_zero: bool = False,
    other_rows: int | None = None,
) -> DataFrame:
    """One UV half-step: every ``own`` row re-fitted coordinate by coordinate.

    ``x_s = (b_s − Σ_{k≠s} x_k G_sk) / G_ss`` for s in order, later
    coordinates seeing the new earlier ones; a zero denominator keeps the
    old value, and with ``freeze_zero`` an entry that is exactly 0 is never
    changed.  Rows without cells keep their old factors.  ``cells`` and
    ``squared_error`` tell how well the new row fits its own cells.
    """
    sums = _sums(cells, own, other_factors, other, rank, other_rows)
    cur = own_factors.select(own, "features").join(sums.hint("merge"), own, "left")
    x = [F.col("features")[p] for p in range(rank)]
    for s in range(rank):
        num = F.col(f"_b{s}")
        for k in range(rank):
            if k != s:
                num = num - x[k] * _product(s, k)
        den = _product(s, s)
        new = F.when(den.isNotNull() & (den != 0), num / den).otherwise(x[s])
        if freeze_zero:
            new = F.when(x[s] == 0, x[s]).otherwise(new)
        x[s] = new
    fitted = cur.select(own, F.array(*x).alias("features"), *[c for c in sums.columns if c != own])
    y = [F.col("features")[p] for p in range(rank)]
    error = F.col("_rr")
    for p in range(rank):
        error = error - 2 * y[p] * F.col(f"_b{p}")
        for q in range(rank):
            error = error + y[p] * y[q] * _product(p, q)
    return fitted.select(
        own, "features", F.coalesce("_cells", F.lit(0)).alias("cells"),
        F.greatest(F.coalesce(error, F.lit(0.0)), F.lit(0.0)).alias("squared_error"),
    )


def predict(cells: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``prediction = u·v`` to cells ``(user_id, movie_id, ...)``."""
    u = users.select(USER, F.col("features").alias("_u"))
    v = items.select(ITEM, F.col("features").alias("_v"))
    return cells.join(u, USER).join(v, ITEM).withColumn("prediction", dot(F.col("_u"), F.col("_v"))).drop("_u", "_v")


def rmse_observed(cells: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """One row ``(cells, rmse)`` over the observed non-zero cells."""
    p = predict(cells.where(F.col("rating") != 0), users, items)
    err = F.col("rating") - F.col("prediction")
    return p.agg(F.count("*").alias("cells"), F.sqrt(F.avg(err * err)).alias("rmse"))


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """``FᵀF`` as an f×f NumPy array, aggregated on the cluster."""
    aggs = [F.sum(F.col("features")[p] * F.col("features")[q]).alias(f"g{p}_{q}") for p in range(rank) for q in range(rank)]
    row = factors.agg(*aggs).first()
    return np.array([[row[f"g{p}_{q}"] or 0.0 for q in range(rank)] for p in range(rank)], dtype=float)


def ridge_solve(
    cells: DataFrame | RatingBlocks, own_ids: DataFrame, own: str, fixed: DataFrame, other: str, rank: int, reg: float,
    fixed_rows: int | None = None, fixed_gram: np.ndarray | None = None,
) -> DataFrame:
    """ALS half-step: ``x_i = (YᵀY + reg·n·I)⁻¹ Yᵀ r_i`` for every ``own`` id.

    ``n`` is the row count of the fixed side, ``Yᵀ r_i`` sums over the
    row's rated cells only (missing cells are 0), and ids without cells get
    the zero vector.  ``fit`` is ``Σ_j r_ij·(x_i·y_j)`` over those cells.
    """
    n = fixed.count() if fixed_rows is None else fixed_rows
    g = gram_matrix(fixed, rank) if fixed_gram is None else fixed_gram
    a = g + reg * n * np.eye(rank)
    inv = np.linalg.inv(a)
    b = (
        _with_factors(cells, own, other, fixed, rank, n)
        .groupBy(own)
        .agg(*[F.sum(F.col("rating") * F.col("_v")[p]).alias(f"_b{p}") for p in range(rank)])
    )
    rows = own_ids.select(own).join(b.hint("merge"), own, "left")
    bs = [F.coalesce(F.col(f"_b{p}"), F.lit(0.0)) for p in range(rank)]
    feats = []
    for p in range(rank):
        expr = F.lit(0.0)
        for q in range(rank):
            expr = expr + F.lit(float(inv[p, q])) * bs[q]
        feats.append(expr)
    solved = rows.select(own, F.array(*feats).alias("features"), F.array(*bs).alias("_b"))
    return solved.select(own, "features", dot(F.col("features"), F.col("_b")).alias("fit"))


def rmse_full(cells: DataFrame, users: DataFrame, items: DataFrame, rank: int, n_users: int, n_items: int) -> float:
    """RMSE over all ``n_users × n_items`` cells, missing ratings as 0.

    ``SSE = ΣR² − 2·ΣR·pred + Σ_pq (UᵀU)_pq (VᵀV)_pq``.
    """
    p = predict(cells, users, items)
    row = p.agg(
        F.sum(F.col("rating") * F.col("rating")).alias("rr"), F.sum(F.col("rating") * F.col("prediction")).alias("rp")
    ).first()
    return _full_error(row["rr"], row["rp"], gram_matrix(users, rank), gram_matrix(items, rank), n_users * n_items)


def _full_error(squares: float | None, fit: float | None, user_gram: np.ndarray, item_gram: np.ndarray, n: int) -> float:
    sse = (squares or 0.0) - 2.0 * (fit or 0.0) + float(np.sum(user_gram * item_gram))
    return float(np.sqrt(max(sse, 0.0) / n)) if n else float("nan")


_TRACE = T.StructType([T.StructField("iteration", T.IntegerType()), T.StructField("rmse", T.DoubleType())])


def _trace_frame(spark, values: list[float]) -> DataFrame:
    return spark.createDataFrame([Row(i + 1, float(v)) for i, v in enumerate(values)], _TRACE)


def uv_decompose(
    cells: DataFrame, rank: int = 2, iterations: int = 10, users: DataFrame | None = None, items: DataFrame | None = None
) -> FactorModel:
    """UV decomposition by coordinate descent on the observed cells.

    Training uses cells with rating > 0 and RMSE is scored on cells ≠ 0.
    Factors start as all ones unless given.
    """
    spark = cells.sparkSession
    negative = cut_lineage(cells.select(USER, ITEM, "rating").where(F.col("rating") < 0))
    untrained = not negative.isEmpty()
    train = cut_lineage(cells.select(USER, ITEM, "rating").where(F.col("rating") > 0))
    u = cut_lineage(users if users is not None else ones_factors(train.select(USER).distinct(), USER, rank))
    v = cut_lineage(items if items is not None else ones_factors(train.select(ITEM).distinct(), ITEM, rank))
    n_u, n_v = u.count(), v.count()
    trace = []
    with RatingBlocks(train, by=USER if n_u >= n_v else ITEM) as blocks:
        for _ in range(iterations):
            u = cut_lineage(coordinate_sweep(blocks, u, USER, v, ITEM, rank, other_rows=n_v))
            v = cut_lineage(coordinate_sweep(blocks, v, ITEM, u, USER, rank, freeze_zero=True, other_rows=n_u))
            n, error = v.agg(F.sum("cells"), F.sum("squared_error")).first()
            if untrained:
                scored = rmse_observed(negative, u, v).first()
                n, error = n + scored["cells"], error + scored["cells"] * (scored["rmse"] or 0.0) ** 2
            trace.append((error / n) ** 0.5 if n else float("nan"))
    return FactorModel(u.select(USER, "features"), v.select(ITEM, "features"), _trace_frame(spark, trace))


def als(
    cells: DataFrame,
    rank: int = 4,
    iterations: int = 10,
    reg: float = 0.01,
    items: DataFrame | None = None,
    shape: tuple[int, int] | None = None,
) -> FactorModel:
    """Alternating ridge regression on the full matrix (missing cells as 0).

    Users and items are those with a cell, or 1 to m and 1 to n for a declared
    ``shape`` (m, n); those without a cell count in the ridge and the error, and
    their factors become zero when solved.  Item factors start at
    :func:`skewed_start` unless given; each iteration solves all users, then
    all items with the new users, then scores the full-matrix RMSE.
    """
    spark = cells.sparkSession
    r = cut_lineage(cells.select(USER, ITEM, "rating"))
    if shape is None:
        user_ids, item_ids = cut_lineage(r.select(USER).distinct()), cut_lineage(r.select(ITEM).distinct())
    else:
        user_ids, item_ids = (spark.range(1, n + 1).toDF(side) for n, side in zip(shape, (USER, ITEM)))
    squares = r.agg(F.sum(F.col("rating") * F.col("rating"))).first()[0]
    n_u, n_v = user_ids.count(), item_ids.count()
    v = cut_lineage(items if items is not None else skewed_start(item_ids, ITEM, rank))
    gv = gram_matrix(v, rank)
    u = None
    trace = []
    with RatingBlocks(r, by=USER if n_u >= n_v else ITEM) as blocks:
        for _ in range(iterations):
            u = cut_lineage(ridge_solve(blocks, user_ids, USER, v, ITEM, rank, reg, fixed_rows=n_v, fixed_gram=gv))
            gu = gram_matrix(u, rank)
            v = cut_lineage(ridge_solve(blocks, item_ids, ITEM, u, USER, rank, reg, fixed_rows=n_u, fixed_gram=gu))
            gv = gram_matrix(v, rank)
            trace.append(_full_error(squares, v.agg(F.sum("fit")).first()[0], gu, gv, n_u * n_v))
    return FactorModel(u.select(USER, "features"), v.select(ITEM, "features"), _trace_frame(spark, trace))
