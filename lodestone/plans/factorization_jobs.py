"""Rating factorization queries: UV decomposition, ALS, recommendations and
a held-out evaluation, on movie ratings and on customer-by-part ratings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.operators import factorization as fz
from lodestone.operators.joins import broadcast_if_small
from lodestone.session import cut_lineage, load_table, ship_package, work_dir
from lodestone.sources import readers, writers
from lodestone.sources.text_files import read_rating_files

UV_RANK = 2
ALS_RANK = 4
ITERATIONS = 10
REG = 0.01
# Items whose factors are scored in one pass over the users.
MAX_CHUNK_ITEMS = 1_000_000
# Users and items whose scores a task holds at once.
TILE_USERS, TILE_ITEMS = 256, 2048


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid rating per (user, movie): ``(user_id, movie_id, rating)``."""
    return readers.read_ratings(spark, data_dir).rows.select("user_id", "movie_id", "rating")


def read_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current rating matrix cells, one latest valid rating per user and movie.

    Invalid rows are written to ``quarantine/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "read_ratings")
    return readers.read_ratings(spark, data_dir).keep_quarantine(f"{out}/quarantine").select("user_id", "movie_id", "rating")


def _sides(users: DataFrame, items: DataFrame) -> DataFrame:
    return users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features").unionByName(
        items.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features")
    )


def init_factors(spark: SparkSession, data_dir: str, rank: int = ALS_RANK) -> DataFrame:
    """Starting factors: all ones for users, the asymmetric start for movies."""
    r = current_ratings(spark, data_dir)
    users = fz.ones_factors(r.select("user_id").distinct(), "user_id", rank)
    items = fz.skewed_start(r.select("movie_id").distinct(), "movie_id", rank)
    return _sides(users, items)


def _uv_start(r: DataFrame, rank: int = UV_RANK) -> tuple[DataFrame, DataFrame]:
    users = fz.ones_factors(r.select("user_id").distinct(), "user_id", rank)
    items = fz.ones_factors(r.select("movie_id").distinct(), "movie_id", rank)
    return users, items


def uv_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One UV row sweep against all-ones movie factors (rank 2)."""
    r = current_ratings(spark, data_dir)
    u, v = _uv_start(r)
    return fz.coordinate_sweep(r, u, "user_id", v, "movie_id", UV_RANK).select("user_id", "features")


def uv_update_cols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirrored column sweep against the freshly updated user factors."""
    r = cut_lineage(current_ratings(spark, data_dir))
    u, v = _uv_start(r)
    u1 = cut_lineage(fz.coordinate_sweep(r, u, "user_id", v, "movie_id", UV_RANK))
    return fz.coordinate_sweep(r, v, "movie_id", u1, "user_id", UV_RANK, freeze_zero=True).select("movie_id", "features")


def rmse_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the all-ones rank-2 model over the observed cells."""
    r = current_ratings(spark, data_dir)
    u, v = _uv_start(r)
    return fz.rmse_observed(r, u, v)


def _uv_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, fz.FactorModel]:
    r = cut_lineage(current_ratings(spark, data_dir))
    return r, fz.uv_decompose(r, UV_RANK, ITERATIONS)


def uv_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final user and movie factors of the rank-2, ten-iteration UV decomposition."""
    _, model = _uv_model(spark, data_dir)
    return _sides(model.users, model.items)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction u·v of the final UV factors next to every actual rating."""
    r, model = _uv_model(spark, data_dir)
    return fz.predict(r, model.users, model.items).select("user_id", "movie_id", "rating", "prediction")


def uv_decomposition_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit rank-2 UV for ten iterations; write the RMSE trace, one line each.

    Writes ``users/``, ``movies/``, ``trace/`` and ``text/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "uv_decomposition_job")
    _, model = _uv_model(spark, data_dir)
    model.users.write.mode("overwrite").parquet(f"{out}/users")
    model.items.write.mode("overwrite").parquet(f"{out}/movies")
    model.trace.write.mode("overwrite").parquet(f"{out}/trace")
    trace = spark.read.parquet(f"{out}/trace")
    writers.write_trace(trace, f"{out}/text")
    return trace


def write_rmse_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-decimal RMSE lines of the UV job, numbered by iteration."""
    out = work_dir(spark, "write_rmse_trace")
    uv_decomposition_job(spark, data_dir, out)
    lines = writers.read_lines(spark, f"{out}/text")
    idx = Window.orderBy(F.monotonically_increasing_id())
    return lines.select(F.row_number().over(idx).cast("int").alias("iteration"), "line")


def factor_gram(spark: SparkSession, data_dir: str, rank: int = ALS_RANK, reg: float = REG) -> DataFrame:
    """``VᵀV + λ·n·I`` of the starting movie factors, one row per (p, q)."""
    r = current_ratings(spark, data_dir)
    v = fz.skewed_start(r.select("movie_id").distinct(), "movie_id", rank)
    exploded = v.select(F.posexplode("features").alias("p", "x"), "features").select(
        "p", "x", F.posexplode("features").alias("q", "y")
    )
    n = F.count("*")
    return exploded.groupBy("p", "q").agg(
        (F.sum(F.col("x") * F.col("y")) + F.when(F.col("p") == F.col("q"), F.lit(reg) * n).otherwise(0.0)).alias("value")
    ).select(F.col("p").cast("int"), F.col("q").cast("int"), "value")


def als_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ALS half-step: every user's ridge solution against the movie start."""
    r = cut_lineage(current_ratings(spark, data_dir))
    items = fz.skewed_start(r.select("movie_id").distinct(), "movie_id", ALS_RANK)
    solved = fz.ridge_solve(r, r.select("user_id").distinct(), "user_id", items, "movie_id", ALS_RANK, REG)
    return solved.select("user_id", "features")


def rmse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-matrix RMSE of the first ALS user solve with the movie start."""
    r = cut_lineage(current_ratings(spark, data_dir))
    user_ids = r.select("user_id").distinct()
    item_ids = r.select("movie_id").distinct()
    n_u, n_v = user_ids.count(), item_ids.count()
    items = cut_lineage(fz.skewed_start(item_ids, "movie_id", ALS_RANK))
    users = cut_lineage(fz.ridge_solve(r, user_ids, "user_id", items, "movie_id", ALS_RANK, REG, fixed_rows=n_v))
    value = fz.rmse_full(r, users, items, ALS_RANK, n_u, n_v)
    schema = T.StructType([T.StructField("cells", T.LongType()), T.StructField("rmse", T.DoubleType())])
    return spark.createDataFrame([(n_u * n_v, value)], schema)


def _als_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, fz.FactorModel]:
    r = cut_lineage(current_ratings(spark, data_dir))
    return r, fz.als(r, ALS_RANK, ITERATIONS, REG)


def als_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final factors of the rank-4, ten-iteration ALS fit."""
    _, model = _als_model(spark, data_dir)
    return _sides(model.users, model.items)


def als_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit rank-4 ALS for ten iterations; write the RMSE trace to one file."""
    out = out_dir or work_dir(spark, "als_job")
    _, model = _als_model(spark, data_dir)
    model.users.write.mode("overwrite").parquet(f"{out}/users")
    model.items.write.mode("overwrite").parquet(f"{out}/movies")
    model.trace.write.mode("overwrite").parquet(f"{out}/trace")
    trace = spark.read.parquet(f"{out}/trace")
    writers.write_trace(trace, f"{out}/text")
    return trace


def als_from_files(spark: SparkSession, path: str, shape: tuple[int, int], out_dir: str | None = None) -> DataFrame:
    """RMSE trace of rank-4 ALS on ``i,j,v`` rating files of a declared shape.

    Users and movies without ratings belong to the matrix too.  Lines that don't
    parse are written to ``quarantine/`` under ``out_dir``, an index outside the
    shape is an error.
    """
    out = out_dir or work_dir(spark, "als_from_files")
    cells = read_rating_files(spark, path, shape).keep_quarantine(f"{out}/quarantine")
    return fz.als(cells.toDF("user_id", "movie_id", "rating"), ALS_RANK, ITERATIONS, REG, shape=shape).trace


def customer_part_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1-to-5 rating per (customer, part): ceil(mean quantity / 10)."""
    li = load_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    od = load_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    return (
        li.join(od, li.l_orderkey == od.o_orderkey)
        .groupBy(F.col("o_custkey").alias("customer_id"), F.col("l_partkey").alias("part_id"))
        .agg(F.ceil(F.avg("l_quantity") / 10).cast("double").alias("rating"), F.count("*").alias("lines"))
    )


def _customer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = customer_part_ratings(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("part_id").isNotNull())
    return cells.select(F.col("customer_id").alias("user_id"), F.col("part_id").alias("movie_id"), "rating")


def customer_part_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE trace of rank-2 UV on customer-by-part ratings."""
    return fz.uv_decompose(cut_lineage(_customer_cells(spark, data_dir)), UV_RANK, ITERATIONS).trace


def customer_part_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE trace of rank-4 ALS on customer-by-part ratings."""
    return fz.als(cut_lineage(_customer_cells(spark, data_dir)), ALS_RANK, ITERATIONS, REG).trace


_RECS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def best_unseen(
    users: np.ndarray, seen: list[np.ndarray | None], items: np.ndarray, ids: np.ndarray, norms: np.ndarray, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``users``, item id and score of each user's ``k`` best items outside ``seen``.

    ``items`` come in descending order of their ``norms``, and as no score exceeds the
    product of two norms, a user is done once that can't reach its ``k``-th best score.
    Users and items are scored tile by tile, so memory doesn't grow with either.
    """
    by_id = np.argsort(ids, kind="stable")
    slack = 1e-9 if decimals is None else 10.0**-decimals
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for first in range(0, len(users), TILE_USERS):
        u = users[first : first + TILE_USERS]
        length = np.sqrt((u * u).sum(axis=1))
        rated = [np.zeros(0, np.int64) if r is None else np.asarray(r, np.int64) for r in seen[first : first + TILE_USERS]]
        owner, rated = np.repeat(np.arange(len(u)), [len(r) for r in rated]), np.concatenate(rated)
        at = by_id[np.searchsorted(ids, rated, sorter=by_id).clip(max=len(ids) - 1)]
        known = ids[at] == rated
        owner, at = owner[known], at[known]
        row, item, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(u), -np.inf)
        for start in range(0, len(items), TILE_ITEMS):
            live = np.flatnonzero(length * norms[start] * (1 + 1e-9) + slack >= least)
            if not len(live):
                break
            tile = items[start : start + TILE_ITEMS]
            scores = sum(u[live, p, None] * tile[:, p] for p in range(u.shape[1]))
            scores = scores if decimals is None else np.round(scores, decimals)
            place = np.full(len(u), -1)
            place[live] = np.arange(len(live))
            here = (at >= start) & (at < start + TILE_ITEMS) & (place[owner] >= 0)
            scores[place[owner[here]], at[here] - start] = -np.inf
            bound = least[live]
            if scores.shape[1] > k:
                bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k])
            i, j = np.nonzero((scores >= bound[:, None]) & (scores > -np.inf))
            row, item, score = np.append(row, live[i]), np.append(item, ids[start + j]), np.append(score, scores[i, j])
            order = np.lexsort((item, -score, row))
            row, item, score = row[order], item[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            least[row[rank == k - 1]] = score[rank == k - 1]
            row, item, score = row[rank < k], item[rank < k], score[rank < k]
        found.append((first + row, item, score))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def top_unseen(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10, max_items: int = MAX_CHUNK_ITEMS, decimals: int | None = None
) -> DataFrame:
    """Per user, the ``k`` best-scoring items the user has not seen.

    Items are processed in chunks of at most ``max_items`` factor rows.  A
    chunk is broadcast to the tasks, and each task finds its users' best items of it
    (:func:`best_unseen`).  A window over at most ``k × chunks`` rows per user then
    picks the final top-k.  Scores are rounded to ``decimals`` if given; ties go to
    the smaller item id.
    """
    spark = users.sparkSession
    ship_package(spark)
    n_items = items.count()
    chunks = max(1, -(-n_items // max_items))
    ranked_items = items.select("movie_id", "features").withColumn("_chunk", F.pmod(F.xxhash64("movie_id"), F.lit(chunks)))
    user_rows = users.select("user_id", F.col("features").alias("u")).join(seen, "user_id", "left")
    parts = []
    for c in range(chunks):
        chunk = ranked_items.where(F.col("_chunk") == c).toPandas()
        ids = chunk["movie_id"].to_numpy(dtype=np.int64)
        mat = np.vstack(chunk["features"].to_numpy()) if len(chunk) else np.zeros((0, 1))
        norms = np.sqrt((mat * mat).sum(axis=1))
        order = np.lexsort((ids, -norms))
        bc = spark.sparkContext.broadcast((mat[order], ids[order], norms[order]))

        def score(batches, bc=bc):
            for pdf in batches:
                if len(pdf) and len(bc.value[1]):
                    row, item, scores = best_unseen(np.vstack(pdf["u"].to_numpy()), list(pdf["seen"]), *bc.value, k, decimals)
                    yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy()[row], "movie_id": item, "score": scores})

        parts.append(user_rows.mapInPandas(score, _RECS))
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def recommend_unseen_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten unrated movies per user, ranked by the final ALS factors' score."""
    r, model = _als_model(spark, data_dir)
    seen = r.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("seen"))
    recs = top_unseen(model.users, model.items, seen, k)
    movies = load_table(spark, data_dir, "movies").select("movie_id", "title")
    return recs.join(broadcast_if_small(movies), "movie_id", "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "score"
    )


HELDOUT_SPLIT = "2026-11-01 00:00:00"


def shrunk_movie_means(train: DataFrame) -> tuple[DataFrame, float]:
    """Empirical-Bayes movie means ``μ + Σ(r − μ) / (n + λ)``.

    ``λ = σ²_within / σ²_between`` is estimated from the training cells by
    the method of moments, so rarely rated movies borrow strength from the
    global mean; when the movies show no spread beyond noise, every movie
    gets the global mean.  Returns ``(movie_id, prediction)`` and ``μ``.
    """
    per_movie = train.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("ss")
    ).cache()
    g = per_movie.agg(
        F.sum("n").alias("N"), F.sum("s").alias("S"), F.count("*").alias("M"),
        F.sum("ss").alias("SS"), F.sum(F.col("s") * F.col("s") / F.col("n")).alias("SM"),
    ).first()
    if not g["N"]:  # nothing to learn from
        return per_movie.select("movie_id", F.lit(float("nan")).alias("prediction")), float("nan")
    total, m = float(g["N"]), float(g["M"])
    mu = g["S"] / total
    within = (g["SS"] - g["SM"]) / max(total - m, 1.0)
    between = (g["SM"] - total * mu * mu) / total - within * m / total
    lam = within / between if between > 0 else float("inf")
    if np.isinf(lam):
        pred = F.lit(mu)
    else:
        pred = F.lit(mu) + (F.col("s") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(lam))
    per_movie.unpersist()
    return per_movie.select("movie_id", pred.alias("prediction")), mu


def split_by_time(spark: SparkSession, data_dir: str, split: str) -> tuple[DataFrame, DataFrame]:
    """Current ratings from before ``split``, and the later ones whose user and movie both have an earlier one."""
    cells = readers.read_ratings(spark, data_dir).rows.select("user_id", "movie_id", "rating", "rated_at")
    cells = cut_lineage(cells.withColumn("_train", F.col("rated_at") < F.lit(split).cast("timestamp_ntz")))
    train = cells.where(F.col("_train"))
    test = (
        cells.where(~F.col("_train"))
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    )
    return train, test


def heldout_rating_model(spark: SparkSession, data_dir: str, split: str = HELDOUT_SPLIT) -> DataFrame:
    """Score a shrunk movie-mean model on ratings after ``split`` against plain means.

    Training cells are the current ratings rated before ``split``; test
    cells are those on or after it whose user and movie both have training
    cells.  The baseline predicts each movie's mean training rating; the
    model shrinks those means toward the global mean (empirical Bayes).
    """
    train, test = split_by_time(spark, data_dir, split)
    baseline = train.groupBy("movie_id").agg(F.avg("rating").alias("_base"))
    model, _ = shrunk_movie_means(train)
    scored = test.join(baseline, "movie_id").join(model, "movie_id")
    return scored.agg(
        F.count("*").alias("test_cells"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_base"), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("model_rmse"),
    )


def uv_rank_selection_job(
    spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (1, 2, 3, 4), split: str = HELDOUT_SPLIT
) -> DataFrame:
    """Error of the UV decomposition on later ratings for each rank, the best one marked.

    Every rank is fitted to the ratings before ``split`` only.  Predictions for the
    later ones are kept within the range of ratings.  The best rank has the lowest
    error, ties going to the lower rank; without later ratings there is none.
    """
    train, test = split_by_time(spark, data_dir, split)
    test = cut_lineage(test)
    rows = []
    for rank in ranks:
        model = fz.uv_decompose(train, rank, ITERATIONS)
        fitted = model.trace.orderBy(F.col("iteration").desc()).first()
        guess = F.least(F.greatest("prediction", F.lit(readers.VALID_RATING_MIN)), F.lit(readers.VALID_RATING_MAX))
        cells, error = fz.predict(test, model.users, model.items).agg(
            F.count("*"), F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))
        ).first()
        rows.append((rank, fitted["rmse"], cells, error))
    best = min((r for r in rows if r[3] is not None), key=lambda r: (r[3], r[0]), default=None)
    return spark.createDataFrame(
        [(*r, r is best) for r in rows], "rank int, train_rmse double, test_cells long, test_rmse double, best boolean"
    )


def recommendation_backtest_job(spark: SparkSession, data_dir: str, k: int = 10, split: str = HELDOUT_SPLIT) -> DataFrame:
    """How many later ratings the top recommendations of ALS and of plain popularity would have found.

    Both models see only the ratings before ``split`` and recommend ``k`` movies,
    not rated by then, to every user with a later rating.  Popularity is a model with
    one factor: the number of ratings of a movie.
    """
    train, test = split_by_time(spark, data_dir, split)
    test = cut_lineage(test.select("user_id", "movie_id"))
    asked = cut_lineage(test.select("user_id").distinct())
    seen = train.join(asked, "user_id", "left_semi").groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("seen"))
    fitted = fz.als(train, ALS_RANK, ITERATIONS, REG)
    counts = train.groupBy("movie_id").agg(F.array(F.count("*").cast("double")).alias("features"))
    models = {
        "als": (fitted.users.join(asked, "user_id", "left_semi"), fitted.items),
        "popular": (fz.ones_factors(asked, "user_id", 1), counts),
    }
    offered = None
    for name, (users, items) in models.items():
        top = top_unseen(users, items, seen, k, decimals=9).select(F.lit(name).alias("model"), "user_id", "movie_id")
        offered = top if offered is None else offered.unionByName(top)
    found = offered.join(test.withColumn("_hit", F.lit(1)), ["user_id", "movie_id"], "left")
    per_model = found.groupBy("model").agg(F.count("*").alias("recommended"), F.count("_hit").alias("hits"))
    names = spark.createDataFrame([(name,) for name in models], "model string")
    rows = names.join(per_model, "model", "left").na.fill(0, ["recommended", "hits"])
    rows = rows.withColumn("users", F.lit(asked.count())).withColumn("test_cells", F.lit(test.count()))
    return rows.select(
        "model", F.col("users").cast("long"), "recommended", F.col("test_cells").cast("long"), "hits",
        F.try_divide("hits", "recommended").alias("precision"), F.try_divide("hits", "test_cells").alias("recall"),
    )


def ratings_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_unit: str = "month"
) -> DataFrame:
    """Merge received ratings, in batches by ``ingested_at``, into a stored table.

    Invalid rows of a batch go to ``quarantine/batch=<period>``.  A run merges all
    batches that are new in one pass, writes the next ``current/version=<n>`` and then
    notes every batch's row count and checksum in ``applied/version=<n>``.  A rerun skips
    batches that are noted as they are now; one that has since received more rows, or
    was interrupted, is merged again, which changes nothing for rows merged before.
    The merge keeps per (user, movie) the valid row with the latest rated_at,
    then ingested_at, then rating, so a late older rating never replaces a
    newer one.
    """
    from lodestone.session import path_exists

    out = out_dir or work_dir(spark, "ratings_upsert_job")
    raw = load_table(spark, data_dir, "ratings")
    batch_col = F.date_trunc(batch_unit, F.col("ingested_at")).cast("string")
    checksum = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).cast("string")
    batches = raw.groupBy(batch_col.alias("batch")).agg(F.count("*").alias("n"), checksum.alias("checksum")).collect()
    notes = f"{out}/applied"
    applied = spark.read.parquet(notes).collect() if path_exists(spark, notes) else []
    known = {(r.batch, r.n, r.checksum) for r in applied}
    version = max([r.number for r in applied], default=0)
    new = [tuple(b) for b in batches if tuple(b) not in known]
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    if not new:
        return spark.read.parquet(f"{out}/current/version={version}").select(columns) if version else readers.latest_ratings(raw.limit(0)).select(columns)

    name = F.coalesce(batch_col, F.lit("none"))
    received = raw.withColumn("batch", F.regexp_replace(name, "[^0-9A-Za-z]", "")).where(name.isin([b[0] or "none" for b in new]))
    parsed = readers.clean_ratings(received)
    parsed.quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/quarantine")
    merged = parsed.rows.select(*columns, "ingested_at")
    if version:
        merged = spark.read.parquet(f"{out}/current/version={version}").select(merged.columns).unionByName(merged)
        latest = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("w")
        merged = merged.groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "w.rating", "w.rated_at", "w.ingested_at")
    current = f"{out}/current/version={version + 1}"
    merged.write.mode("overwrite").parquet(current)
    note = spark.createDataFrame([(*b, version + 1) for b in new], "batch string, n long, checksum string, number long")
    note.write.mode("overwrite").parquet(f"{notes}/version={version + 1}")
    return spark.read.parquet(current).select(columns)
