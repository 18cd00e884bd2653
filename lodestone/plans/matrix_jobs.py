"""Sparse matrix queries: the A·B product job and the Gram and co-occurrence
matrices derived from ratings, views, baskets and order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestone.operators import matrix as mx
from lodestone.session import cut_lineage, load_table, path_exists, work_dir
from lodestone.sources import readers, writers


def _clean_cells(spark: SparkSession, data_dir: str) -> readers.Parsed:
    return readers.read_matrix_cells(spark, data_dir)


def _operands(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    a = cells.where(F.col("matrix") == "A").select("row_id", "col_id", "value")
    b = cells.where(F.col("matrix") == "B").select("row_id", "col_id", "value")
    return a, b


def read_matrix_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean summed value per (matrix, row, column), with its entry count.

    Rejected rows are written to ``quarantine/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "read_matrix_cells")
    return _clean_cells(spark, data_dir).keep_quarantine(f"{out}/quarantine")


def matrix_cells_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per coordinate: the entry written last, instead of a sum."""
    return readers.last_written_cells(load_table(spark, data_dir, "matrix_cells"))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both matrices with row and column indices swapped."""
    return mx.transpose(_clean_cells(spark, data_dir).rows.select("matrix", "row_id", "col_id", "value")).select(
        "matrix", "row_id", "col_id", "value"
    )


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partial product ``A[i,k]·B[k,j]`` over a shared inner index."""
    a, b = _operands(_clean_cells(spark, data_dir).rows)
    return mx.partial_products(a, b, salted=True)


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """``C = A·B`` as a cell table, cancelled zeros kept."""
    a, b = _operands(_clean_cells(spark, data_dir).rows)
    return mx.matmul(a, b, salted=True)


def matrix_product_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read A and B, multiply, and write ``quarantine/``, ``product/`` and ``text/``."""
    out = out_dir or work_dir(spark, "matrix_product_job")
    parsed = _clean_cells(spark, data_dir)
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    a, b = _operands(parsed.rows)
    mx.matmul(a, b, salted=True).write.mode("overwrite").parquet(f"{out}/product")
    product = spark.read.parquet(f"{out}/product")
    writers.write_cells(product, f"{out}/text")
    return product


def matrix_product_two_stage_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: int = 2
) -> DataFrame:
    """The product in two restartable stages.

    Stage one writes every partial product to ``partials/``; stage two reads
    only that folder and sums per cell into ``product/`` and ``text/``.  A
    stage is complete when its folder holds the ``_SUCCESS`` marker that
    Spark writes on commit; a rerun with the same ``out_dir`` skips complete
    stages and redoes (overwrites) an interrupted one, so no partial product
    is counted twice.
    """
    out = out_dir or work_dir(spark, "matrix_product_two_stage_job")
    partials = f"{out}/partials"
    if not path_exists(spark, f"{partials}/_SUCCESS"):
        parsed = _clean_cells(spark, data_dir)
        parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
        a, b = _operands(parsed.rows)
        mx.partial_products(a, b, salted=True).write.mode("overwrite").parquet(partials)
    if stages < 2:
        return spark.read.parquet(partials)
    product_dir = f"{out}/product"
    if not path_exists(spark, f"{product_dir}/_SUCCESS"):
        mx.sum_products(spark.read.parquet(partials)).write.mode("overwrite").parquet(product_dir)
    product = spark.read.parquet(product_dir)
    if not path_exists(spark, f"{out}/text/_SUCCESS"):
        writers.write_cells(product, f"{out}/text")
    return product


def matrix_product_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cells of ``C = A·B`` that each day's new matrix entries add or change.

    A partial product counts from the day on which the later of its two entries was
    written, so one product over dated entries gives the changes of all its days at
    once.  Entries are taken month by month: those of a month meet all entries so
    far, their changes go to ``changes/month=<m>`` and the product after it to
    ``product/month=<m>`` under ``out_dir``.  A month with both is complete and is
    skipped by a rerun; an interrupted one is written anew.  Rejected entries are in
    ``quarantine/``.
    """
    out = out_dir or work_dir(spark, "matrix_product_changes_job")
    raw = load_table(spark, data_dir, "matrix_cells", readers.MATRIX_CELLS)
    readers.clean_matrix_cells(raw).quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    entries = cut_lineage(readers.dated_matrix_entries(raw).withColumn("month", F.date_format("day", "yyyy-MM")))
    columns = "day date, row_id long, col_id long, old_value long, new_value long"
    product = spark.createDataFrame([], "row_id long, col_id long, value long")
    written = []
    for month in [r.month for r in entries.select("month").distinct().orderBy("month").collect()]:
        changes, after = f"{out}/changes/month={month}", f"{out}/product/month={month}"
        if not path_exists(spark, f"{after}/_SUCCESS"):
            earlier, new = entries.where(F.col("month") < month), entries.where(F.col("month") == month)
            (new_a, new_b), (old_a, _) = _dated_operands(new), _dated_operands(earlier)
            _, all_b = _dated_operands(entries.where(F.col("month") <= month))
            products = mx.partial_products(new_a, all_b, salted=True).unionByName(mx.partial_products(old_a, new_b, salted=True))
            mx.product_changes(products, product).write.mode("overwrite").parquet(changes)
            last = spark.read.schema(columns).parquet(changes).groupBy("row_id", "col_id").agg(F.max_by("new_value", "day").alias("_new"))
            product.join(last, ["row_id", "col_id"], "full").select(
                "row_id", "col_id", F.coalesce("_new", "value").alias("value")
            ).write.mode("overwrite").parquet(after)
        product = spark.read.parquet(after)
        written.append(changes)
    return spark.read.schema(columns).parquet(*written) if written else spark.createDataFrame([], columns)


def _dated_operands(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tuple(
        entries.where(F.col("matrix") == m).select("row_id", "col_id", "value", F.col("day").alias(f"day_{m.lower()}")) for m in "AB"
    )


def write_cells_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``i,j<TAB>v`` lines of the product job, read back from its text folder."""
    out = work_dir(spark, "write_cells_text")
    matrix_product_job(spark, data_dir, out)
    return writers.read_lines(spark, f"{out}/text")


def supplier_part_line_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """(supplier × part summed quantity) · (part × line number line count).

    Both operands come from ``lineitem`` and are joined on the part; the
    order lines are hash-partitioned by part once, so both aggregations and
    the join reuse that partitioning and only the final sum shuffles again.
    """
    li = (
        load_table(spark, data_dir, "lineitem")
        .select("l_suppkey", "l_partkey", "l_linenumber", "l_quantity")
        .repartition("l_partkey")
    )
    a = li.groupBy("l_suppkey", "l_partkey").agg(F.sum("l_quantity").cast("bigint").alias("_a"))
    b = li.groupBy("l_partkey", "l_linenumber").agg(F.count("*").alias("_b"))
    return (
        a.join(b, "l_partkey")
        .groupBy(F.col("l_suppkey").alias("supplier_id"), F.col("l_linenumber").alias("line_number"))
        .agg(F.sum(F.col("_a") * F.col("_b")).cast("bigint").alias("value"))
    )


def rating_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RᵀR`` of the current ratings: per ordered movie pair, Σ r_a·r_b and co-raters."""
    ratings = readers.read_ratings(spark, data_dir).rows
    g = mx.gram(ratings, "user_id", "movie_id", "rating", ordered=False)
    return g.select(
        F.col("dim_a").alias("movie_a"), F.col("dim_b").alias("movie_b"), "value", F.col("n").alias("co_raters")
    )


def movie_similarity_from_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies whose rating columns are most cosine-similar to each movie.

    ``cosine = G[a,b] / sqrt(G[a,a]·G[b,b])`` over the Gram matrix ``RᵀR`` of
    the current ratings; only pairs with a common rater appear.  The squared
    column norms come straight from the ratings (one row per movie, so the
    adaptive planner broadcasts them only when they are small), not from a
    second pass over the pair table.  The per-movie ranking keeps ``k`` rows
    per group with a window limit, so a movie with many neighbours never
    sends more than its own pairs to one task.  Ties rank by ``movie_b``.
    """
    ratings = readers.read_ratings(spark, data_dir).rows
    norms = ratings.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("sq"))
    pairs = mx.gram(ratings, "user_id", "movie_id", "rating", ordered=False).where(F.col("dim_a") != F.col("dim_b"))
    na = norms.select(F.col("movie_id").alias("dim_a"), F.col("sq").alias("sq_a"))
    nb = norms.select(F.col("movie_id").alias("dim_b"), F.col("sq").alias("sq_b"))
    scored = (
        pairs.join(na, "dim_a")
        .join(nb, "dim_b")
        .select(
            F.col("dim_a").alias("movie_a"),
            F.col("dim_b").alias("movie_b"),
            (F.col("value") / F.sqrt(F.col("sq_a") * F.col("sq_b"))).alias("cosine"),
            F.col("n").alias("co_raters"),
        )
    )
    order = Window.partitionBy("movie_a").orderBy(F.col("cosine").desc(), F.col("movie_b").asc())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def movie_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``XᵀX`` of who watched what: distinct co-viewers per movie pair ``a < b``."""
    views = load_table(spark, data_dir, "views").select("user_id", "movie_id")
    watched = views.where(F.col("user_id").isNotNull()).distinct()
    return mx.gram(watched, "user_id", "movie_id", ordered=True).select(
        F.col("dim_a").alias("movie_a"), F.col("dim_b").alias("movie_b"), F.col("n").alias("users")
    )


def item_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets holding both items, for every item pair ``a < b`` that co-occurs.

    Pairs are formed inside each basket's sorted item array (no self-join,
    no shuffle) and then counted with map-side partial aggregation.
    """
    baskets = readers.read_basket_lines(spark, data_dir).rows
    return count_pairs_in_arrays(baskets, "items").select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("n").alias("baskets")
    )


def count_pairs_in_arrays(df: DataFrame, items: str) -> DataFrame:
    """``(a, b, n)``: how many rows' sorted distinct arrays hold both ``a < b``."""
    idx = F.sequence(F.lit(1), F.size(items))
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(items, i + 1, F.greatest(F.size(items) - i, F.lit(0))),
                lambda y: F.struct(F.element_at(items, i).alias("a"), y.alias("b")),
            ),
        )
    )
    return (
        df.where(F.size(items) >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
        .agg(F.count("*").alias("n"))
    )
