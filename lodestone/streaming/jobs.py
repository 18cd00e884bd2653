"""Streaming jobs: incremental item support, rating statistics, user sets,
MinHash signatures, matrix sums, daily top movies and document assignment.

Each job reads a table as a stream, keeps its running state in Spark's state
store (deduplication and aggregation state), writes changed rows per
micro-batch to an idempotent changelog (see
:mod:`lodestone.streaming.changelog`) and returns the current result read
back from it.  Rerunning with the same ``out_dir`` resumes from the
checkpoint and adds nothing twice.  No watermark drops late rows: a late
basket or view still updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import round_distance
from lodestone.operators import kmeans as km
from lodestone.operators import text as tx
from lodestone.session import work_dir
from lodestone.sources import readers
from lodestone.streaming.changelog import changelog_sink, latest, run_to_end, stream_table


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def _quarantine(df: DataFrame, out: str) -> None:
    """Append rejected rows to ``out/quarantine`` (file sink, exactly once)."""
    run_to_end(df, f"{out}/_checkpoints/quarantine", output_mode="append", sink_path=f"{out}/quarantine")


def _valid_baskets(spark: SparkSession, data_dir: str, out: str, max_files: int | None) -> DataFrame:
    raw = stream_table(spark, data_dir, "basket_lines", max_files)
    parsed = readers.parse_basket_lines(raw)
    _quarantine(parsed.where(F.col("reason").isNotNull()).select("basket_id", "line", "reason"), out)
    return parsed.where(F.col("reason").isNull()).select("basket_id", "closed_at", "items").dropDuplicates(["basket_id"])


def streaming_item_support(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running number of distinct valid baskets per item.

    A basket id seen in an earlier micro-batch is dropped by the streaming
    deduplication state, so replays and repeats add nothing.
    """
    out = _dirs(spark, "streaming_item_support", out_dir)
    baskets = _valid_baskets(spark, data_dir, out, max_files_per_trigger)
    counts = baskets.select(F.explode("items").alias("item_id")).groupBy("item_id").agg(F.count("*").alias("baskets"))
    run_to_end(counts, f"{out}/_checkpoints/counts", changelog_sink(f"{out}/counts"))
    return latest(spark, f"{out}/counts", ["item_id"])


def streaming_daily_item_support(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running distinct valid baskets per (closing day, item), late baskets included."""
    out = _dirs(spark, "streaming_daily_item_support", out_dir)
    baskets = _valid_baskets(spark, data_dir, out, max_files_per_trigger)
    counts = (
        baskets.select(F.to_date("closed_at").alias("day"), F.explode("items").alias("item_id"))
        .groupBy("day", "item_id")
        .agg(F.count("*").alias("baskets"))
    )
    run_to_end(counts, f"{out}/_checkpoints/counts", changelog_sink(f"{out}/counts"))
    return latest(spark, f"{out}/counts", ["day", "item_id"])


def streaming_movie_rating_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-movie count and mean of the users' current ratings.

    The stream keeps the current rating per (user, movie) as aggregation
    state (latest rated_at, then ingested_at, then rating), so a late older
    rating changes nothing; the per-movie statistics are computed over the
    stored current ratings.
    """
    out = _dirs(spark, "streaming_movie_rating_stats", out_dir)
    raw = stream_table(spark, data_dir, "ratings", max_files_per_trigger)
    current = (
        raw.where(readers.valid_rating())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("w"))
        .select("user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at"))
    )
    run_to_end(current, f"{out}/_checkpoints/current", changelog_sink(f"{out}/current"))
    table = latest(spark, f"{out}/current", ["user_id", "movie_id"])
    return table.groupBy("movie_id").agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"))


def _known_views(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    raw = stream_table(spark, data_dir, "views", max_files)
    return raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


def streaming_user_set_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each user's watched-movie set and latest view start, upserted per micro-batch."""
    out = _dirs(spark, "streaming_user_set_upsert", out_dir)
    views = _known_views(spark, data_dir, max_files_per_trigger)
    sets = views.groupBy("user_id").agg(
        F.collect_set("movie_id").alias("movies"), F.max("started_at").alias("last_started_at")
    )
    run_to_end(sets, f"{out}/_checkpoints/sets", changelog_sink(f"{out}/sets"))
    table = latest(spark, f"{out}/sets", ["user_id"])
    return table.select(
        "user_id",
        F.array_sort("movies").alias("movies"),
        F.size("movies").alias("n_movies"),
        "last_started_at",
    )


def streaming_minhash_signatures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    n: int = 20,
    a: int = 3,
    b: int = 13,
    modulus: int = 100,
) -> DataFrame:
    """Each user's 20 MinHash values, kept as running minima.

    Each view contributes its movie's 20 hash values and the state keeps the
    per-position minimum, so a new movie can only lower a value and any
    batch split, order or replay gives the same signature.
    """
    out = _dirs(spark, "streaming_minhash_signatures", out_dir)
    views = _known_views(spark, data_dir, max_files_per_trigger)
    m = F.lit(modulus).cast("bigint")
    x = F.pmod(F.col("movie_id"), m)
    hashes = [F.min(F.pmod(x * F.lit(a % modulus) + F.lit((b * i) % modulus), m)).alias(f"h{i}") for i in range(n)]
    sigs = views.groupBy("user_id").agg(*hashes)
    run_to_end(sigs, f"{out}/_checkpoints/signatures", changelog_sink(f"{out}/signatures"))
    table = latest(spark, f"{out}/signatures", ["user_id"])
    return table.select("user_id", F.array(*[F.col(f"h{i}") for i in range(n)]).alias("signature"))


def streaming_matrix_accumulate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running exact sum per matrix coordinate; resent entry ids add nothing."""
    out = _dirs(spark, "streaming_matrix_accumulate", out_dir)
    raw = stream_table(spark, data_dir, "matrix_cells", max_files_per_trigger)
    _quarantine(raw.where(F.col("value").isNull()), out)
    sums = (
        raw.where(F.col("value").isNotNull())
        .dropDuplicates(["entry_id"])
        .groupBy("matrix", "row_id", "col_id")
        .agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value"))  # totals on the way may exceed 64 bits
    )
    run_to_end(sums, f"{out}/_checkpoints/sums", changelog_sink(f"{out}/sums"))
    return latest(spark, f"{out}/sums", ["matrix", "row_id", "col_id"]).withColumn("value", F.col("value").cast("bigint"))


def streaming_daily_top_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, k: int = 10
) -> DataFrame:
    """Per day of ``started_at``, the ten movies with the most distinct viewers.

    The stream keeps distinct (day, movie, user) triples and per (day, movie)
    viewer counts as state; late views revise their own day.  Ranking runs
    over the stored counts.
    """
    out = _dirs(spark, "streaming_daily_top_movies", out_dir)
    views = _known_views(spark, data_dir, max_files_per_trigger).dropDuplicates(["view_id"])
    triples = views.select(F.to_date("started_at").alias("day"), "movie_id", "user_id").dropDuplicates(
        ["day", "movie_id", "user_id"]
    )
    counts = triples.groupBy("day", "movie_id").agg(F.count("*").alias("viewers"))
    run_to_end(counts, f"{out}/_checkpoints/counts", changelog_sink(f"{out}/counts"))
    table = latest(spark, f"{out}/counts", ["day", "movie_id"])
    w = Window.partitionBy("day").orderBy(F.col("viewers").desc(), F.col("movie_id").asc())
    return table.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "movie_id", "viewers"
    )


def streaming_assign_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Assign streamed documents to fixed k-means centroids.

    The centroids and idf come from a batch run over the whole table and
    stay fixed.  The stream keeps each (document, word) total as state; per
    micro-batch, the documents it touched are re-read in full from the
    stored totals, re-weighted, scaled to unit length and re-assigned.
    """
    out = _dirs(spark, "streaming_assign_documents", out_dir)
    counts = readers.read_word_counts(spark, data_dir).rows.select(
        "doc_id", F.col("word_id").alias("term"), F.col("count").alias("tf")
    )
    idf = tx.document_frequency(counts).select("term", "idf", "df")
    idf.write.mode("overwrite").parquet(f"{out}/idf")
    vectors = tx.unit_tfidf(counts).select(F.col("doc_id").alias("id"), F.col("term").alias("dim"), "weight")
    model = km.kmeans(vectors, k)
    model.centroids.write.mode("overwrite").parquet(f"{out}/centroids")
    idf = spark.read.parquet(f"{out}/idf")
    centroids = spark.read.parquet(f"{out}/centroids")
    k_eff = model.seeds.count()

    raw = stream_table(spark, data_dir, "word_counts", max_files_per_trigger)
    totals = raw.groupBy("doc_id", "word_id").agg(F.sum("count").cast("bigint").alias("count"))
    totals_path = f"{out}/totals"

    def assign_touched(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("doc_id").distinct()
        full = latest(spark, totals_path, ["doc_id", "word_id"]).join(touched, "doc_id", "left_semi")
        bag = full.where(F.col("count") > 0).select("doc_id", F.col("word_id").alias("term"), F.col("count").alias("tf"))
        vecs = tx.l2_normalize(tx.tfidf(tx.by_document(bag), idf)).select(
            F.col("doc_id").alias("id"), F.col("term").alias("dim"), "weight"
        )
        assigned = km.assign(vecs, centroids, k_eff)
        lost = touched.join(vecs.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti")
        rows = assigned.select(F.col("id").alias("doc_id"), "cluster_id", "distance", F.lit(True).alias("present"))
        gone = lost.select("doc_id", F.lit(None).cast("int").alias("cluster_id"), F.lit(None).cast("double").alias("distance"), F.lit(False).alias("present"))
        rows.unionByName(gone).write.mode("overwrite").parquet(f"{out}/assignments/batch={batch_id}")

    run_to_end(totals, f"{out}/_checkpoints/totals", changelog_sink(totals_path, after=assign_touched))
    table = latest(spark, f"{out}/assignments", ["doc_id"])
    return table.where(F.col("present")).select("doc_id", "cluster_id", round_distance(F.col("distance")).alias("distance"))
