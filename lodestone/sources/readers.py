"""Readers that turn the raw tables into clean operator inputs.

Each reader returns a :class:`Parsed` pair: the clean rows and a quarantine
table of the rows that were rejected, with the reason.  Nothing is dropped
silently.  All parsing is column expressions evaluated where the data lies;
the only shuffles are the ones that deduplicate or combine rows by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import (
    all_decimal,
    exact_sum,
    is_decimal_integer,
    non_empty,
    split_tokens,
    to_sorted_ids,
)
from lodestone.session import load_table


@dataclass
class Parsed:
    """Clean rows and the quarantined rows of one read."""

    rows: DataFrame
    quarantine: DataFrame

    def keep_quarantine(self, path: str) -> DataFrame:
        """Write the rejected rows to ``path`` as Parquet and return the clean ones."""
        self.quarantine.write.mode("overwrite").parquet(path)
        return self.rows


# Columns of the raw tables.  A table that stores another type under one of these
# names fails to read instead of being converted silently.
MATRIX_CELLS = "entry_id bigint, matrix string, row_id bigint, col_id bigint, value bigint, written_at timestamp_ntz"
BASKET_LINES = "basket_id bigint, store_id int, closed_at timestamp_ntz, received_at timestamp_ntz, line string"
USER_SET_LINES = "line_no bigint, line string"
WORD_COUNTS = "doc_id bigint, word_id bigint, count bigint"
RATINGS = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz, source string"
)


# --------------------------------------------------------------------------- matrix cells


def clean_matrix_cells(raw: DataFrame) -> Parsed:
    """One value per (matrix, row_id, col_id) from raw matrix entries.

    Rows with a NULL value or a matrix other than ``A`` / ``B`` are
    quarantined.  Rows with the same ``entry_id`` are copies and count once;
    the remaining values of a coordinate are summed in exact 64-bit
    arithmetic (overflow raises).  Both aggregations run on one hash
    partitioning by coordinate, so the read costs a single shuffle.
    """
    cells = raw.select("entry_id", "matrix", "row_id", "col_id", "value", "written_at")
    bad = F.col("value").isNull() | ~F.coalesce(F.col("matrix").isin("A", "B"), F.lit(False))
    quarantine = cells.where(bad).withColumn(
        "reason", F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("unknown_matrix"))
    )
    coord = ["matrix", "row_id", "col_id"]
    entries = (
        cells.where(~bad)
        .repartition(*coord)
        .groupBy(*coord, "entry_id")
        .agg(F.first("value").alias("value"))
    )
    rows = entries.groupBy(*coord).agg(
        exact_sum("value").alias("value"), F.count("*").alias("entries")
    )
    return Parsed(rows, quarantine)


def read_matrix_cells(spark: SparkSession, data_dir: str) -> Parsed:
    """Read ``matrix_cells`` and clean it with :func:`clean_matrix_cells`."""
    return clean_matrix_cells(load_table(spark, data_dir, "matrix_cells", MATRIX_CELLS))


def dated_matrix_entries(raw: DataFrame) -> DataFrame:
    """``(matrix, row_id, col_id, day, value)``: what the valid entries written on a day add to a coordinate."""
    valid = raw.where(F.col("value").isNotNull() & F.col("matrix").isin("A", "B"))
    coord = ["matrix", "row_id", "col_id"]
    first = F.min(F.struct("written_at", "value")).alias("e")
    entries = valid.repartition(*coord).groupBy(*coord, "entry_id").agg(first)
    return entries.groupBy(*coord, F.to_date("e.written_at").alias("day")).agg(exact_sum("e.value").alias("value"))


def last_written_cells(raw: DataFrame) -> DataFrame:
    """One value per coordinate: the row with the latest ``written_at`` wins.

    NULL values are ignored and copies of an entry count once; ties on
    ``written_at`` go to the larger ``entry_id``.  A single aggregation of
    ``max(struct(...))`` picks the winner with map-side partial aggregation.
    """
    win = F.max(F.struct("written_at", "entry_id", "value")).alias("w")
    return (
        raw.where(F.col("value").isNotNull())
        .groupBy("matrix", "row_id", "col_id")
        .agg(win)
        .select("matrix", "row_id", "col_id", F.col("w.value").alias("value"), F.col("w.entry_id").alias("entry_id"))
    )


# --------------------------------------------------------------------------- baskets


def parse_basket_lines(raw: DataFrame) -> DataFrame:
    """Per-row parse of basket lines, before deduplication.

    Adds ``tokens`` (trimmed, empty ones dropped), ``reason`` (NULL for a
    valid line, else ``null`` / ``empty`` / ``junk``) and ``items`` (distinct
    ids ascending, valid lines only).
    """
    tokens = non_empty(split_tokens(F.col("line")))
    parsed = raw.withColumn("tokens", tokens)
    reason = (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(F.size("tokens") == 0, F.lit("empty"))
        .when(~all_decimal(F.col("tokens")), F.lit("junk"))
    )
    parsed = parsed.withColumn("reason", reason)
    return parsed.withColumn(
        "items", F.when(F.col("reason").isNull(), to_sorted_ids(F.col("tokens")))
    )


def clean_basket_lines(raw: DataFrame) -> Parsed:
    """Baskets of distinct item ids, one row per valid ``basket_id``.

    A line is valid when, split on commas with tokens trimmed and empty
    tokens dropped, at least one token remains and all are decimal integers.
    Rows repeated with the same ``basket_id`` are copies and count once.
    Other columns of the raw table (``store_id``, ``closed_at``, ...) are kept.
    """
    parsed = parse_basket_lines(raw)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("basket_id", "line", "reason")
    keep = [c for c in raw.columns if c not in ("line",)]
    rows = (
        parsed.where(F.col("reason").isNull())
        .select(*keep, "items")
        .dropDuplicates(["basket_id"])
        .withColumn("n_items", F.size("items"))
    )
    return Parsed(rows, quarantine)


def read_basket_lines(spark: SparkSession, data_dir: str) -> Parsed:
    """Read ``basket_lines`` and parse it with :func:`clean_basket_lines`."""
    return clean_basket_lines(load_table(spark, data_dir, "basket_lines", BASKET_LINES))


# --------------------------------------------------------------------------- user sets


def parse_user_set_lines(raw: DataFrame) -> DataFrame:
    """Per-row parse of ``U<user>,movie,...`` lines.

    Adds ``reason`` (NULL when valid, else ``bad_tag`` / ``junk``), ``user_id``
    and ``movies`` (distinct movie ids ascending; empty when the line names
    none).
    """
    tokens = split_tokens(F.col("line"))
    parsed = raw.withColumn("_tok", tokens)
    tag = F.element_at("_tok", 1)
    rest = non_empty(F.slice("_tok", 2, F.greatest(F.size("_tok"), F.lit(1))))
    valid_tag = tag.rlike(r"^[Uu][0-9]+$") & F.substring(tag, F.lit(2), F.length(tag)).try_cast("bigint").isNotNull()
    parsed = parsed.withColumn("_rest", rest).withColumn(
        "reason",
        F.when(F.col("line").isNull() | ~F.coalesce(valid_tag, F.lit(False)), F.lit("bad_tag"))
        .when(~F.forall("_rest", is_decimal_integer), F.lit("junk")),
    )
    return (
        parsed.withColumn(
            "user_id", F.when(F.col("reason").isNull(), F.substring(tag, F.lit(2), F.length(tag)).cast("bigint"))
        )
        .withColumn("movies", F.when(F.col("reason").isNull(), to_sorted_ids(F.col("_rest"))))
        .drop("_tok", "_rest")
    )


def clean_user_set_lines(raw: DataFrame) -> Parsed:
    """One movie set per user, the union over all of the user's valid lines.

    Invalid lines are quarantined with their ``line_no``.  The union runs as
    one aggregation per user that moves one row per line (not per movie);
    a set is bounded by the movie catalogue.  Users whose union is empty are
    left out.
    """
    parsed = parse_user_set_lines(raw)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    rows = (
        parsed.where(F.col("reason").isNull() & (F.size("movies") > 0))
        .groupBy("user_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("movies")))).alias("movies"))
        .withColumn("n_movies", F.size("movies"))
    )
    return Parsed(rows, quarantine)


def read_user_set_lines(spark: SparkSession, data_dir: str) -> Parsed:
    """Read ``user_set_lines`` and parse it with :func:`clean_user_set_lines`."""
    return clean_user_set_lines(load_table(spark, data_dir, "user_set_lines", USER_SET_LINES))


# --------------------------------------------------------------------------- word counts


def clean_word_counts(raw: DataFrame, doc: str = "doc_id", word: str = "word_id", count: str = "count") -> Parsed:
    """One positive total count per (document, word).

    Every row adds, repeats included.  Totals of 0 are absent; negative
    totals are quarantined.
    """
    totals = raw.groupBy(doc, word).agg(exact_sum(count).alias("count"))
    return Parsed(totals.where(F.col("count") > 0), totals.where(F.col("count") < 0))


def read_word_counts(spark: SparkSession, data_dir: str) -> Parsed:
    """Read ``word_counts`` and clean it with :func:`clean_word_counts`."""
    return clean_word_counts(load_table(spark, data_dir, "word_counts", WORD_COUNTS))


# --------------------------------------------------------------------------- ratings

VALID_RATING_MIN = 1.0
VALID_RATING_MAX = 5.0


def valid_rating(c: str = "rating") -> F.Column:
    """A rating is usable when it is present and within 1..5 stars."""
    return F.col(c).isNotNull() & (F.col(c) >= VALID_RATING_MIN) & (F.col(c) <= VALID_RATING_MAX)


def latest_ratings(raw: DataFrame) -> DataFrame:
    """The current rating per (user_id, movie_id) from valid rows.

    The latest ``rated_at`` wins, ties to the latest ``ingested_at``, then the
    higher rating.  ``max(struct)`` does this in one aggregation whose
    partial step runs before the shuffle.
    """
    win = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("w")
    return (
        raw.where(valid_rating())
        .groupBy("user_id", "movie_id")
        .agg(win)
        .select(
            "user_id",
            "movie_id",
            F.col("w.rating").alias("rating"),
            F.col("w.rated_at").alias("rated_at"),
            F.col("w.ingested_at").alias("ingested_at"),
        )
    )


def clean_ratings(raw: DataFrame) -> Parsed:
    """Current rating cells plus the quarantined invalid rating rows."""
    quarantine = raw.where(~F.coalesce(valid_rating(), F.lit(False)))
    return Parsed(latest_ratings(raw), quarantine)


def read_ratings(spark: SparkSession, data_dir: str) -> Parsed:
    """Read ``ratings`` and reduce it with :func:`clean_ratings`."""
    return clean_ratings(load_table(spark, data_dir, "ratings", RATINGS))
