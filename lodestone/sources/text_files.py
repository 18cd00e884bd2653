"""Readers of folders of text lines.

Each takes a path (a file, a folder or a pattern, on any file system Spark can
read) and returns clean rows with a quarantine of the lines that don't parse.
Line syntax is the same as in the raw tables, so both share their parsers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import exact_sum, is_decimal_integer, split_tokens, trim_ws
from lodestone.sources.readers import Parsed, parse_basket_lines, parse_user_set_lines

LINES = "line string"
# Digits with an optional sign, decimal point and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files, as a ``line`` column."""
    return spark.read.schema(LINES).text(path)


def _cells(spark: SparkSession, path: str, value_type: str, valid_value: Callable[[Column], Column]) -> Parsed:
    """``(row_id, col_id, value)`` of ``i,j,v`` lines, repeats included."""
    lines = read_lines(spark, path).withColumn("_t", split_tokens(F.col("line")))
    i, j, v = (F.get("_t", F.lit(n)) for n in range(3))
    valid = (F.size("_t") == 3) & is_decimal_integer(i) & is_decimal_integer(j) & valid_value(v)
    checked = lines.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = checked.where("_valid").select(
        i.try_cast("bigint").alias("row_id"), j.try_cast("bigint").alias("col_id"), v.try_cast(value_type).alias("value")
    )
    return Parsed(rows, checked.where("not _valid").select("line"))


def read_cell_files(spark: SparkSession, path: str) -> Parsed:
    """A sparse integer matrix from ``i,j,v`` lines: ``(row_id, col_id, value)``.

    Values at one coordinate are summed exactly; a sum beyond 64 bits is an
    error, and a sum of 0 stays.
    """
    cells = _cells(spark, path, "bigint", is_decimal_integer)
    return Parsed(cells.rows.groupBy("row_id", "col_id").agg(exact_sum("value").alias("value")), cells.quarantine)


def _inside(index: str, size: int) -> Column:
    """The column ``index``, or an error where it lies outside 1 to ``size``."""
    message = F.concat(F.lit(f"{index} outside 1 to {size}: "), F.col(index).cast("string"))
    return F.when(~F.col(index).between(1, size), F.raise_error(message)).otherwise(F.col(index)).alias(index)


def read_rating_files(spark: SparkSession, path: str, shape: tuple[int, int]) -> Parsed:
    """Ratings from ``i,j,v`` lines of a matrix with the declared ``shape``.

    Rows and columns count from 1; an index outside the shape is an error.
    Values are finite decimal numbers, each coordinate given once.
    """
    cells = _cells(spark, path, "double", lambda v: v.rlike(DECIMAL_NUMBER) & v.try_cast("double").isNotNull())
    return Parsed(cells.rows.select(_inside("row_id", shape[0]), _inside("col_id", shape[1]), "value"), cells.quarantine)


def read_basket_files(spark: SparkSession, path: str) -> Parsed:
    """One row ``(items)`` of distinct ascending item ids per valid basket line."""
    parsed = parse_basket_lines(read_lines(spark, path))
    return Parsed(parsed.where("reason is null").select("items"), parsed.where("reason is not null").select("line", "reason"))


def read_user_set_files(spark: SparkSession, path: str) -> Parsed:
    """Distinct ``(user_id, movie_id)`` rows of ``U<user>,movie,...`` lines.

    One row per pair joins in either direction without an array per user or movie.
    """
    parsed = parse_user_set_lines(read_lines(spark, path))
    rows = parsed.where("reason is null").select("user_id", F.explode("movies").alias("movie_id")).distinct()
    return Parsed(rows, parsed.where("reason is not null").select("line", "reason"))


@dataclass
class BagOfWords(Parsed):
    """Counts ``(doc_no, word_no, count)`` with the documents and words that the file declares."""

    documents: int
    words: int


def read_bag_of_words_file(spark: SparkSession, path: str) -> BagOfWords:
    """Word counts from a file of ``doc word count`` lines below three header lines.

    The file may be a folder of parts; the first part by name begins with the header.
    The header lines hold one number each: documents, words and body lines.  A
    document or word number beyond the header's is an error.  Other lines that
    aren't three whole numbers are quarantined.
    """
    lines = read_lines(spark, path)
    part = min(lines.inputFiles(), default="")
    same = F.col("_metadata.file_path").isin(part, part.replace("file:///", "file:/", 1))  # Spark writes local paths either way
    header = [r.line for r in lines.where(same & (F.col("_metadata.file_block_start") == 0)).head(3)]
    if len(header) < 3 or not all(h.strip().isdecimal() for h in header):
        raise ValueError(f"{path} doesn't start with three header lines of one number each")
    documents, words, _ = (int(h) for h in header)
    body = lines.where(~F.col("line").isin(header)).withColumn("_t", F.split(trim_ws(F.col("line")), r"\s+"))
    checked = body.withColumn("_valid", (F.size("_t") == 3) & F.forall("_t", is_decimal_integer))
    names = ["doc_no", "word_no", "count"]
    counts = checked.where("_valid").select(*[F.get("_t", F.lit(n)).try_cast("bigint").alias(c) for n, c in enumerate(names)])
    rows = counts.select(_inside("doc_no", documents), _inside("word_no", words), "count")
    return BagOfWords(rows, checked.where("not _valid").select("line"), documents, words)
