"""Jobs on folders of text lines.

Each writes the lines that don't parse to ``quarantine/`` under ``out_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.text import document_frequency
from lodestone.session import work_dir
from lodestone.sources import text_files


def matrices_from_files(spark: SparkSession, paths: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """``(matrix, row_id, col_id, value)`` of the matrices in ``paths``, by name, from ``i,j,v`` lines."""
    out = out_dir or work_dir(spark, "matrices_from_files")
    cells = []
    for name, path in paths.items():
        rows = text_files.read_cell_files(spark, path).keep_quarantine(f"{out}/quarantine/matrix={name}")
        cells.append(rows.select(F.lit(name).alias("matrix"), "row_id", "col_id", "value"))
    return reduce(DataFrame.unionByName, cells)


def equal_baskets_from_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """``(items, baskets)``: how many lines hold exactly these items, in any order."""
    out = out_dir or work_dir(spark, "equal_baskets_from_files")
    baskets = text_files.read_basket_files(spark, path).keep_quarantine(f"{out}/quarantine")
    return baskets.groupBy("items").agg(F.count("*").alias("baskets"))


def user_movies_from_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` from ``U<user>,movie,...`` lines."""
    out = out_dir or work_dir(spark, "user_movies_from_files")
    return text_files.read_user_set_files(spark, path).keep_quarantine(f"{out}/quarantine")


def word_weights_from_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """``(doc_no, word_no, count, weight)`` of a bag-of-words file, weight = count × idf.

    The idf uses the number of documents in the file's header, so documents
    without words count too.
    """
    out = out_dir or work_dir(spark, "word_weights_from_file")
    bag = text_files.read_bag_of_words_file(spark, path)
    counts = bag.keep_quarantine(f"{out}/quarantine")
    idf = document_frequency(counts, "doc_no", "word_no", "count", n_docs=bag.documents)
    return counts.join(idf, "word_no").select("doc_no", "word_no", "count", (F.col("count") * F.col("idf")).alias("weight"))
