"""Readers of text folders: values, quarantined lines and errors.

All lines, including the malformed ones, are made up for these tests.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException

from lodestone.plans import factorization_jobs, itemset_jobs, matrix_jobs, text_file_jobs
from lodestone.sources import text_files


def folder(out_dir: str, *files: str) -> str:
    path = os.path.join(out_dir, "input")
    os.mkdir(path)
    for n, text in enumerate(files):
        with open(os.path.join(path, f"part-{n}.txt"), "w") as f:
            f.write(text)
    return path


def rejected(spark, out_dir: str) -> set[str]:
    return {r.line for r in spark.read.parquet(f"{out_dir}/quarantine").collect()}


def test_matrix_lines(spark, out_dir):
    path = folder(out_dir, "1,2,3\n01, +2 ,4\n1,3,\n", "5,5,-1\n5,5,1\n1,2\na,1,1\n1,2,3,4\n9,9,99999999999999999999\n\n")
    got = text_file_jobs.matrices_from_files(spark, {"A": path}, out_dir).collect()
    assert sorted(tuple(r) for r in got) == [("A", 1, 2, 7), ("A", 5, 5, 0)]
    assert rejected(spark, out_dir) == {"1,3,", "1,2", "a,1,1", "1,2,3,4", "9,9,99999999999999999999", ""}


def test_matrix_sum_overflows_only_in_total(spark, out_dir):
    top = 2**63 - 1
    path = folder(out_dir, f"1,1,{top}\n1,1,{top}\n1,1,-{top}\n")
    assert text_file_jobs.matrices_from_files(spark, {"A": path}, out_dir).first().value == top
    with open(os.path.join(path, "more.txt"), "w") as f:
        f.write("1,1,1\n")
    with pytest.raises(PySparkException):
        text_file_jobs.matrices_from_files(spark, {"A": path}, out_dir).collect()


def test_basket_lines(spark, out_dir):
    path = folder(out_dir, "3,1,2\n1,2,3,3\n 2 ,1,,3\n7\n", "x,1\n\n , \n")
    got = text_file_jobs.equal_baskets_from_files(spark, path, out_dir).collect()
    assert sorted((r["items"], r.baskets) for r in got) == [([1, 2, 3], 3), ([7], 1)]
    assert rejected(spark, out_dir) == {"x,1", "", " , "}


def test_user_set_lines(spark, out_dir):
    path = folder(out_dir, "U1,5,6\nu01,6,7,\nU2\n", "V3,1\nU4,x\n")
    got = text_file_jobs.user_movies_from_files(spark, path, out_dir).collect()
    assert sorted(tuple(r) for r in got) == [(1, 5), (1, 6), (1, 7)]
    assert rejected(spark, out_dir) == {"V3,1", "U4,x"}


def test_bag_of_words_file(spark, out_dir):
    path = folder(out_dir, "4\n3\n3\n1 1 2\n2 1 1\n1 3 5\n1 x 2\n")
    got = {(r.doc_no, r.word_no): (r["count"], round(r.weight, 9)) for r in text_file_jobs.word_weights_from_file(spark, path, out_dir).collect()}
    common, rare = math.log2(5 / 3), math.log2(5 / 2)
    assert got == {(1, 1): (2, round(2 * common, 9)), (2, 1): (1, round(common, 9)), (1, 3): (5, round(5 * rare, 9))}
    assert rejected(spark, out_dir) == {"1 x 2"}


@pytest.mark.parametrize("line", ["5 1 1", "1 4 1", "0 1 1"])
def test_bag_of_words_number_beyond_the_header(spark, out_dir, line):
    with pytest.raises(PySparkException):
        text_file_jobs.word_weights_from_file(spark, folder(out_dir, f"4\n3\n1\n{line}\n"), out_dir).collect()


def test_bag_of_words_without_header(spark, out_dir):
    with pytest.raises(ValueError):
        text_file_jobs.word_weights_from_file(spark, folder(out_dir, "1 1 2\n"), out_dir)


def test_als_over_a_declared_shape(spark, out_dir):
    ratings = np.zeros((5, 6))
    ratings[0, 1], ratings[2, 1], ratings[2, 4], ratings[3, 0] = 5, 3, 4.5, 1
    lines = "".join(f"{i + 1},{j + 1},{ratings[i, j]}\n" for i, j in zip(*np.nonzero(ratings)))
    got = factorization_jobs.als_from_files(spark, folder(out_dir, lines + "1,1,many\n"), ratings.shape, out_dir).collect()
    v = np.array([[1 + (j * (p + 1) % 11) / 10 for p in range(4)] for j in range(1, 7)])
    for row in sorted(got):
        u = np.linalg.solve(v.T @ v + 0.01 * 6 * np.eye(4), v.T @ ratings.T).T
        v = np.linalg.solve(u.T @ u + 0.01 * 5 * np.eye(4), u.T @ ratings).T
        assert row.rmse == pytest.approx(np.sqrt(((ratings - u @ v.T) ** 2).mean()), abs=1e-9)
    assert len(got) == 10 and rejected(spark, out_dir) == {"1,1,many"}


def test_rating_outside_the_declared_shape(spark, out_dir):
    with pytest.raises(PySparkException):
        factorization_jobs.als_from_files(spark, folder(out_dir, "1,3,5\n"), (2, 2), out_dir)


def test_table_readers_write_their_quarantine(spark, data_root, out_dir):
    tables = os.path.join(data_root, "sf0.01")
    for job, table, key in [(matrix_jobs.read_matrix_cells, "matrix_cells", "value"), (itemset_jobs.read_basket_lines, "basket_lines", "line")]:
        job(spark, tables, f"{out_dir}/{table}")
        raw = spark.read.parquet(f"{tables}/{table}.parquet")
        kept = spark.read.parquet(f"{out_dir}/{table}/quarantine")
        assert kept.where(f"{key} is null").count() == raw.where(f"{key} is null").count()


def test_bag_of_words_in_parts(spark, out_dir):
    bag = text_files.read_bag_of_words_file(spark, folder(out_dir, "2\n3\n5\n1 1 1\n", *["2 2 5\n"] * 4))
    assert (bag.documents, bag.words, bag.rows.count()) == (2, 3, 5)
