"""Cut a corpus into shards of near equal bytes that keep equal texts together.

Texts fall into ``ATOMS`` atomic groups in the order of their hashes; one
aggregation gives the groups' sizes.  A binary search finds the smallest
capacity at which the ordered groups still fit into the shards, each capacity
being checked greedily, and the cuts are made at that capacity, as close to
equal sizes as it allows.  The number of atomic groups is fixed, so the search
stays as small for any corpus; a shard's size is off by about one group.

* A document's size is its UTF-8 bytes plus ``OVERHEAD``; a null text has none.
* Null texts are equal to each other and stay together, as empty texts do.
* Repeated rows get a slot each.
* With fewer distinct texts than shards, some shards are empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.tables import stored
from lodestone.session import load_table

SHARDS = 24
ATOMS = 1 << 16
OVERHEAD = 8
#: Documents that one task numbers within a shard.
CELL_ROWS = 50_000


def document_size(text: Column | str = "text") -> Column:
    """Bytes that a document takes up."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def atom(text: Column | str = "text") -> Column:
    """The atomic group of a text."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - (ATOMS.bit_length() - 1)).cast("int")


def _reach(ends: list[int], start: int, shards: int, capacity: int) -> list[int]:
    """Greedy cuts from ``start`` on: the groups behind each shard when every one takes all it can."""
    cuts = []
    for _ in range(shards):
        start = bisect_right(ends, (ends[start - 1] if start else 0) + capacity)
        cuts.append(start)
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard ends in the ordered ``sizes``, with the smallest possible largest shard."""
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0
    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        if _reach(ends, 0, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    # The earliest cuts that leave no more behind them than the other shards can take.
    back = list(accumulate(reversed(sizes)))
    earliest = [len(sizes) - c for c in reversed([0, *_reach(back, 0, shards - 1, low)])]
    cuts: list[int] = []
    for k in range(shards):
        start = cuts[-1] if cuts else 0
        before = ends[start - 1] if start else 0
        ideal = before + (total - before) / (shards - k)
        cut = bisect_left(ends, ideal) + 1
        if cut - 1 > start and cut <= len(ends) and ends[cut - 1] - ideal > ideal - ends[cut - 2]:
            cut -= 1
        cuts.append(max(start, earliest[k], min(cut, bisect_right(ends, before + low))))
    return cuts


def shard_of(docs: DataFrame, shards: int = SHARDS) -> Column:
    """An expression for the shard of each document of ``docs``."""
    sizes = [0] * ATOMS
    for r in docs.groupBy(atom().alias("atom")).agg(F.sum(document_size()).alias("size")).collect():
        sizes[r.atom] = r.size
    cuts = minimax_cuts(sizes, shards)
    shard = F.lit(0)
    for cut in cuts[:-1]:
        shard = shard + (atom() >= cut).cast("int")
    return shard


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with its ``shard``, which replaces a column of that name."""
    return docs.withColumn("shard", shard_of(docs, shards))


def assign_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and a gapless ``slot`` within the shard for every document.

    Slots are dealt in cells of bounded size, so no task numbers a whole shard.
    """
    sized = docs.select("doc_id", document_size().alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), shard_of(docs, shards).alias("shard"))
    placed = stored(sized, "sharding")
    cells = placed.count() // CELL_ROWS + 1
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).cast("int"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    offsets = placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).select("shard", "cell", before.alias("before"))
    row = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("row", row).join(offsets, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("row") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of near equal bytes."""
    found = assign_slots(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
