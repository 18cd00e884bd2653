"""Sample a corpus so that its sources, languages and topics have target weights.

The documents' tokens are summed by cell, one for each combination of source,
language and topic.  Iterative proportional fitting then scales the cells until
each marginal has its target weights, never beyond the tokens that a cell has.
A document is kept with the probability that its cell's new weight has of its
old one, decided by a hash of its id and text, so a second run keeps the same
documents.

* Null values form a category of their own in each marginal.
* A category without a target weight is left out.
* Repeated rows are kept or left out together.
* Where cells are too small for the targets, they are kept whole and the others
  come as close as they can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.tables import stored
from lodestone.session import load_table

MARGINALS = ("source", "lang", "topic")
#: Below 1, small categories gain weight on large ones.
EXPONENTS = {"source": 0.7, "lang": 0.7, "topic": 1.0}
KEPT = 0.7
TOLERANCE = 0.002
ROUNDS = 30


def topic(text: Column | str = "text") -> Column:
    """A topic by what a text looks like, for corpora without topic labels."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("License") | text.contains("ights reserved"), "licensed")
        .when(text.contains("@") | text.contains("token = "), "contact")
        .when(F.octet_length(text) < 600, "note")
        .otherwise("prose")
    )


def n_tokens(text: Column | str = "text") -> Column:
    """Words between single spaces."""
    return F.coalesce(F.size(F.split(text, " ")), F.lit(0)).cast("long")


def _categories() -> list[Column]:
    return [F.coalesce(F.col(m).cast("string"), F.lit("")).alias(f"_{m}") for m in ("source", "lang")] + [topic().alias("_topic")]


def tempered_targets(cells: DataFrame, exponents: dict[str, float]) -> DataFrame:
    """``(marginal, category, share)`` with shares in proportion to a power of the category's tokens."""
    parts = [cells.groupBy(F.lit(m).alias("marginal"), F.col(f"_{m}").alias("category")).agg(F.pow(F.sum("tokens"), F.lit(e)).alias("part")) for m, e in exponents.items()]
    return reduce(DataFrame.unionByName, parts).select("marginal", "category", (F.col("part") / F.sum("part").over(Window.partitionBy("marginal"))).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, kept: float = KEPT) -> DataFrame:
    """``cells`` with the ``weight`` in tokens that gives each marginal its target shares of ``kept`` of all tokens."""
    goal = (cells.agg(F.sum("tokens")).first()[0] or 0) * kept
    for m in MARGINALS:
        share = targets.where(F.col("marginal") == m).select(F.col("category").alias(f"_{m}"), (F.col("share") * goal).alias(f"goal_{m}"))
        cells = cells.join(share, f"_{m}", "left")
    current = stored(cells.withColumn("weight", F.col("tokens") * kept), "mixing")
    for _ in range(ROUNDS):
        fitted = current.withColumn("before", F.col("weight"))
        for m in MARGINALS:
            total = F.sum("weight").over(Window.partitionBy(f"_{m}"))
            scaled = F.when(total > 0, F.col("weight") * F.coalesce(F.col(f"goal_{m}"), F.lit(0.0)) / total).otherwise(0.0)
            fitted = fitted.withColumn("weight", F.least(scaled, F.col("tokens").cast("double")))
        current = stored(fitted, "mixing")
        moved = current.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0
        current = current.drop("before")
        if moved <= TOLERANCE * goal:
            break
    return current.select(*[f"_{m}" for m in MARGINALS], "tokens", "weight")


def sampling(docs: DataFrame, targets: DataFrame | None = None, kept: float = KEPT) -> DataFrame:
    """``docs`` with ``_tokens``, ``_topic``, ``_probability`` and whether it is ``_sampled``."""
    marked = docs.select("*", *_categories(), n_tokens().alias("_tokens"))
    cells = stored(marked.groupBy(*[f"_{m}" for m in MARGINALS]).agg(F.sum("_tokens").alias("tokens")), "mixing")
    weights = rake(cells, tempered_targets(cells, EXPONENTS) if targets is None else targets, kept)
    chance = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
    chances = stored(weights.select(*[f"_{m}" for m in MARGINALS], chance.alias("_probability")), "mixing")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    return marked.join(chances, [f"_{m}" for m in MARGINALS], "left").withColumn("_sampled", draw < F.col("_probability"))


def mix_to_targets(docs: DataFrame, targets: DataFrame | None = None, kept: float = KEPT) -> DataFrame:
    """The sampled documents, with all their columns."""
    return sampling(docs, targets, kept).where("_sampled").select(*docs.columns)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be in a mixture that lifts small sources and languages, and whether it is."""
    found = sampling(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"), F.col("_probability").alias("probability"), F.col("_sampled").alias("sampled"))
