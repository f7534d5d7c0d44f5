"""Mix sources at tempered weights, and realise the weights as whole and partial passes.

A source's natural share of the tokens, raised to an exponent and normalised,
is its weight in the mixture.  The exponent is found by bisection: the smallest
one (the most even mixture) that keeps a repetition limit, or the one that
meets a target entropy.  Every source then gets a token budget in proportion
to its weight, spent on passes over its documents; each pass is a permutation
of the source's blocks, and the last pass stops where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propgraph.llm.tables import stored

MAX_REPEATS = 2.0
BLOCKS = 1024
BISECTIONS = 12
WIDTH = 17


def source_weights(
    tokens: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None
) -> DataFrame:
    """Weights of all sources from ``(source, tokens)``, one row each.

    Returns ``(source, tokens, share, weight, repeats)``.  ``repeats`` is how
    often a source is read when the least repeated source is read once.  With
    ``target_entropy`` (in nats) the exponent between 0 and 1 that comes
    closest to it is used, else the smallest one that keeps ``repeats`` at or
    under ``max_repeats``.  Sources without tokens are left out.

    The sums over sources stay in Spark, so there may be any number of them;
    each job tries ``WIDTH`` exponents at once.
    """
    tokens = tokens.where("tokens > 0")
    total = tokens.agg(F.sum("tokens")).first()[0] or 1
    shares = tokens.withColumn("share", F.col("tokens") / total)

    def enough(exponents: list[float]) -> list[bool]:
        """Whether the mixture at each exponent is at or past the wanted one; true from some exponent on."""
        columns: list[Column] = []
        for i, a in enumerate(exponents):
            raised = F.pow("share", F.lit(a))
            columns += [F.sum(raised).alias(f"z{i}"), F.sum(raised * F.log("share") * a).alias(f"e{i}")]
            columns += [F.min(raised / F.col("share")).alias(f"low{i}"), F.max(raised / F.col("share")).alias(f"high{i}")]
        row = shares.agg(*columns).first()
        if row["z0"] is None:
            return [True] * len(exponents)
        if target_entropy is not None:
            import math

            entropies = [math.log(row[f"z{i}"]) - row[f"e{i}"] / row[f"z{i}"] for i in range(len(exponents))]
            return [entropy <= target_entropy for entropy in entropies]
        return [row[f"high{i}"] <= max_repeats * row[f"low{i}"] for i in range(len(exponents))]

    low, high = 0.0, 1.0
    while high - low > 2.0**-BISECTIONS:
        tried = [low + (high - low) * i / (WIDTH - 1) for i in range(WIDTH)]
        first = next((i for i, ok in enumerate(enough(tried)) if ok), WIDTH - 1)
        low, high = (tried[first - 1], tried[first]) if first else (low, low)
    raised = F.pow("share", F.lit(high))
    norm = shares.agg(F.sum(raised), F.min(raised / F.col("share"))).first()
    return shares.withColumns(
        {"weight": raised / F.lit(norm[0]).cast("double"), "repeats": raised / F.col("share") / F.lit(norm[1]).cast("double")}
    )


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    blocks: int = BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """Draw documents so that each source's tokens meet its weight; no document is left out.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are
    returned as the struct ``doc``, beside ``weight`` (the source's),
    ``pass`` (from 0) and ``position`` (0 to 1), the place in the mixture:
    read in this order, any stretch holds the sources at about their weights.
    Every document is drawn once, and those of underrepresented sources up to
    ``ceil(max_repeats)`` times.  Tokens are white-space separated words, one at
    least, so null and empty texts count as one.  A null source is a source
    of its own.  Repeated rows are drawn each for itself.
    """
    size = F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"\s+")))
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.substring("text", 1, 64)), F.lit(blocks)).cast("int")
    keyed = docs.select(F.struct("*").alias("doc"), source.alias("mix"), block.alias("block"), size.alias("tokens"))

    counted = stored(keyed.groupBy("mix", "block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    weights = source_weights(counted.groupBy("mix").agg(F.sum("tokens").alias("tokens")), max_repeats, target_entropy)

    # A table of at most `blocks` rows for each source and pass decides what is drawn.
    passes = (
        counted.join(weights.select("mix", "weight", "repeats", F.col("tokens").alias("all")), "mix")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "pass", "mix", "block"))
    )
    order = Window.partitionBy("mix", "pass").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("pass") + F.coalesce(F.sum("tokens").over(order), F.lit(0)) / F.col("all")
    drawn = passes.withColumn("start", before).where(F.col("start") < F.col("repeats") - 1e-9)
    plan = stored(
        drawn.groupBy("mix", "block").agg(
            F.max("weight").alias("weight"),
            F.collect_list(F.struct("pass", (F.col("start") / F.col("repeats")).alias("position"))).alias("draws"),
        ),
        "mixing-plan",
    )
    return keyed.join(plan, ["mix", "block"]).select("doc", "weight", F.inline("draws"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents drawn at tempered source weights, in the order that ``position`` gives."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc.doc_id", "doc.source", "weight", "pass", "position")
