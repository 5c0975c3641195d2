"""Temperature-based source mixing and sampling to a token budget.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 keeps the original distribution, and 0 gives uniform weights. The exponent is found by bisection.

To sample with these weights, each source's documents are hashed into blocks. Each epoch reads the
blocks in a new random order until the source's token quota is reached. The number of blocks roughly
equals the number of documents per block, so no cumulative sum covers more rows than about the square
root of the corpus size, however skewed the sources are.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marginbook.llm.words import SPLIT_ON_WHITESPACE, word_count
from marginbook.sources.files import materialize


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies ``predicate``.

    The predicate must hold at ``feasible``.
    """
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


@dataclass(frozen=True)
class SourceSizeHistogram:
    """The distinct per-source token totals and the number of sources with each total.

    A corpus of ``n`` tokens has fewer than ``sqrt(2 n)`` distinct totals, regardless of the number
    of sources.
    """

    tokens: np.ndarray
    n_sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the sum of ``tokens ** exponent`` over all sources."""
        return float(self.n_sources @ self.tokens**exponent)

    def weights(self, exponent: float) -> np.ndarray:
        """Return the sampling weight of a single source of each size."""
        return self.tokens**exponent / self.normaliser(exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits. Decreases as the exponent increases."""
        weights = self.weights(exponent)
        return -float(self.n_sources @ (weights * np.log2(weights)))

    def epochs(self, exponent: float, budget: float) -> float:
        """Return the maximum epoch count of any source. Decreases as the exponent increases."""
        return (budget * self.weights(exponent) / self.tokens).max(initial=0)

    def exponent(
        self, budget: float, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Return the largest exponent meeting ``target_entropy``, raised if ``max_epochs`` requires."""
        if budget > max_epochs * self.normaliser(1):
            raise ValueError(f"{budget:.0f} tokens need more than {max_epochs} epochs")
        if target_entropy is None:
            target_entropy = (self.entropy(0) + self.entropy(1)) / 2
        target_exponent = _bisect(
            lambda exponent: self.entropy(exponent) >= target_entropy - 1e-12, 0.0, 1.0
        )
        return _bisect(
            lambda exponent: self.epochs(exponent, budget) <= max_epochs,
            1.0,
            target_exponent,
        )


def _token_offset(
    tokens_col: str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(tokens_col).over(window), lit(0))


def _permute_blocks(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch, keeping those whose ``start`` offset is within quota."""
    epochs = explode(expr("sequence(0, CAST((quota - 1) div source_tokens AS int))"))
    epoch_blocks = blocks.join(quotas.filter("quota > 0"), "source").withColumn(
        "epoch", epochs
    )
    random_order = [xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    offset_in_epoch = _token_offset("block_tokens", ["source", "epoch"], random_order)
    block_starts = epoch_blocks.withColumn(
        "start", expr("epoch * source_tokens") + offset_in_epoch
    )
    return block_starts.filter("start < quota")


def mix_sources(
    docs: DataFrame,
    source_col: Column | str = "source",
    tokens_col: Column | str | None = None,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens from ``docs`` (``doc_id``, ``text``), by default the corpus total.

    ``tokens_col`` gives each document's token count and defaults to its word count. Source weights
    are chosen to reach ``target_entropy`` bits, by default halfway between the corpus's entropy and
    that of uniform weights, unless a source would then exceed ``max_epochs``.

    Returns one row each time a document is sampled. These columns are added or replaced:
    ``n_tokens``; ``epoch`` (0-based); the source's ``weight``; the ``exponent``; and ``position``,
    a sort key from 0 to 1 that interleaves sources so their proportions hold throughout the mix.

    Documents are never truncated, so a source falls short of its quota by less than one document.
    Documents with no tokens, including null texts, are not sampled. Duplicate rows count as separate
    documents, null ids are allowed, and rows with a null source form their own source. Sources of
    equal size get equal weights. The sample depends on the data and the seed, not on partitioning.
    Empty input gives empty output.
    """
    n_blocks = math.isqrt(docs.count()) + 1
    token_count = (
        word_count("text", SPLIT_ON_WHITESPACE) if tokens_col is None else tokens_col
    )
    df = docs.select(
        struct("*"), source_col, token_count, xxhash64(lit(seed), "doc_id", "text")
    )
    df = df.toDF("row", "name", "size", "draw").select(
        "row",
        "draw",
        struct("name").alias("source"),
        greatest(col("size").cast("long"), lit(0)).alias("n_tokens"),
        pmod("draw", lit(n_blocks)).alias("block"),
    )
    blocks = df.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    blocks = materialize(blocks.filter("block_tokens > 0"))
    totals = blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens"))

    size_counts = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    histogram = SourceSizeHistogram(
        *(column.to_numpy().astype(float) for column in size_counts.columns)
    )
    budget = histogram.normaliser(1) if budget is None else budget
    exponent = histogram.exponent(budget, target_entropy, max_epochs)
    weight = F.pow("source_tokens", lit(exponent)) / histogram.normaliser(exponent)
    quotas = totals.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )

    offset = _token_offset("n_tokens", ["source", "block"], ["draw", "n_tokens"])
    epoch_blocks = _permute_blocks(blocks, quotas, seed)
    sampled = df.withColumn("offset", offset).join(epoch_blocks, ["source", "block"])
    sampled = sampled.filter("n_tokens > 0 AND start + offset + n_tokens <= quota")
    row = col("row")
    for name in ("n_tokens", "epoch", "weight"):
        row = row.withField(name, col(name))
    row = row.withField("exponent", lit(exponent))
    row = row.withField("position", expr("(start + offset + n_tokens / 2) / quota"))
    return sampled.select(row.alias("row")).select("row.*")
