"""Temperature mixing: sample each source in proportion to its token share raised to a power.

An exponent of 1 keeps the natural distribution and 0 makes it uniform. The exponent is found by bisection on a histogram
of source sizes, and everything else uses built-in expressions. The texts themselves are never shuffled.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from millrace.frames import collect_bounded
from millrace.llm.corpus import WORD, scratch_space, text_or_empty
from millrace.operators.joins import join_null_safe, join_summary
from millrace.operators.ordering import running_sums
from millrace.settings import TEXT_SEED
from millrace.sources.storage import materialize, materialize_counted

_LOG = logging.getLogger(__name__)

# Sources with n distinct sizes contain at least n * n / 2 tokens, and far more in practice.
_MAX_DISTINCT_SIZES = 2_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature mixing.

    ``target_entropy``  entropy of the weights, in bits; defaults to three quarters of the way from natural to uniform
    ``max_epochs``      maximum number of passes over a source; takes precedence over the target entropy
    ``budget``          number of tokens to sample; defaults to the corpus size, or as many as ``max_epochs`` allows
    ``block_tokens``    mean size of the blocks that are permuted
    ``tail_share``      fraction of tokens, in the smallest sources, that is not allowed to limit the budget. These sources
                        are capped at ``max_epochs``, and their excess weight is redistributed to the others.
    ``min_share``       minimum default budget, as a fraction of corpus tokens; takes precedence over the target entropy
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**18
    seed: int = TEXT_SEED
    tail_share: float = 0.01
    min_share: float = 0.0

    def __post_init__(self):
        if (
            self.max_epochs <= 0
            or (self.budget is not None and self.budget <= 0)
            or not 0 <= self.tail_share < 1
        ):
            raise ValueError(
                "max_epochs and the budget must be positive, and tail_share from 0 to below 1"
            )
        if not 0 <= self.min_share <= min(1, self.max_epochs):
            raise ValueError("min_share must be from 0 to 1, and at most max_epochs")


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled copy: the input ``row`` as a struct, ``n_tokens``, ``weight``, ``epoch`` and ``block``.

    ``token_count`` counts a document's tokens and defaults to its word count. Documents are hashed into blocks, and each
    epoch of a source reads them in ascending ``block`` order, a new permutation per epoch. The last epoch stops at the
    document nearest to the source's quota, which is its ``weight`` times the budget.

    A null source is treated like any other, and sources without tokens are not sampled. Null or empty texts have no
    tokens, and long texts are never truncated. Rows with the same id and text are sampled together. Empty input
    gives an empty result. Column names cannot collide, as all input columns are nested in ``row``.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(WORD))
        if token_count is None
        else greatest(token_count, lit(0))
    )
    sample_hash = xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("draw")
    rows = docs.select(
        struct("*").alias("row"),
        "source",
        sample_hash,
        token_count.cast("bigint").alias("n_tokens"),
    )
    with scratch_space(docs.sparkSession) as persist_result:
        doc_sizes = materialize(rows.drop("row"))
        sampling_plan = persist_result(
            _with_sampling_cutoffs(
                doc_sizes, _compute_quotas(doc_sizes, config), config.seed
            )
        )

    sort_key = struct(_block_order(col("n_epochs"), config.seed).alias("block"), "draw")
    in_last_epoch = col("last_draw").isNotNull() & (
        sort_key <= expr("struct(last_block block, last_draw draw)")
    )
    n_copies = (col("n_epochs") + in_last_epoch.cast("int")).cast("int")
    copies = posexplode(array_repeat(lit(0), n_copies)).alias("epoch", "unused")
    sampled = join_summary(rows, sampling_plan, ["source"]).select("*", copies)
    return sampled.select(
        "row",
        "n_tokens",
        "weight",
        "epoch",
        _block_order(col("epoch"), config.seed).alias("block"),
    )


def solve_exponent(
    histogram: Mapping[int, int], config: MixtureConfig
) -> tuple[float, float]:
    """Return the exponent and token budget, given the number of sources of each positive size.

    Picks the largest exponent that reaches the target entropy, then increases it until an explicit budget or ``min_share``
    fits within ``max_epochs``. Raises ``ValueError`` if even the natural distribution cannot fill the budget.
    """
    total = sum(size * count for size, count in histogram.items())
    if config.budget is not None and config.budget > config.max_epochs * total:
        raise ValueError(
            f"{config.max_epochs} epochs of {total} tokens cannot fill a budget of {config.budget}"
        )
    cumulative_tokens = zip(
        sorted(histogram),
        accumulate(size * histogram[size] for size in sorted(histogram)),
    )
    limiting_size = next(
        size for size, tokens in cumulative_tokens if tokens > config.tail_share * total
    )

    def max_budget(exponent: float) -> float:
        scale = limiting_size ** (1 - exponent)
        return config.max_epochs * math.fsum(
            n * min(size, scale * size**exponent) for size, n in histogram.items()
        )

    def entropy(exponent: float) -> float:
        budget = min(config.budget or total, max_budget(exponent))
        scale = _quota_scale(histogram, exponent, budget, config.max_epochs)
        weights = (
            min(scale * size**exponent, config.max_epochs * size) / budget
            for size in histogram
        )
        return -sum(
            n * weight * math.log2(weight)
            for weight, n in zip(weights, histogram.values())
        )

    target = (
        0.25 * entropy(1) + 0.75 * entropy(0)
        if config.target_entropy is None
        else config.target_entropy
    )
    exponent = _bisect(lambda value: entropy(value) < target)
    if config.budget is None and max_budget(exponent) >= config.min_share * total:
        return exponent, min(total, max_budget(exponent))
    budget = config.budget or config.min_share * total
    return max(exponent, _bisect(lambda value: max_budget(value) >= budget)), budget


def _quota_scale(
    histogram: Mapping[int, int], exponent: float, budget: float, max_epochs: float
) -> float:
    """Return the factor that scales ``size**exponent`` to fill the budget, with each source capped at ``max_epochs``."""
    power_sum = math.fsum(count * size**exponent for size, count in histogram.items())
    for size in sorted(histogram)[:-1]:
        if budget / power_sum * size**exponent <= max_epochs * size:
            break
        budget -= histogram[size] * max_epochs * size
        power_sum -= histogram[size] * size**exponent
    return budget / power_sum


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value between 0 and 1 that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``n_rows``, ``weight``, ``n_blocks``, full ``n_epochs`` and remaining tokens (``rest``)."""
    sources = materialize(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("n_rows"), F.sum("n_tokens").alias("size")
        )
    )
    size_counts = sources.where("size > 0").groupBy("size").count()
    histogram = dict(
        sorted(collect_bounded(size_counts, "sizes of sources", _MAX_DISTINCT_SIZES))
    )
    total, histogram = sum(
        size * count for size, count in histogram.items()
    ), histogram or {1: 1}
    exponent, budget = solve_exponent(histogram, config)
    if total:
        _LOG.info(
            "The mixture draws %.1f%% of %d tokens, at exponent %.3f",
            100 * budget / total,
            total,
            exponent,
        )

    size = col("size")
    uncapped_quota = F.pow(size, exponent) * _quota_scale(
        histogram, exponent, budget, config.max_epochs
    )
    weight = least(uncapped_quota, size * config.max_epochs) / budget
    quota = F.round(weight * budget).cast("bigint")
    n_epochs = floor(quota / greatest(size, lit(1)))
    n_blocks = greatest(ceil(size / config.block_tokens), lit(1))
    columns = {
        "weight": weight,
        "n_blocks": n_blocks,
        "n_epochs": n_epochs,
        "rest": quota - n_epochs * size,
    }
    return sources.withColumns(columns).drop("size")


def _block_order(epoch: Column, seed: int) -> Column:
    return xxhash64(lit(seed), "source", epoch.cast("bigint"), pmod("draw", "n_blocks"))


def _with_sampling_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add ``last_block`` and ``last_draw``, the sort key of the last document sampled in the partial epoch.

    Running sums over blocks locate the block where the quota is reached, so only that block's documents are sorted.
    """
    block = _block_order(col("n_epochs"), seed).alias("block")
    doc_blocks = join_summary(doc_sizes, quotas, ["source"]).where("rest > 0")
    doc_blocks = doc_blocks.select("source", "rest", block, "draw", "n_tokens")

    def accumulate_tokens(df: DataFrame, order_by: str) -> DataFrame:
        keys = df.drop("n_tokens").columns
        totals = df.groupBy(*keys).agg(
            F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")
        )
        totals, n_rows = materialize_counted(totals)
        return running_sums(
            totals, ["source"], [order_by], {"reached": col("n_tokens")}, n_rows
        )

    offset = col("reached") - col("n_tokens")
    cutoff_blocks = accumulate_tokens(doc_blocks.drop("draw"), "block").where(
        (offset < col("rest")) & expr("rest <= reached")
    )
    cutoff_blocks = cutoff_blocks.select(
        "source", "block", "n_rows", (col("rest") - offset).alias("room")
    )
    doc_totals = accumulate_tokens(
        join_summary(doc_blocks.drop("rest"), cutoff_blocks, ["source", "block"]).drop(
            "n_rows"
        ),
        "draw",
    )

    is_sampled = col("reached") - col("n_tokens") / 2 <= col("room")
    cutoff_hash = coalesce(F.max(when(is_sampled, col("draw"))), F.min("draw") - 1)
    cutoffs = doc_totals.groupBy("source").agg(
        F.min("block").alias("last_block"), cutoff_hash.alias("last_draw")
    )
    return join_null_safe(quotas.drop("rest"), cutoffs, ["source"], "left")
