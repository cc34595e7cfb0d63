"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated to sources by weight. A source that would be repeated more than `max_epochs` times is capped,
and its excess is redistributed among the others. This repeats until no source exceeds its cap.

If a source's target is 2.3 times its size, every document is included twice, and a seeded sample with 30% of its words
is included a third time. The sample is a prefix of a seeded random ordering, so it is within half a document of the
target, avoiding the variance of per-document Bernoulli sampling. The sampling plan has one row per source, so applying
it needs no document-level join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from stridebook.llm.documents import WORD_PATTERN, text_or_empty
from stridebook.llm.staging import stage
from stridebook.operators.lookup import lookup_join
from stridebook.operators.ordering import number_rows, sum_before

# Each source's sampling hashes are split into 2^10 range buckets.
_STRETCH_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Budget and sampling settings for source mixing.

    Attributes:
        share: word budget, as a multiple of the corpus's total word count.
        max_epochs: maximum target for a source, as a multiple of its size. If the caps sum to less than the budget,
            every weighted source gets its cap.
        seed: random seed that selects the documents for a fractional epoch.
    """

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 0:
            raise ValueError("share and max_epochs cannot be negative")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the copy count of each row of `docs` (`doc_id`, `text`, `source`) from `weights` (`source`, `weight`).

    For each row, returns `doc_id`, `size` (word count), `source_size`, `target` (for its source), `taken` (words
    sampled, including repeats), `copies` and `source`. The result does not depend on row order or partitioning.

    A null source is treated like any other. A source with no positive weight or no words has a target of 0 and
    contributes nothing; multiple weights for a source are summed. Null and empty texts have size 0. Ids may be null or
    duplicated: every row counts, and rows with the same id and text get the same number of copies. Empty input
    produces empty output.
    """
    doc_sizes = stage(
        docs.select("doc_id", "source", *_sampling_columns(config.seed), _word_count())
    )
    docs_with_plan = lookup_join(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, config),
        "source_key",
        spread_by="draw",
    ).withColumn("copies", _copy_count())
    sampled_words = (col("copies") * col("size")).alias("taken")
    return docs_with_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def resample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of `docs`, with all its columns, according to its copy count from `mix_sources`."""
    plan = _build_sampling_plan(
        stage(docs.select(*_sampling_columns(config.seed), _word_count())),
        weights,
        config,
    )
    docs_with_plan = lookup_join(
        docs.select(*_sampling_columns(config.seed), struct("*").alias("row")),
        plan,
        "source_key",
        spread_by="draw",
    )
    return docs_with_plan.select(
        "row", explode(array_repeat(lit(True), _copy_count()))
    ).select("row.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources of `docs`, in code point order with nulls last."""
    sources = number_rows(
        stage(docs.select("source").distinct()), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(weight) for weight in weight_cycle]),
        ((col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def allocate_by_water_filling(sources: DataFrame, budget: float) -> DataFrame:
    """Add each source's `target`: its share of `budget` by `weight`, limited to `cap`, with excess redistributed."""
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("cap") <= col("weight") * level
        capped_count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = max(level, (budget - (capped_total or 0.0)) / uncapped_weight)
        prev_capped_count = capped_count


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's `target`, number of full `epochs`, and hash cutoff (`last_draw`) for an extra copy."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = stage(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    budget = config.share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    targets = allocate_by_water_filling(
        sources.withColumn("cap", col("source_size") * float(config.max_epochs)), budget
    )
    targets = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    remainders = targets.select(
        "source_key", (col("target") - col("epochs") * col("source_size")).alias("rest")
    )
    return stage(
        targets.drop("weight", "cap").join(
            _find_sampling_cutoffs(doc_sizes, remainders), "source_key", "left"
        )
    )


def _find_sampling_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's hash cutoff (`last_draw`) at which the cumulative word count is closest to `rest`.

    Sampling hashes are uniformly distributed, so a histogram over their leading bits identifies the range bucket
    (`stretch`) that contains the cutoff. Only the documents in that bucket are sorted.
    """
    hash_bucket = shiftright("draw", 64 - _STRETCH_BITS)
    size = col("size")
    preceding_words = col("ahead")
    histogram = doc_sizes.groupBy("source_key", hash_bucket.alias("stretch")).agg(
        F.sum(size).alias("size")
    )
    cutoff_buckets = stage(
        histogram.withColumn(
            "ahead",
            F.sum(size).over(Window.partitionBy("source_key").orderBy("stretch"))
            - size,
        )
        .join(remainders, "source_key")
        .filter(preceding_words < col("rest"))
        .groupBy("source_key")
        .agg(
            F.max("stretch").alias("stretch"),
            F.min(col("rest") - preceding_words).alias("rest"),
        )
    )
    candidates = lookup_join(
        doc_sizes, cutoff_buckets, "source_key", spread_by="draw"
    ).filter(hash_bucket == col("stretch"))
    candidates = candidates.groupBy("source_key", "rest", "draw").agg(
        F.sum(size).alias("size")
    )
    running_totals = sum_before(candidates, ["source_key"], ["draw"], "size", "ahead")
    max_selected_hash = F.max(
        when(preceding_words + size / 2 < col("rest"), col("draw"))
    )
    fallback_cutoff = try_subtract(F.min("draw"), lit(1))
    return running_totals.groupBy("source_key").agg(
        coalesce(max_selected_hash, fallback_cutoff).alias("last_draw")
    )


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _sampling_columns(seed: int) -> list[Column]:
    """Return the source key and `draw`, the seeded hash that determines a row's sampling order."""
    return [
        _source_key(),
        xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty()).alias("draw"),
    ]


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _copy_count() -> Column:
    return (col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)).cast(
        "int"
    )
