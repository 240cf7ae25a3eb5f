"""Mix sources to target weights by hierarchical budget allocation, using only Spark built-ins.

Documents are grouped into a hierarchy, such as domain, language and source. The token budget is
allocated top-down: each node splits its budget among its children by weight. Budget that a child
cannot use is redistributed to its siblings. Only the shortfall of a whole subtree is redistributed
at higher levels, which keeps deviations from the target mixture as local as possible.

Each leaf orders its documents randomly per epoch and takes the shortest prefix that meets its
budget. The cutoff is found by successively refining histograms of the shuffle key, which avoids
sorting any leaf or shuffling the document text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tunemart.functions.columns import ColumnOrName
from tunemart.llm.columns import WORD_PATTERN, null_to_empty
from tunemart.operators.joins import lookup_join
from tunemart.sources.folders import materialize, temporary_table

# Number of low bits of the 64-bit shuffle key dropped in each histogram pass.
_HISTOGRAM_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy.

    Attributes:
        name: column that identifies a document's node at this level. Null is a valid node name.
        weights: weights relative to siblings, keyed by node name or by full path as a tuple.
            A path overrides a name, and a weight of zero excludes the subtree.
        default_weight: weight of nodes not listed in ``weights``.
    """

    name: ColumnOrName
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        weight = lit(float(self.default_weight))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            matches = (
                path == lit(list(key))
                if isinstance(key, tuple)
                else _last_element(path) == key
            )
            weight = when(matches, float(self.weights[key])).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """Hierarchical sampling weights and a total token budget.

    Attributes:
        levels: hierarchy levels, ordered from root to leaf.
        tokens: total token budget. Defaults to ``share`` times the corpus token count.
        max_epochs: maximum number of passes over a leaf. If the combined capacity of all leaves
            is below the budget, the mixture has fewer tokens than requested.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def mix_sources(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Return the sampled rows, once for each zero-based ``epoch`` in which they are selected.

    Also adds ``n_tokens``, which is ``size`` with null and negative values treated as 0. It
    defaults to the word count plus one, so a null or empty text counts as 1. A leaf exceeds its
    budget by less than one document. Rows with the same ID and text share a shuffle key and are
    selected together.
    """
    row = (
        col("row").withField("n_tokens", col("tokens")).withField("epoch", col("epoch"))
    )
    return (
        _sample_with_epochs(docs, mixture, size)
        .select(row.alias("row"))
        .select("row.*")
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Return the same rows as `mix_sources`, with only the unmodified input columns."""
    return _sample_with_epochs(docs, mixture, size).select("row.*")


def allocate_leaf_budgets(leaves_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to a table of leaf token counts (``path``, ``tokens``)."""
    weights = [
        level.weight(F.slice("path", 1, depth))
        for depth, level in enumerate(mixture.levels, 1)
    ]
    is_included = reduce(and_, (weight > 0 for weight in weights))
    capacity = when(is_included, col("tokens") * float(mixture.max_epochs)).otherwise(
        0.0
    )

    def aggregate_to_depth(depth: int) -> DataFrame:
        return leaves_df.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("tokens").alias("tokens"), F.sum(capacity).alias("capacity")
        )

    total = (
        col("tokens") * mixture.share if mixture.tokens is None else lit(mixture.tokens)
    )
    budgets_df = aggregate_to_depth(0).withColumn("budget", total.cast("double"))
    for depth, weight in enumerate(weights, 1):
        children_df = aggregate_to_depth(depth).withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        parents_df = budgets_df.select(col("path").alias("parent"), "budget")
        budgets_df = _allocate_sibling_budgets(children_df.join(parents_df, "parent"))
    return budgets_df.select(
        "path", "tokens", F.round("budget").cast("long").alias("budget")
    )


def _sample_with_epochs(
    docs: DataFrame, mixture: Mixture, size: Column | None
) -> DataFrame:
    if size is None:
        size = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)) + 1
    path_parts = [array(level.name).cast("array<string>") for level in mixture.levels]
    annotated_df = docs.select(
        struct("*").alias("row"),
        concat(*path_parts).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(size, lit(0)).cast("long").alias("tokens"),
    )
    with temporary_table(annotated_df.drop("row")) as sizes_df:
        with temporary_table(
            sizes_df.groupBy("path").agg(F.sum("tokens").alias("tokens"))
        ) as leaves_df:
            budgets_df = materialize(allocate_leaf_budgets(leaves_df, mixture))
        cutoffs_df = materialize(
            _compute_epoch_cutoffs(sizes_df, budgets_df, mixture.seed)
        )

    in_partial_epoch = _shuffle_key(mixture.seed) <= col("last_key")
    n_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    return (
        lookup_join(annotated_df, cutoffs_df, ["path"], "inner", spread_by=["identity"])
        .filter(n_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
    )


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children using water-filling.

    Each child gets ``water_level`` tokens per unit of weight, capped at its capacity. Children are
    ordered by capacity-to-weight ratio, and each yields a candidate level that assumes all earlier
    children are saturated. The highest candidate is the level that uses the full budget.
    """
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(try_divide("capacity", "weight"), "path")
    saturated_capacity = F.sum("capacity").over(running_window) - col("capacity")
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    candidate_level = try_divide(col("budget") - saturated_capacity, remaining_weight)
    water_level = coalesce(F.max("proposal").over(sibling_window), lit(0.0))
    return children_df.withColumn("proposal", candidate_level).withColumn(
        "budget", least("capacity", water_level * col("weight"))
    )


def _compute_epoch_cutoffs(
    sizes_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the ``last_key`` of its partial epoch, if any."""
    epochs_df = budgets_df.filter(col("budget") > 0).select(
        "path",
        expr("budget div tokens").cast("int").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("missing"),
    )
    key = _shuffle_key(seed)
    cutoff_bins_df = epochs_df.filter(col("missing") > 0)
    in_bin = lit(True)
    for shift in _HISTOGRAM_SHIFTS:
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("bin")
        ) - col("tokens")
        cutoff_bins_df = materialize(
            lookup_join(
                sizes_df, cutoff_bins_df, ["path"], "inner", spread_by=["identity"]
            )
            .filter(in_bin)
            .groupBy(
                "path", "full_epochs", "missing", shiftright(key, shift).alias("bin")
            )
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("missing", col("missing") - preceding_tokens)
            .filter(col("missing").between(1, col("tokens")))
            .drop("tokens")
        )
        in_bin = shiftright(key, shift) == col("bin")
    last_keys_df = cutoff_bins_df.select("path", col("bin").alias("last_key"))
    return epochs_df.drop("missing").join(last_keys_df, "path", "left")


def _shuffle_key(seed: int) -> Column:
    """Return a document's pseudorandom sort key for its leaf's final, partial epoch."""
    return xxhash64(lit(seed), "full_epochs", "identity")


def _last_element(path: Column) -> Column:
    return element_at(path, -1)
