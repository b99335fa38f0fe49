"""Mix data sources to target weights using only DataFrame operations.

Each source's documents are hashed into blocks. The blocks are reshuffled every epoch and sampled until the source's
target word count is reached, which sets its block quota. A binary tree then recursively halves the output shards,
splitting the quotas between the halves with a multivariate hypergeometric draw. Each shard gets the same distribution
as under a global shuffle of the blocks, and the quotas still sum exactly. Shards receive disjoint ranges of the
shuffled blocks and shuffle their rows locally. All randomness is hash-based, so reruns and retries are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import total
from shelfrank.llm.columns import uniform, word_count
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_row_index
from shelfrank.runtime import materialize, get_shuffle_partitions, spill

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Outcomes more than this many standard deviations from the mean have negligible probability in double precision.
_MAX_STD_DEVS = 10
_LEVELS_PER_STAGE = 6
_SOURCES_PER_TREE = 256


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, using None for the null source. Unlisted sources get 0."""

    def with_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return with_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def with_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, [F.asc_nulls_last("source")], "place")
        return indexed.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
        )

    return with_weights


@dataclass(frozen=True)
class MixSettings:
    """Budget and sizing parameters for a mixture.

    ``budget_share`` is the output size as a fraction of the input word count. Each document appears at most
    ``max_epochs`` times. ``block_words`` and ``shard_words`` are the approximate block and output shard sizes.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1 << 13
    shard_words: int = 1 << 22
    seed: int = 0


class Mixture:
    """A sample of whole documents in which each source's word count is proportional to its weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. A source's sampled word count differs from its target by at most half its longest document.
    Null is treated as a regular source. Null or empty text has size 0 and is included only when its whole block is.
    Rows with the same id and text are sampled together, as one longer document. Other columns are passed through
    regardless of their names, and empty input yields an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        settings: MixSettings = MixSettings(),
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> None:
        self._settings = settings
        key_cols = [
            F.xxhash64(source).alias("source_key"),
            F.xxhash64(doc_id, text, F.lit(settings.seed)).alias("key"),
        ]
        self._rows = docs.select(*key_cols, F.struct("*").alias("row"))
        id_cols = [F.col(doc_id).alias("doc_id"), F.col(source).alias("source")]
        self._sizes = spill(
            docs.select(*key_cols, *id_cols, word_count(text).alias("size"))
        )
        sources = materialize(
            self._sizes.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        self.sources, total_words = _with_targets(weighting(sources), settings)
        self.shards = max(-(-int(total_words) // settings.shard_words), 1)
        self._plan = self._deal(self._draw_blocks())

    def ledger(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its sampled word count (``taken``).

        ``placements`` lists the ``shard`` of each copy and its sort key within that shard (``turn``).
        """
        taken = (F.col("size") * F.size("placements")).alias("taken")
        return self._place(self._sizes).select(
            "doc_id", "size", "source_size", "target", taken, "source", "placements"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows, including repeats. Each partition is one shard in shuffled order."""
        copies = self._place(self._rows).select("row", F.inline("placements"))
        return (
            copies.repartitionById(self.shards, "shard")
            .sortWithinPartitions("turn")
            .select("row.*")
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        n_blocks = F.greatest(
            F.ceil(F.col("source_size") / self._settings.block_words), F.lit(1)
        )
        sources = self.sources.select("source_key", "source_size", "target")
        return lookup_join(df, sources, "source_key", "inner", salt="key").withColumn(
            "block", F.pmod("key", n_blocks)
        )

    def _draw_blocks(self) -> DataFrame:
        """Sample blocks up to each source's target, returning one row per sampled block and epoch.

        ``position`` is the index within the source's quota, and ``wanted`` is the word budget left before the block.
        Cumulative sums are computed within buckets (``run``) and then across buckets. Each bucket holds about the
        square root of the block count, so a large source never ends up in a single window partition.
        """
        settings = self._settings
        by_block = self._in_blocks(self._sizes).groupBy(
            "source_key", "source_size", "target", "block"
        )
        n_epochs = F.least(
            F.ceil(F.col("target") / F.col("source_size")), F.lit(settings.max_epochs)
        )
        candidates = by_block.agg(F.sum("size").alias("words")).where("target > 0")
        candidates = candidates.withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), n_epochs))
        )
        order = F.xxhash64("source_key", "block", "epoch", F.lit(settings.seed))
        n_runs = F.ceil(F.sqrt(F.col("source_size") / settings.block_words))
        candidates = materialize(
            candidates.withColumns(
                {"order": order, "run": F.pmod(order, n_runs), "blocks": F.lit(1)}
            )
        )

        run_keys = ["source_key", "epoch", "run"]
        metrics = ("words", "blocks")
        across_runs = Window.partitionBy("source_key").orderBy("epoch", "run")
        within_run = Window.partitionBy(run_keys).orderBy("order", "block")
        run_totals = candidates.groupBy(run_keys).agg(
            *(F.sum(c).alias(c) for c in metrics)
        )
        run_offsets = [
            (F.sum(c).over(across_runs) - F.col(c)).alias(f"earlier_{c}")
            for c in metrics
        ]
        word_offset, block_offset = (
            F.sum(c).over(within_run) - F.col(c) + F.col(f"earlier_{c}")
            for c in metrics
        )
        candidates = candidates.join(
            run_totals.select(*run_keys, *run_offsets), run_keys
        )
        candidates = candidates.withColumns(
            {"position": block_offset, "wanted": F.col("target") - word_offset}
        )
        return materialize(candidates.where("wanted > 0"))

    def _closing_keys(self, sampled: DataFrame) -> DataFrame:
        """For each quota's final partial block, select the document ``keys`` that fill the remaining word budget.

        Only documents with words are collected, which bounds each list to about ``block_words`` entries.
        """
        partial_blocks = sampled.where("wanted < words").select(
            "source_key", "block", "position", "wanted", "words"
        )
        sizes = self._in_blocks(self._sizes.where("size > 0"))
        candidates = lookup_join(
            sizes, partial_blocks, ["source_key", "block"], "inner", salt="key"
        )
        group_keys = ["source_key", "position", "wanted", "words"]
        docs = candidates.groupBy(*group_keys, "key").agg(F.sum("size").alias("size"))
        blocks = docs.groupBy(group_keys).agg(
            F.collect_list(F.struct("size", "key")).alias("docs")
        )
        keys = _select_best_fit(F.col("docs"), F.col("words"), F.col("wanted"))
        return blocks.select("source_key", "position", keys.alias("keys"))

    def _deal(self, sampled: DataFrame) -> DataFrame:
        """Assign sampled blocks to shards. ``uses`` lists a block's assignments; null ``keys`` means the full block."""
        quotas = sampled.groupBy("source_key").agg(F.count("*").alias("count"))
        positions = F.explode(
            F.sequence("first", F.col("first") + F.col("count") - 1)
        ).alias("position")
        shards = split_quotas(quotas, self.shards, self._settings.seed).select(
            "source_key", positions, "shard"
        )
        join_keys = ["source_key", "position"]
        assigned = sampled.join(shards.hint("merge"), join_keys).join(
            self._closing_keys(sampled), join_keys, "left"
        )
        assignments = F.array_sort(
            F.collect_list(F.struct("epoch", "shard", "keys"))
        ).alias("uses")
        return materialize(assigned.groupBy("source_key", "block").agg(assignments))

    def _place(self, df: DataFrame) -> DataFrame:
        def to_placement(assignment: Column) -> Column:
            return F.struct(
                assignment["shard"].alias("shard"),
                F.xxhash64("key", assignment["epoch"]).alias("turn"),
            )

        def includes_row(assignment: Column) -> Column:
            return assignment["keys"].isNull() | F.array_contains(
                assignment["keys"], F.col("key")
            )

        joined = lookup_join(
            self._in_blocks(df), self._plan, ["source_key", "block"], "left", salt="key"
        )
        assignments = F.filter(F.coalesce("uses", F.array()), includes_row)
        return joined.withColumn("placements", F.transform(assignments, to_placement))


def _select_best_fit(docs: Column, words: Column, budget: Column) -> Column:
    """Greedily select the keys of ``docs`` whose sizes sum to about ``budget``. ``words`` is the size of all ``docs``.

    Documents are visited longest first. One is selected if it fits, or if it overshoots the budget by no more than
    all remaining documents combined would undershoot it.
    """

    def state(budget: Column, remaining: Column, keys: Column) -> Column:
        return F.struct(
            budget.alias("wanted"), remaining.alias("rest"), keys.alias("keys")
        )

    def step(acc: Column, doc: Column) -> Column:
        budget = acc["wanted"]
        remaining = acc["rest"] - doc["size"]
        keys = acc["keys"]
        should_select = doc["size"] - budget <= F.greatest(budget - remaining, F.lit(0))
        selected = state(
            budget - doc["size"], remaining, F.array_append(keys, doc["key"])
        )
        return F.when(should_select, selected).otherwise(state(budget, remaining, keys))

    return F.aggregate(
        F.sort_array(docs, asc=False),
        state(budget, words, F.array().cast("array<long>")),
        step,
    )["keys"]


def _with_targets(sources: DataFrame, settings: MixSettings) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` word count, and the sum of the targets.

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap.
    """
    sources = materialize(sources)
    cap = settings.max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") > cap
        sums = (
            total(F.col("source_size")),
            total(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        budget = (
            settings.budget_share * total_words if uncapped_weight else capped_words
        )
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            return (
                sources.withColumn(
                    "target", F.least(level * F.col("weight"), cap.cast("double"))
                ),
                budget,
            )
        level = (budget - capped_words) / uncapped_weight


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split the ``count`` of each ``source_key`` across ``shards``.

    Returns ``shard``, ``source_key``, ``first`` and ``count``: disjoint ranges that cover each source's quota. A tree
    node is a single row with one entry per source, so each tree is limited to a few hundred sources. Within a tree,
    shard totals differ by at most one.
    """
    runs = F.struct("source_key", F.lit(0).cast("long").alias("first"), "count")
    tree_id = F.pmod(
        F.xxhash64("source_key"), F.lit(quotas.count() // _SOURCES_PER_TREE + 1)
    )
    roots = quotas.groupBy(tree_id).agg(
        F.array_sort(F.collect_list(runs)).alias("runs")
    )
    nodes = roots.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "runs")
    children = _split_node()
    lower_counts = _draw_for_lower_half(seed)
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("drawn", lower_counts)
            .select(F.inline(children))
            .where("low < high")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = materialize(
                nodes.repartition(
                    min(1 << level, get_shuffle_partitions(nodes.sparkSession))
                )
            )
    return nodes.select(F.col("low").alias("shard"), F.inline("runs"))


def _midpoint() -> Column:
    return F.shiftright(F.col("low") + F.col("high"), 1)


def _split_node() -> Column:
    """Split a node into two children. ``drawn`` holds the number of items from each run assigned to the lower child."""

    def make_child(
        low: Column, high: Column, split_run: Callable[[Column, Column], Column]
    ) -> Column:
        runs = F.filter(
            F.zip_with("runs", "drawn", split_run), lambda run: run["count"] > 0
        )
        return F.struct(low.alias("low"), high.alias("high"), runs.alias("runs"))

    def get_remainder(run: Column, drawn: Column) -> Column:
        return run.withField("first", run["first"] + drawn).withField(
            "count", run["count"] - drawn
        )

    lower = make_child(
        F.col("low"), _midpoint(), lambda run, drawn: run.withField("count", drawn)
    )
    return F.array(lower, make_child(_midpoint(), F.col("high"), get_remainder))


def _draw_for_lower_half(seed: int) -> Column:
    """Sample multivariate hypergeometric counts for the lower child, using one conditional draw per source."""
    counts = F.col("runs")["count"]
    population = F.aggregate(
        counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    # Stochastic rounding keeps remainder blocks from different trees from accumulating in the same shards.
    n_shards = F.col("high") - F.col("low")
    rounding = F.pmod(F.xxhash64(F.lit(seed), "low", "high", "runs"), n_shards)
    capacity = F.floor(
        (population * (_midpoint() - F.col("low")) + rounding) / n_shards
    )

    def state(population: Column, capacity: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"), capacity.alias("room"), drawn.alias("drawn")
        )

    def step(acc: Column, run: Column) -> Column:
        capacity = acc["room"] - F.coalesce(
            F.try_element_at(acc["drawn"], F.lit(-1)), F.lit(0)
        )
        draw_seed = F.xxhash64(F.lit(seed), "low", "high", run["source_key"])
        drawn = hypergeometric(acc["population"], run["count"], capacity, draw_seed)
        return state(
            acc["population"] - run["count"],
            capacity,
            F.array_append(acc["drawn"], drawn),
        )

    return F.aggregate(
        "runs", state(population, capacity, F.array().cast("array<long>")), step
    )["drawn"]


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` appear in ``draws`` made without replacement.

    Log-probabilities are computed by recurrence and sampled with the Gumbel-max trick, which is exact and needs neither
    factorials nor a normalizing constant. The result is deterministic for a given ``seed``.
    """
    mean = draws * (successes / population)
    radius = _MAX_STD_DEVS * (F.sqrt(mean) + 2)
    k_min = F.greatest(
        F.floor(mean - radius), draws - (population - successes), F.lit(0)
    )
    k_max = F.least(F.ceil(mean + radius), successes, draws)

    def state(log_weight: Column, score: Column, k: Column) -> Column:
        best = F.struct(score.alias("score"), k.alias("outcome"))
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def step(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k + 1)
            / k
            * (draws - k + 1)
            / (population - successes - draws + k)
        )
        log_weight = F.when(k > k_min, acc["log_weight"] + F.log(ratio)).otherwise(0.0)
        current = state(log_weight, log_weight - F.log(-F.log(uniform(seed, k))), k)
        return current.withField("best", F.greatest(acc["best"], current["best"]))

    initial = state(F.lit(0.0), F.lit(float("-inf")), F.lit(0).cast("long"))
    return F.aggregate(F.sequence(k_min, k_max), initial, step)["best"]["outcome"]
