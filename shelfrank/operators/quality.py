"""Data quality rules, validation and reporting for the interactions and products datasets."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.names import column
from shelfrank.functions.numbers import sum_columns, nan_to_null, to_decimal, total
from shelfrank.functions.times import to_timestamp
from shelfrank.operators.joins import with_bloom_filter_flag, materialize_with_size
from shelfrank.schemas import ARRIVAL_COLUMNS, INTERACTION_COLUMNS, PRODUCT_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. Nulls always fail; a rule without ``parse`` is just a not-null check.

    ``parse`` converts string columns, and ``accepts`` validates the parsed value. Failures are counted under
    ``metric`` and quarantined with ``reason``. A missing column fails every row, but ``issue`` is reported in
    addition to the schema issue only if the rule is ``essential``.
    """

    column: str
    issue: str
    metric: str | None = None
    reason: str | None = None
    parse: Callable[[Column], Column] | None = None
    accepts: Callable[[Column], Column] = F.isnotnull
    essential: bool = False

    def fails(self, raw_value: Column, is_text: bool = True) -> Column:
        """Return whether ``raw_value`` violates the rule. The result is never null."""
        value = self.parse(raw_value) if self.parse and is_text else raw_value
        return ~F.coalesce(self.accepts(value), F.lit(False))


@dataclass(frozen=True)
class QualitySpec:
    """A dataset's required columns and validation rules. Issues are reported in rule order."""

    dataset: str
    noun: str
    columns: tuple[str, ...]
    rules: tuple[Rule, ...]

    @property
    def value_rules(self) -> list[Rule]:
        """The rules that validate values and report their own metric."""
        return [rule for rule in self.rules if rule.metric]

    @property
    def metrics(self) -> list[str]:
        """The names of the data quality metrics."""
        return [
            "missing_values",
            "duplicate_rows",
            *(rule.metric for rule in self.value_rules),
        ]

    def missing_columns(self, actual_columns: Column) -> Column:
        """Return the sorted required column names missing from the ``actual_columns`` array."""
        return F.array_except(
            F.lit(sorted(self.columns)), F.coalesce(actual_columns, F.array())
        )

    def schema_issue(self, missing: Column) -> Column:
        """Return the schema mismatch message for an array of missing columns, or null if it is empty."""
        prefix = F.lit(f"Schema mismatch - missing {self.noun} columns: ")
        return F.when(
            F.size(missing) > 0, F.concat(prefix, F.array_join(missing, ", "))
        )


# Allowed value ranges and issue messages for the quality report.
INTERACTIONS = QualitySpec(
    dataset="interactions",
    noun="interaction",
    columns=INTERACTION_COLUMNS,
    rules=(
        Rule(
            "rating",
            "Ratings outside allowed range 1-5",
            metric="invalid_rating_values",
            reason="invalid_rating",
            parse=to_decimal,
            accepts=lambda rating: rating.between(1, 5),
            essential=True,
        ),
        Rule("user_id", "Missing user_id values"),
        Rule("product_id", "Missing product_id values"),
        Rule(
            "event_timestamp",
            "Invalid or missing event_timestamp values",
            metric="invalid_timestamps",
            reason="invalid_timestamp",
            parse=to_timestamp,
        ),
    ),
)
PRODUCTS = QualitySpec(
    dataset="products",
    noun="product",
    columns=PRODUCT_COLUMNS,
    rules=(
        Rule("product_id", "Missing product_id values"),
        Rule("category", "Missing category values"),
        Rule(
            "price",
            "Invalid price values",
            metric="invalid_price_values",
            reason="invalid_price",
            parse=to_decimal,
            accepts=lambda price: price > 0,
        ),
        Rule(
            "popularity_score",
            "Invalid popularity_score values",
            metric="invalid_popularity_values",
            reason="invalid_popularity",
            parse=to_decimal,
            accepts=lambda score: score.between(0, 5),
        ),
    ),
)


class ContentColumns:
    """The columns to validate: all except ingestion metadata and grouping columns. NaN is treated as null."""

    def __init__(self, rows: DataFrame, ignore: Sequence[str] = ()) -> None:
        self.types = {
            name: dtype
            for name, dtype in rows.dtypes
            if name not in (*ARRIVAL_COLUMNS, *ignore)
        }

    def cell(self, name: str) -> Column:
        """Return one content column with NaN converted to null."""
        return (
            nan_to_null(column(name))
            if self.types[name] in ("double", "float")
            else column(name)
        )

    def cells(self) -> list[Column]:
        """Return all content columns, aliased to their original names."""
        return [self.cell(name).alias(name) for name in self.types]

    def missing_cells(self) -> Column:
        """Count the null values in each row."""
        return sum_columns(self.cell(name).isNull().cast("int") for name in self.types)

    def breaks(self, rule: Rule) -> Column:
        """Return whether a row violates ``rule``."""
        if rule.column not in self.types:
            return F.lit(True)
        return rule.fails(
            self.cell(rule.column), is_text=self.types[rule.column] == "string"
        )


def validate(rows: DataFrame, spec: QualitySpec, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count``, the spec's metrics, ``issues`` and ``passed`` as one row, or one row per ``by`` group.

    Runs in a single scan. Duplicates are aggregated map-side and the shuffle is keyed on row content, so neither
    large groups nor heavily duplicated rows cause skew.
    """
    content = ContentColumns(rows, ignore=by)
    return _evaluate_rules(
        rows.groupBy(*by, *content.cells()).agg(F.count("*").alias("row_copies")),
        content,
        spec,
        by,
    )


def validate_stored(rows: DataFrame, spec: QualitySpec) -> DataFrame:
    """Return the same result as :func:`validate` for a table that is cheaper to rescan than to shuffle in full.

    Shuffles row hashes instead, and compares full rows only when their hash may be duplicated.
    """
    content = ContentColumns(rows)
    if not content.types:
        return validate(rows, spec)
    aliases = [f"cell_{index}" for index in range(len(content.types))]
    hashed_df = (
        rows.select(*content.cells())
        .toDF(*aliases)
        .withColumn("row_hash", F.xxhash64(*aliases))
    )
    duplicate_hashes = materialize_with_size(
        hashed_df.groupBy("row_hash")
        .count()
        .where(F.col("count") > 1)
        .select("row_hash")
    )
    flagged_df = with_bloom_filter_flag(
        hashed_df, duplicate_hashes, ["row_hash"], "may_repeat"
    )
    unique_df = flagged_df.where(~F.col("may_repeat")).select(*aliases, F.lit(1))
    distinct_df = (
        flagged_df.where("may_repeat").groupBy(*aliases).count().union(unique_df)
    )
    return _evaluate_rules(
        distinct_df.toDF(*content.types, "row_copies"), content, spec
    )


def _evaluate_rules(
    distinct_df: DataFrame,
    content: ContentColumns,
    spec: QualitySpec,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the :func:`validate` result from distinct rows and their ``row_copies`` counts."""
    row_copies = F.col("row_copies")
    counts_df = distinct_df.groupBy(*by).agg(
        total(row_copies).alias("row_count"),
        total(row_copies * content.missing_cells()).alias("missing_values"),
        total(row_copies - 1).alias("duplicate_rows"),
        F.array(
            *(total(F.when(content.breaks(rule), row_copies)) for rule in spec.rules)
        ).alias("failures"),
    )

    failure_counts = {
        rule: F.col("failures")[index] for index, rule in enumerate(spec.rules)
    }
    issue_conditions = {
        rule: count > 0 if rule.column in content.types else F.lit(rule.essential)
        for rule, count in failure_counts.items()
    }
    issues = F.array(
        spec.schema_issue(spec.missing_columns(F.lit(list(content.types)))),
        F.when(
            F.col("missing_values") > 0,
            f"Missing values detected in {spec.dataset} data",
        ),
        F.when(F.col("duplicate_rows") > 0, f"Duplicate {spec.noun} rows detected"),
        *(
            F.when(condition, rule.issue)
            for rule, condition in issue_conditions.items()
        ),
    )
    return counts_df.select(
        *by,
        "row_count",
        "missing_values",
        "duplicate_rows",
        *(failure_counts[rule].alias(rule.metric) for rule in spec.value_rules),
        F.array_compact(issues).alias("issues"),
    ).withColumn("passed", F.size("issues") == 0)


def metric_map(spec: QualitySpec) -> Column:
    """Return the counts in a :func:`validate` result as a map from metric name to value."""
    return F.map_from_arrays(
        F.lit(["rows", *spec.metrics]), F.array("row_count", *spec.metrics)
    )


def rating_range_ok(spec: QualitySpec) -> Column:
    """Return whether a :func:`validate` result has no invalid ratings, or null for a dataset without ratings."""
    return (metric_map(spec)["invalid_rating_values"] == 0).alias("rating_range_ok")


def build_quality_report(tables: Mapping[QualitySpec, DataFrame]) -> DataFrame:
    """Report columns, metrics and issues, one row per dataset. ``passed`` is true only if no dataset has issues."""
    results = (
        validate_stored(df, spec).select(
            F.lit(spec.dataset).alias("dataset"),
            "row_count",
            "missing_values",
            "duplicate_rows",
            F.lit(list(ContentColumns(df).types)).alias("columns"),
            metric_map(spec).alias("metrics"),
            rating_range_ok(spec),
            "issues",
            F.size("issues").alias("issue_count"),
        )
        for spec, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, results)
        .agg(
            F.collect_list(F.struct("*")).alias("datasets"),
            (F.sum("issue_count") == 0).alias("passed"),
        )
        .select(
            F.inline("datasets"), F.size("datasets").alias("datasets_checked"), "passed"
        )
    )
