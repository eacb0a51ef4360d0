"""Database-style constraint checks for DataFrames, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A named column constraint, with a violation predicate (`broken`) and a numeric value to report (`found`)."""

    column: str
    name: str
    broken: Column
    found: Column | None = None

    def within(self, parent: str) -> "Rule":
        """Return a copy of this rule, reported as a field of the nested column `parent`."""
        return replace(self, column=f"{parent}.{self.column}")


def not_null(*columns: str) -> list[Rule]:
    """Require each of `columns` to be non-null. Empty strings pass."""
    return [Rule(column, "not_null", F.col(column).isNull()) for column in columns]


def max_length(**limits: int) -> list[Rule]:
    """Limit each column's length in code points. Nulls pass, as they do in the rules below."""
    return [
        Rule(column, "length", F.length(column) > limit, F.length(column))
        for column, limit in limits.items()
    ]


def fits_type(column: str, data_type: str) -> Rule:
    """Require the value to fit the range of `data_type` after rounding to that type's scale."""
    value = F.col(column)
    return Rule(
        column,
        "overflow",
        value.isNotNull() & value.try_cast(data_type).isNull(),
        value,
    )


def positive(column: str) -> Rule:
    """Require the value to be greater than 0."""
    return Rule(column, "positive", F.col(column) <= 0, F.col(column))


def with_parent(
    df: DataFrame, column: str, parent: DataFrame, *parent_cols: str
) -> DataFrame:
    """Join `column` to the parent's ids, adding `parent_cols` and the match flag used by `foreign_key`.

    This is a plain left join, so adaptive query execution can split partitions skewed by one id or by nulls.
    """
    ids = parent.select(
        F.col("id").alias(column), F.lit(True).alias(f"_{column}_stored"), *parent_cols
    )
    return df.join(ids, column, "left")


def with_orphan_ids(
    df: DataFrame, source: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the `foreign_key` match flag for each column in `parents` to a large `df` derived from `source`.

    Only distinct ids are joined to the parents. The orphan ids are materialized so Spark can broadcast them
    when there are few, which is nearly always the case. `df` then needs no shuffle.
    """

    def find_orphan_ids(column: str) -> DataFrame:
        ids = source.select(F.col(column).alias("id")).dropna().distinct()
        return ids.join(parents[column], "id", "left_anti").withColumn(
            "column", F.lit(column)
        )

    orphans = materialize(reduce(DataFrame.union, map(find_orphan_ids, parents)))
    for column in parents:
        flag, ids = f"_{column}_stored", orphans.filter(
            F.col("column") == column
        ).withColumnRenamed("id", column)
        df = (
            df.join(ids, column, "left")
            .withColumn(flag, F.when(F.isnull("column"), True))
            .drop("column")
        )
    return df


def foreign_key(column: str) -> Rule:
    """Require `column` to be null or match a parent id. Apply `with_parent` or `with_orphan_ids` first."""
    is_orphan = F.col(column).isNotNull() & F.col(f"_{column}_stored").isNull()
    return Rule(column, "foreign_key", is_orphan, F.col(column))


def find_violations(
    df: DataFrame, rules: Sequence[Rule], found_type: str = "bigint"
) -> DataFrame:
    """Return each row once per rule it violates, adding the columns `column_name`, `rule` and `found`."""
    checks = [
        F.struct(
            rule.broken.alias("_broken"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.found).cast(found_type).alias("found"),
        )
        for rule in rules
    ]
    invalid_df = df.filter(reduce(or_, (rule.broken for rule in rules)))
    return (
        invalid_df.select("*", F.inline(F.array(*checks)))
        .filter("_broken")
        .drop("_broken")
    )


def violation_reasons(rules: Sequence[Rule]) -> Column:
    """Return a row's violations as a string such as ``email:length,phone:not_null``, or null if it is valid."""
    reasons = (F.when(rule.broken, f"{rule.column}:{rule.name}") for rule in rules)
    return F.nullif(F.concat_ws(",", *reasons), F.lit(""))


def count_occurrences(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each non-null value of `column`. A count above 1 violates a unique constraint."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], unique: Sequence[str] = ()
) -> DataFrame:
    """Return (column_name, rule, bad_rows) for all `rules`, checked in one pass, and for each `unique` column."""

    def build_result(column: str, rule: str, bad_rows: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            bad_rows.alias("bad_rows"),
        )

    rule_counts = df.agg(
        F.array(
            *(build_result(r.column, r.name, F.count_if(r.broken)) for r in rules)
        ).alias("counts")
    )
    num_duplicates = F.expr(
        "coalesce(sum(occurrences) FILTER (WHERE occurrences > 1), 0)"
    )
    duplicate_counts = (
        count_occurrences(df, column).agg(
            F.array(build_result(column, "unique", num_duplicates))
        )
        for column in unique
    )
    return reduce(DataFrame.union, duplicate_counts, rule_counts).select(
        F.inline("counts")
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add default values for columns missing from `df`. As in a database, explicit nulls are preserved."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
