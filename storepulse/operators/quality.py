"""Constraint checks over the operational tables.

Parquet enforces no keys, references or domains, so each declared constraint
is a query that counts the rows breaking it.  Every check returns
``table_name, rule, violations`` with one row per rule, zero included.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.schemas import (
    FOREIGN_KEYS,
    MONEY_COLUMNS,
    PRIMARY_KEYS,
    TABLES,
    TEXT_WIDTHS,
    TRAFFIC_LEVELS,
)

_MONEY_LIMIT = Decimal(10) ** 8


def rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One scan of ``df`` computing every rule's count, unpivoted to rows."""
    agg = df.agg(*[expr.cast("bigint").alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 F.col(f"_r{i}").alias("violations"))
                        for i, (rule, _) in enumerate(rules)])
    return agg.select(F.inline(entries))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows that would have to go for the first column to be a key:
    NULL keys plus every repeat of a non-NULL key."""
    key = PRIMARY_KEYS[table]
    return rule_counts(df, table, [("primary_key", F.count(F.lit(1)) - F.countDistinct(key))])


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key violations of each table."""
    return _union([primary_key_violations(tables[t], t) for t in TABLES])


def reference_violations(child: DataFrame, column: str, parent: DataFrame,
                         parent_column: str) -> Column | DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row.

    References are counted per distinct value before the anti join, so the
    join sees each referenced id once however many rows carry it.
    """
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(parent_column).alias("_ref"))
    return refs.join(keys, "_ref", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references without a parent, per declared foreign key."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        counted = reference_violations(tables[child], column, tables[parent], parent_column)
        parts.append(counted.select(F.lit(child).alias("table_name"),
                                    F.lit(f"{column} -> {parent}.{parent_column}").alias("rule"),
                                    "violations"))
    return _union(parts)


def domain_rules() -> list[tuple[str, Column]]:
    return [(rule, F.count_if(pred)) for rule, pred in domain_predicates()]


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Condition rows whose hour or traffic level lies outside its domain."""
    return rule_counts(tables["weather_traffic_flags"], "weather_traffic_flags", domain_rules())


def money_misfit(c: Column, dtype: T.DataType) -> Column:
    """True when a non-NULL amount does not fit numeric(10,2): absolute value
    of 10^8 or more, or more than two decimal places."""
    if isinstance(dtype, T.StringType):
        fine = c.try_cast(T.DecimalType(38, 28))
        return c.isNotNull() & F.coalesce((F.abs(c.try_cast("double")) >= F.lit(float(_MONEY_LIMIT)))
                                          | (fine != F.round(fine, 2)), F.lit(False))
    if isinstance(dtype, T.DecimalType):
        v = c
    else:
        v = c.cast("string").try_cast(T.DecimalType(38, 10))
    too_big = F.abs(v) >= F.lit(_MONEY_LIMIT)
    too_fine = v != F.round(v, 2)
    return c.isNotNull() & (too_big | too_fine)


def width_predicates(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    """Per declared width of ``table``: the rule text and a predicate that is
    true for a row breaking it (NULL passes)."""
    rules: list[tuple[str, Column]] = []
    for t, column, width in TEXT_WIDTHS:
        if t == table:
            rules.append((f"{column} length <= {width}", F.char_length(F.col(column)) > width))
    types = {f.name: f.dataType for f in df.schema.fields}
    for t, column in MONEY_COLUMNS:
        if t == table:
            rules.append((f"{column} fits numeric(10,2)", money_misfit(F.col(column), types[column])))
    return rules


def domain_predicates() -> list[tuple[str, Column]]:
    """The condition-table domain rules as (rule text, breaking predicate)."""
    hour = F.col("hour")
    level = F.col("traffic_level")
    return [
        ("hour between 0 and 23", hour.isNotNull() & ~hour.between(0, 23)),
        ("traffic_level in (low, medium, high)", level.isNotNull() & ~level.isin(*TRAFFIC_LEVELS)),
    ]


def width_rules(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    return [(rule, F.count_if(pred)) for rule, pred in width_predicates(df, table)]


def check_widths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared width and amounts that overflow
    numeric(10,2), per rule."""
    parts = []
    for table in TABLES:
        rules = width_rules(tables[table], table)
        if rules:
            parts.append(rule_counts(tables[table], table, rules))
    return _union(parts)


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every key, reference, domain and width rule with its violations.

    The key, width and domain rules of a table are computed in one
    aggregation over one scan of it; only the references need joins.
    """
    parts = []
    for table in TABLES:
        df = tables[table]
        rules = [("primary_key", "primary_key",
                  F.count(F.lit(1)) - F.countDistinct(PRIMARY_KEYS[table]))]
        if table == "weather_traffic_flags":
            rules += [("domain", rule, expr) for rule, expr in domain_rules()]
        rules += [("width", rule, expr) for rule, expr in width_rules(df, table)]
        agg = df.agg(*[expr.cast("bigint").alias(f"_r{i}") for i, (_, _, expr) in enumerate(rules)])
        entries = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                                     F.lit(rule).alias("rule"), F.col(f"_r{i}").alias("violations"))
                            for i, (check, rule, _) in enumerate(rules)])
        parts.append(agg.select(F.inline(entries)))
    parts.append(check_foreign_keys(tables).withColumn("check", F.lit("foreign_key")))
    return _union([p.select("check", "table_name", "rule", "violations") for p in parts])


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats included."""
    return _union([tables[t].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES])
