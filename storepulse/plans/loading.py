"""Moving the operational tables in and out: CSV export with a round-trip
check, the validated parent-first load and its resumable rerun, and the
split of each table into clean and quarantined rows.

Loaded tables are versioned (see :mod:`storepulse.sources.versioned`): a
load appends a committed version per table, and nothing written by an
interrupted run becomes visible.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators import quality as qa
from storepulse.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLES, conform
from storepulse.session import work_folder
from storepulse.sources import versioned
from storepulse.sources.csv import read_csv, read_csv_amounts_as_text, write_csv
from storepulse.sources.folders import write_in_place_of


def _blank_as_null(df: DataFrame) -> DataFrame:
    return df.select([
        (F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)) if isinstance(f.dataType, T.StringType)
         else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames with the same columns: rows of ``a``
    count +1 and rows of ``b`` count -1, and every distinct row must net to
    zero.  One aggregation, partial on the map side."""
    signed = a.withColumn("_sp_sign", F.lit(1)).unionByName(b.withColumn("_sp_sign", F.lit(-1)))
    nets = signed.groupBy(*a.columns).agg(F.sum("_sp_sign").alias("_sp_net"))
    return nets.where(F.col("_sp_net") != 0).isEmpty()


def export_tables_csv(tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write every table as a CSV folder ``out_root/<table>`` with a header, in place of an earlier export, and
    check that reading it back with the declared schema gives the same rows."""
    results = []
    spark = next(iter(tables.values())).sparkSession
    for table in TABLES:
        df = tables[table]
        path = os.path.join(out_root, table)
        write_in_place_of(spark, path, lambda folder: write_csv(df, folder))
        results.append((table, df.count(), same_rows(_blank_as_null(df), _blank_as_null(read_csv(spark, path, table)))))
    schema = "table_name string, rows_written bigint, round_trip_equal boolean"
    return spark.createDataFrame(results, schema)


def _first_violation(spark: SparkSession, table: str, new: DataFrame,
                     stored: Mapping[str, DataFrame]) -> str | None:
    """The first check that ``new`` rows of ``table`` fail: key, reference, domain
    or width; keys and references count rows already stored."""
    key = PRIMARY_KEYS[table]
    combined = stored[table].select(key).unionByName(new.select(key))
    if combined.agg((F.count(F.lit(1)) - F.countDistinct(key)).alias("v")).first()["v"] > 0:
        return "key"
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != table:
            continue
        v = qa.reference_violations(new, column, stored[parent], parent_column).first()["violations"]
        if v > 0:
            return "reference"
    checks = []
    if table == "weather_traffic_flags":
        checks.append(("domain", qa.check_domains({table: new})))
    rules = qa.width_rules(new, table)
    if rules:
        checks.append(("width", qa.rule_counts(new, table, rules)))
    for name, check in checks:
        if not check.where("violations > 0").isEmpty():
            return name
    return None


def _load(spark: SparkSession, csv_root: str, store_root: str, load_id: str,
          resume: bool) -> list[tuple]:
    out = []
    staging = work_folder(spark, "load")
    stored = {t: versioned.read_appended(spark, os.path.join(store_root, t), SCHEMAS[t]) for t in TABLES}
    blocked = False
    for table in TABLES:
        table_root = os.path.join(store_root, table)
        source = read_csv_amounts_as_text(spark, os.path.join(csv_root, table), table)
        done = [e for e in versioned.log(spark, table_root)
                if e["kind"] == "append" and e["source"] == load_id]
        if blocked:
            out.append((table, source.count(), 0, "skipped", None))
            continue
        if resume and done:
            out.append((table, source.count(), done[-1]["rows"], "loaded", None))
            continue
        staged = os.path.join(staging, table)
        source.write.parquet(staged)
        new = spark.read.schema(source.schema).parquet(staged)
        rows_read = new.count()
        rule = _first_violation(spark, table, new, stored)
        if rule is not None:
            blocked = True
            out.append((table, rows_read, 0, "rejected", rule))
            continue
        version = versioned.new_version()
        versioned.write_data(conform(new, table), table_root, version)
        versioned.commit(spark, table_root, version, "append", rows_read, source=load_id)
        stored[table] = versioned.read_appended(spark, table_root, SCHEMAS[table])
        out.append((table, rows_read, rows_read, "loaded", None))
    return out


def load_tables(spark: SparkSession, csv_root: str, store_root: str,
                load_id: str | None = None) -> DataFrame:
    """Load the eight tables from CSV folders ``csv_root/<table>`` into the
    store, parents before children.

    Each table is parsed once into a staging folder, with amounts as written,
    and checked there in full — key (counting stored rows), references
    (against stored parents), domains and widths — before any of it is
    stored.  A clean table is appended as one committed version; the first
    table breaking a rule stores nothing, and every later table is skipped.
    """
    rows = _load(spark, csv_root, store_root, load_id or csv_root, resume=False)
    schema = "table_name string, rows_read bigint, rows_loaded bigint, status string, first_rule string"
    return spark.createDataFrame(rows, schema)


def load_tables_resume(spark: SparkSession, csv_root: str, store_root: str,
                       load_id: str | None = None) -> DataFrame:
    """Rerun a load that may have stopped part-way, so that the store ends up
    as after one uninterrupted load.

    Tables already committed by this load (same ``load_id``) are kept as they
    are; a table whose write was cut short was never committed, so it is
    written again in full; tables after a rejection stay absent.  Rerunning
    changes nothing.
    """
    rows = _load(spark, csv_root, store_root, load_id or csv_root, resume=True)
    out = []
    for table, _read, _loaded, status, _rule in rows:
        stored = versioned.read_appended(spark, os.path.join(store_root, table), SCHEMAS[table]).count()
        out.append((table, stored, status))
    return spark.createDataFrame(out, "table_name string, rows_stored bigint, status string")


def read_stored_table(spark: SparkSession, store_root: str, table: str) -> DataFrame:
    """Every committed row of a loaded table."""
    return versioned.read_appended(spark, os.path.join(store_root, table), SCHEMAS[table])


def _rule_labels(df: DataFrame, table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` (exact repeats already collapsed) with ``_rule``, the first broken of
    key, width, domain and reference, and ``_detail``, which one of those it is;
    both are NULL for a clean row."""
    def broken(rule: str, detail: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(detail).alias("detail"))

    key = PRIMARY_KEYS[table]
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
                .select(F.col(key).alias("_dup_key"), F.lit(True).alias("_dup")))
    labelled = df.join(repeated, F.col(key) == F.col("_dup_key"), "left").drop("_dup_key")
    key_rule = F.when(F.col(key).isNull() | F.col("_dup").isNotNull(), broken("key", PRIMARY_KEYS[table]))
    width = [F.when(pred, broken("width", rule)) for rule, pred in qa.width_predicates(df, table)]
    domain = []
    if table == "weather_traffic_flags":
        domain = [F.when(pred, broken("domain", rule)) for rule, pred in qa.domain_predicates()]
    refs = []
    for i, (child, column, parent, parent_column) in enumerate(FOREIGN_KEYS):
        if child != table:
            continue
        flag = f"_has_parent{i}"
        parents = tables[parent].select(F.col(parent_column).alias(f"_pk{i}")).distinct().withColumn(
            flag, F.lit(True))
        labelled = labelled.join(parents, F.col(column) == F.col(f"_pk{i}"), "left").drop(f"_pk{i}")
        refs.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(),
                           broken("reference", f"{column} -> {parent}.{parent_column}")))
    first = F.coalesce(key_rule, *width, *domain, *refs)
    return labelled.withColumn("_first", first).select(
        *df.columns, F.col("_first.rule").alias("_rule"), F.col("_first.detail").alias("_detail"))


def _split_root(out_root: str, table: str) -> str:
    return os.path.join(out_root, "split", table)


def _split_part(spark: SparkSession, out_root: str, table: str, status: str) -> DataFrame:
    entries = versioned.log(spark, _split_root(out_root, table))
    path = versioned.data_path(_split_root(out_root, table), entries[-1]["version"])
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField(c, T.StringType())
                                                   for c in ("_rule", "_detail", "_status")])
    return spark.read.schema(schema).parquet(path).where(F.col("_status") == status).drop("_status")


def read_clean(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """The clean rows of ``table`` from the latest split under ``out_root``."""
    return _split_part(spark, out_root, table, "clean").drop("_rule", "_detail")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Every quarantined row: table name, the first rule it broke, the column
    or reference at fault, and the row as JSON."""
    parts = []
    for table in TABLES:
        bad = _split_part(spark, out_root, table, "quarantine")
        parts.append(bad.select(F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
                                F.col("_detail").alias("detail"),
                                F.to_json(F.struct(*[F.col(f.name) for f in SCHEMAS[table].fields]))
                                .alias("row_json")))
    return versioned.union_all(parts)


def quarantine_bad_rows(tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Split every table into clean rows and rows breaking a rule.

    Exact repeats collapse to one row first; rules are checked in the order
    key, width, domain, reference, and the first broken one is recorded;
    references are checked against the parent's input rows, so a row whose
    parent was quarantined still passes.  Each table is labelled in one
    evaluation and written once, partitioned by status, as a committed
    version of ``out_root/split/<table>``: :func:`read_clean` gives the clean
    table and :func:`read_quarantine` the quarantine table, so no row is in
    both.  Returns rows quarantined per table and rule.
    """
    spark = next(iter(tables.values())).sparkSession
    for table in TABLES:
        labelled = _rule_labels(tables[table].distinct(), table, tables).withColumn(
            "_status", F.when(F.col("_rule").isNull(), "clean").otherwise("quarantine"))
        root = _split_root(out_root, table)
        version = versioned.new_version()
        labelled.write.mode("errorifexists").partitionBy("_status").parquet(
            versioned.data_path(root, version))
        versioned.commit(spark, root, version, "replace", -1, note="split")
    return read_quarantine(spark, out_root).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("rows_quarantined"))
