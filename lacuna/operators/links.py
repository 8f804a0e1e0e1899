"""Checks of the raw tables before they are joined and compared: keys that link them, and units.

Inner joins drop rows without a parent silently, and rows filed under another patient give wrong
features; a reading in another unit than its item's passes range limits. Events are counted by their
keys before any join, so the joins work on one row per stay or item, not on readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.values import parse_number, trimmed
from lacuna.operators.joins import bounded_broadcast
from lacuna.operators.quantiles import exact_quantiles
from lacuna.operators.readings import parse_sql

#: Table, key column, parent table, and columns that must be the same in the parent's row.
LINKS = [
    ("admissions", "subject_id", "patients", []),
    ("icustays", "subject_id", "patients", []),
    ("chartevents", "subject_id", "patients", []),
    ("icustays", "hadm_id", "admissions", ["subject_id"]),
    ("chartevents", "hadm_id", "admissions", ["subject_id"]),
    ("chartevents", "stay_id", "icustays", ["subject_id", "hadm_id"]),
    ("chartevents", "itemid", "d_items", []),
    ("measurement_items", "itemid", "d_items", []),
]


def link_check(tables: dict[str, DataFrame]) -> DataFrame:
    """For each link, the rows with a null key, without a parent, and in conflict with their parent.

    ``orphan_keys`` counts distinct keys without a parent. ``conflicts`` is null where a link has
    nothing to compare. Parent rows that share a key are copies and count once.
    """
    out = []
    for table, key, parent, same in LINKS:
        rows = tables[table].groupBy(key, *same).agg(F.count(F.lit(1)).alias("n"))
        known = tables[parent].select(F.col(key).alias("parent"), *[F.col(c).alias(f"parent_{c}") for c in same])
        linked = rows.join(known.dropDuplicates(["parent"]), F.col(key) == F.col("parent"), "left")
        orphan = F.col(key).isNotNull() & F.col("parent").isNull()
        differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"parent_{c}")) for c in same], F.lit(False))
        total = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).cast("long")
        conflicts = total(F.col("parent").isNotNull() & differs) if same else F.lit(None).cast("long")
        out.append(linked.agg(
            total(F.lit(True)).alias("rows"), total(F.col(key).isNull()).alias("null_keys"), total(orphan).alias("orphans"),
            F.countDistinct(F.when(orphan, F.col(key))).alias("orphan_keys"), conflicts.alias("conflicts")).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit(parent).alias("parent_table"), "*"))
    return reduce(DataFrame.unionByName, out)


def unit_check(chartevents: DataFrame, items: DataFrame, d_items: DataFrame) -> DataFrame:
    """Readings and their exact median for each mapped item and charted unit, beside the catalogue's unit.

    Case and surrounding white space of units are ignored; ``agrees`` is null where either is missing.
    """
    plain = lambda unit: F.lower(trimmed(unit))
    read = chartevents.select("itemid", F.coalesce(plain(F.col("valueuom")), F.lit("")).alias("unit"), "value").join(
        bounded_broadcast(items.select("itemid")), "itemid", "left_semi")
    counts = read.groupBy("itemid", "unit").agg(F.count(F.lit(1)).alias("readings"))
    medians = exact_quantiles(read.withColumn("number", parse_number(F.col("value"))), ["itemid", "unit"], "number",
                              {"median_value": 0.5})
    given = d_items.select("itemid", F.nullif(plain(F.col("unitname")), F.lit("")).alias("catalogue_unit"))
    out = counts.join(medians, ["itemid", "unit"], "left").join(items.select("itemid", "measurement"), "itemid").join(
        given, "itemid", "left").withColumn("unit", F.nullif("unit", F.lit("")))
    return out.select("itemid", "unit", "measurement", "catalogue_unit", "readings",
                      (F.col("unit") == F.col("catalogue_unit")).alias("agrees"), "median_value")


# ---- DuckDB statements of the same results, over tables registered under their names ----

def _link_sql(table: str, key: str, parent: str, same: list[str]) -> str:
    differs = " OR ".join(f"c.{s} IS DISTINCT FROM p.{s}" for s in same)
    conflicts = f"count(*) FILTER (WHERE p.{key} IS NOT NULL AND ({differs}))" if same else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{table}' AS table_name, '{key}' AS column_name, '{parent}' AS parent_table, count(c.present) AS rows,
  count(*) FILTER (WHERE c.{key} IS NULL) AS null_keys,
  count(*) FILTER (WHERE c.{key} IS NOT NULL AND p.{key} IS NULL) AS orphans,
  count(DISTINCT c.{key}) FILTER (WHERE p.{key} IS NULL) AS orphan_keys, {conflicts} AS conflicts
FROM (SELECT *, 1 AS present FROM {table}) c
LEFT JOIN (SELECT DISTINCT {", ".join([key, *same])} FROM {parent}) p ON c.{key} = p.{key}"""


LINK_CHECK_SQL = "\nUNION ALL ".join(_link_sql(*link) for link in LINKS)

_UNIT_SQL = "nullif(lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g')), '')"

UNIT_CHECK_SQL = f"""
WITH r AS (
  SELECT e.itemid, {_UNIT_SQL.format("e.valueuom")} AS unit, m.measurement, {_UNIT_SQL.format("d.unitname")} AS catalogue_unit,
         {parse_sql("e.value")} AS number
  FROM chartevents e JOIN measurement_items m ON e.itemid = m.itemid LEFT JOIN d_items d ON e.itemid = d.itemid
)
SELECT itemid, unit, measurement, catalogue_unit, count(*) AS readings, unit = catalogue_unit AS agrees,
       median(number) AS median_value
FROM r GROUP BY itemid, unit, measurement, catalogue_unit
"""
