"""One audit over all source tables before a run: size, missing cells, repeated rows and keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.profile import duplicate_keys, shape
from casebook.session import new_run_dir
from casebook.sources import load_table, write_table

# What names a row of each table; the retail fact has no key.
KEYS: dict[str, list[str | Column]] = {
    "store_lines": ["row_id"],
    "market_fact": [],
    "cust_dimen": ["cust_id"],
    "prod_dimen": ["prod_id"],
    "companies": ["permalink"],
    "funding_rounds": ["funding_round_permalink"],
    "sector_map": ["category_list"],
    "ride_requests": ["request_id"],
    "loans": ["id"],
    "staff": ["employee_id"],
    "staff_surveys": ["employee_id"],
    "attendance": ["employee_id", "work_date"],
}
FOLDED = {"companies"}  # keys that match whatever their case


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Size, null cells, repeated rows and repeated keys of each source table, as stored.

    Writes the repeated keys with the number of rows that carry them.
    """
    tables = {name: load_table(spark, base, name) for name in KEYS}
    repeated = []
    for name, keys in KEYS.items():
        if keys:
            table = tables[name].withColumn(keys[0], F.lower(keys[0])) if name in FOLDED else tables[name]
            found = duplicate_keys(table, keys)
            repeated.append(found.select(F.lit(name).alias("table_name"), F.array(*[F.col(k).cast("string") for k in keys]).alias("key"), "n"))
    path = new_run_dir(spark, "source_audit") + "/repeated_keys"
    write_table(reduce(DataFrame.unionByName, repeated), path)
    counts = spark.read.schema("table_name string, key array<string>, n long").parquet(path).groupBy("table_name").agg(F.count("*").alias("found"))

    sizes = reduce(DataFrame.unionByName, [shape(table).withColumn("table_name", F.lit(name)) for name, table in tables.items()])
    has_key = F.col("table_name").isin(*[name for name, keys in KEYS.items() if keys])
    return sizes.join(F.broadcast(counts), "table_name", "left").select(
        "table_name", "n_rows", "n_columns", "n_null_cells", "n_repeated_rows",
        F.when(has_key, F.coalesce("found", F.lit(0))).cast("long").alias("n_repeated_keys"),
    )


def source_audit_sql(columns: dict[str, list[str]]) -> str:
    """The same audit in SQL, given each table's columns."""
    parts = []
    for name, keys in KEYS.items():
        nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in columns[name])
        key = ", ".join(f"lower({k})" if name in FOLDED else k for k in keys)
        again = f"(SELECT count(*) FROM (SELECT 1 FROM {name} GROUP BY {key} HAVING count(*) > 1))" if keys else "NULL"
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS n_rows, {len(columns[name])} AS n_columns, {nulls} AS n_null_cells, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_repeated_rows, {again} AS n_repeated_keys FROM {name}"
        )
    return " UNION ALL ".join(parts)
