"""Data-quality jobs around a copy: duplicates, row checks, profiles, type inference and
source-versus-target verification."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tablesync.functions.keys import blank_to_null
from tablesync.operators.tables import drop_table, stage_batch


def dedupe_copies(df: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per group of rows equal in every column but the id: the smallest id wins.

    NULL equals NULL. Map-side partial aggregation collapses repeated rows before the
    shuffle, so a heavily copied row costs no more than a unique one.
    """
    others = [c for c in df.columns if c != id_column]
    return df.groupBy(*others).agg(
        F.min(id_column).alias(id_column), F.count(F.lit(1)).alias("copies")
    ).select(id_column, *others, "copies")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


JSON_VERDICT = "__extra_is_object"
# After a closing brace, well-formed JSON continues only with , ] } or the end; anything
# else (outside a string) is trailing content.
_AFTER_BRACE = r"\}[ \t\r\n]*[^ \t\r\n,\]\}]"


def json_object_verdict(text: Column) -> Column:
    """True / False when the JVM parsers settle whether ``text`` is one JSON object; NULL
    for the rare rows they cannot settle.

    The variant parser is strict about values but accepts content after the object and
    rejects repeated keys; the key lister is lenient. Rows the two leave open (possible
    trailing content, possible repeated keys) are NULL and get a strict parse.
    """
    parsed = F.try_parse_json(text)
    variant_ok = parsed.isNotNull() & F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    lenient_ok = F.json_object_keys(text).isNotNull()
    trimmed = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")

    def count(ch: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))

    balanced = (count("{") == count("}")) & (count("[") == count("]"))
    return (
        F.when(text.isNull(), F.lit(True))
        .when(variant_ok & ~trimmed.endswith("}"), F.lit(False))
        .when(variant_ok & balanced & ~text.rlike(_AFTER_BRACE), F.lit(True))
        .when(variant_ok | lenient_ok, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )


def with_json_verdict(df: DataFrame, column: str) -> DataFrame:
    """Add ``JSON_VERDICT``: whether ``column`` holds exactly one well-formed JSON object.

    Most rows are settled JVM-side; the unsettled ones are split off and parsed strictly
    in an Arrow-batched pandas function (repeated keys allowed, NaN and trailing content
    rejected), then put back with a union, so Python sees only those rows.
    """

    def strict(texts: pd.Series) -> pd.Series:
        import json

        def reject(token):
            raise ValueError(token)

        def ok(t):
            if t is None:
                return False
            try:
                return isinstance(json.loads(t, parse_constant=reject), dict)
            except ValueError:
                return False

        return texts.map(ok).astype(bool)

    strict_udf = F.pandas_udf(strict, "boolean")
    verdict = df.withColumn(JSON_VERDICT, json_object_verdict(F.col(column)))
    settled = verdict.where(F.col(JSON_VERDICT).isNotNull())
    unsettled = verdict.where(F.col(JSON_VERDICT).isNull()).withColumn(JSON_VERDICT, strict_udf(F.col(column)))
    return settled.unionByName(unsettled)


# Row checks of an event batch, in alphabetical order of their names; extra_invalid reads
# the verdict column that with_json_verdict adds.
EVENT_CHECKS = {
    "amount_missing": lambda: F.col("amount").isNull() & (F.lower(F.trim("event_name")) == "pay"),
    "event_missing": lambda: _blank(F.col("event_name")),
    "extra_invalid": lambda: F.col("extra").isNotNull() & ~F.col(JSON_VERDICT),
    "open_id_missing": lambda: _blank(F.col("open_id")),
    "time_order": lambda: F.col("update_time") < F.col("create_time"),
}


def failed_checks(checks=EVENT_CHECKS) -> Column:
    """Array of the names of the checks a row fails, in name order (empty when none)."""
    names = sorted(checks)
    flagged = [F.when(F.coalesce(checks[n](), F.lit(False)), F.lit(n)) for n in names]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def check_rows(df: DataFrame, id_column: str = "id", checks=EVENT_CHECKS) -> DataFrame:
    """``id, bad, rules`` for every row of a batch."""
    rules = failed_checks(checks)
    return with_json_verdict(df, "extra").select(id_column, (F.size(rules) > 0).alias("bad"), rules.alias("rules"))


def load_with_quarantine(
    spark: SparkSession, batch: DataFrame, target: str, quarantine: str, checks=EVENT_CHECKS
) -> None:
    """Append good rows to ``target`` unchanged and bad rows, with ``rules``, to ``quarantine``.

    The checked batch is staged first, so both tables are written from the same read of
    the source, and every row lands in exactly one of them even if the source changes.
    """
    staging = stage_batch(
        with_json_verdict(batch, "extra").withColumn("rules", failed_checks(checks)).drop(JSON_VERDICT), target)
    checked = spark.table(staging)
    good = checked.where(F.size("rules") == 0).drop("rules")
    bad = checked.where(F.size("rules") > 0)
    for rows, name in ((good, target), (bad, quarantine)):
        writer = rows.write.format("parquet").option("compression", "snappy")
        if spark.catalog.tableExists(name):
            writer.insertInto(name)
        else:
            writer.saveAsTable(name)
    drop_table(spark, staging)


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values, and min / max as text, per column.

    One aggregation pass computes every column's figures; min and max are NULL for
    binary columns.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"n{i}"), F.countDistinct(c).alias(f"d{i}")]
        if isinstance(f.dataType, BinaryType):
            aggs += [F.lit(None).cast("string").alias(f"lo{i}"), F.lit(None).cast("string").alias(f"hi{i}")]
        else:
            aggs += [F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("__rows").alias("rows"),
            (F.col("__rows") - F.col(f"n{i}")).alias("nulls"),
            F.col(f"d{i}").alias("distinct_values"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return one.select(F.inline(rows))


def _fits(v: Column) -> dict[str, Column]:
    bigint = v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull()
    double = v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    date = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    ts = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$") & F.try_to_timestamp(
        F.substring(v, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    return {
        "boolean": F.lower(v).isin("true", "false"),
        "bigint": bigint,
        "double": double,
        "date": date,
        "timestamp": ts,
    }


def infer_text_types(df: DataFrame, table_name: str) -> DataFrame:
    """Narrowest type that every trimmed, non-empty value of each string column fits.

    The candidates are tried in the order boolean, bigint, double, date, timestamp,
    string; NULL when a column holds no value. One aggregation pass over the table.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs, picks = [], []
    for i, name in enumerate(cols):
        v = blank_to_null(F.trim(F.col(name)))
        aggs.append(F.count(v).alias(f"n{i}"))
        fits = _fits(v)
        for t in fits:
            aggs.append(F.count(F.when(fits[t], 1)).alias(f"{t}{i}"))
        choice = F.when(F.col(f"n{i}") == 0, F.lit(None).cast("string"))
        for t in fits:
            choice = choice.when(F.col(f"{t}{i}") == F.col(f"n{i}"), F.lit(t))
        picks.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"),
                              choice.otherwise(F.lit("string")).alias("inferred")))
    return df.agg(*aggs).select(F.inline(F.array(*picks)))


def compare_partitions(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Per partition key value: row counts on both sides and whether the rows are equal
    as multisets (all columns, repeats counted, NULL equal to NULL; blank keys are NULL).

    Each side is read once. Every row is reduced to two 64-bit hashes, which the target
    subtracts from the source's sums, so only one small row per task and partition is
    shuffled. Different rows pass as equal only if both hash sums collide.
    """
    cols = source.columns
    values = [blank_to_null(F.col(c)) if c.lower() == key.lower() else F.col(c) for c in cols]
    # Hashing skips NULLs, so each column's NULL flag is hashed as well.
    row = [*values, *[v.isNull() for v in values]]

    def hashed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            blank_to_null(F.col(key)).alias(key), F.lit(sign).alias("side"),
            *[(F.xxhash64(F.lit(seed), *row).cast("decimal(28,0)") * sign).cast("decimal(28,0)").alias(f"hash{seed}")
              for seed in (1, 2)],
        )

    return hashed(source, 1).unionByName(hashed(target, -1)).groupBy(key).agg(
        F.count_if(F.col("side") == 1).alias("source_rows"),
        F.count_if(F.col("side") == -1).alias("target_rows"),
        ((F.sum("side") == 0) & (F.sum("hash1") == 0) & (F.sum("hash2") == 0)).alias("matches"),
    )


def compare_counts(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Per key value: source and target row counts and ``match / missing / extra / mismatch``."""
    s = source.groupBy(blank_to_null(F.col(key)).alias(key)).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy(blank_to_null(F.col(key)).alias(key)).agg(F.count(F.lit(1)).alias("target_rows"))
    both = s.join(t, s[key].eqNullSafe(t[key]), "full_outer").select(
        F.coalesce(s[key], t[key]).alias(key),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    )
    status = (
        F.when(F.col("source_rows") == F.col("target_rows"), "match")
        .when(F.col("target_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .otherwise("mismatch")
    )
    return both.withColumn("status", status)


