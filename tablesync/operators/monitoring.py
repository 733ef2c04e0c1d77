"""Load monitoring and masking support: abnormal daily volumes, personal-data columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tablesync.operators.ledger import label_load_date

# A robust z-score above this marks a day as abnormal (Iglewicz and Hoaglin's cut-off).
ANOMALY_SCORE = 3.5


def robust_anomalies(volumes: DataFrame, group: list[str], value: str = "volume") -> DataFrame:
    """Flag values far from their group's median, scaled by the median absolute deviation.

    ``score = |value - median| / (1.4826 * MAD)``, the scale floored at 10% of the median
    (and at 1) so a perfectly regular history does not flag every small change. A value of
    0 in a group that usually has more is always flagged.
    """
    med = volumes.groupBy(*group).agg(F.percentile_approx(value, 0.5, 10000).alias("median"))
    dev = volumes.join(med, group).withColumn("__dev", F.abs(F.col(value) - F.col("median")))
    mad = dev.groupBy(*group).agg(F.percentile_approx("__dev", 0.5, 10000).alias("mad"))
    scale = F.greatest(F.col("mad") * 1.4826, F.col("median") * 0.1, F.lit(1.0))
    scored = dev.join(mad, group).withColumn("score", F.col("__dev") / scale)
    return scored.select(
        *[c for c in volumes.columns], F.col("median").cast("double"), F.col("mad").cast("double"),
        "score", ((F.col("score") > ANOMALY_SCORE) | ((F.col(value) == 0) & (F.col("median") > 0))).alias("is_anomaly"),
    )


def with_missing_days(volumes: DataFrame, group: list[str], day: str = "load_date", value: str = "volume") -> DataFrame:
    """Add a row of volume 0 for every day without a load, from a series' first day to its last.

    Only series with loads on more than half of those days are filled; a weekly load is
    not late on the six days between.
    """
    spans = volumes.dropna(subset=[*group, day]).groupBy(*group).agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.count_distinct(day).alias("loaded"))
    daily = spans.where(2 * F.col("loaded") > F.date_diff("last", "first") + 1)
    days = daily.select(*group, F.explode(F.sequence("first", "last")).alias(day))
    missing = days.join(volumes, [*group, day], "left_anti")
    return volumes.unionByName(missing.withColumn(value, F.lit(0.0)))


def ledger_volumes(ledger: DataFrame) -> DataFrame:
    """Partitions logged per target and load date (dated labels only); reruns count once."""
    day = label_load_date(F.col("hivepartition"))
    return (
        ledger.where(day.isNotNull())
        .groupBy(F.lit("partitions_logged").alias("measure"), F.col("hivetable").alias("name"), day.alias("load_date"))
        .agg(F.count_distinct("hivepartition").cast("double").alias("volume"))
    )


def source_volumes(source: DataFrame, name: str, time_column: str) -> DataFrame:
    """Source rows per calendar day of ``time_column``."""
    return source.groupBy(
        F.lit("source_rows").alias("measure"), F.lit(name).alias("name"), F.to_date(time_column).alias("load_date")
    ).agg(F.count(F.lit(1)).cast("double").alias("volume"))


# Name rules for personal data, on lower-cased column names.
NAME_RULES = {
    "account_id": r"^(open_?id|union_?id|user_?id|member_?id|account(_?id)?|uid)$",
    "name": r"^(nick_?name|real_?name|full_?name|user_?name|contact_?name|customer_?name|name)$",
    "phone": r"(mobile|phone|tel$|telephone)",
    "birthday": r"(birth|^dob$)",
    "email": r"(^|_)e?mail($|_)",
    "national_id": r"(id_?card|id_?no|identity)",
}

# Value patterns for personal data in text columns: WeChat-style account ids, mainland
# mobile numbers (plain or masked as 3 digits, 4 stars, 4 digits) and e-mail addresses.
VALUE_RULES = {
    "account_id": r"^o[A-Za-z0-9_-]{27}$",
    "phone": r"^1[3-9][0-9](\*{4}|[0-9]{4})[0-9]{4}$",
    "email": r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}$",
}


def name_category(column: Column) -> Column:
    name = F.lower(column)
    out = F.lit(None).cast("string")
    for category in reversed(list(NAME_RULES)):
        out = F.when(name.rlike(NAME_RULES[category]), F.lit(category)).otherwise(out)
    return out


def value_profile(df: DataFrame, table_schema: str, table_name: str) -> DataFrame:
    """Per column, the share of non-NULL values that look personal, and which kind.

    Text columns are matched against ``VALUE_RULES``; date columns whose values fall in
    1900..today, named like neither a time nor a validity bound, count as birthdays.
    One aggregation pass over the table.
    """
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            kinds = dict(VALUE_RULES)
            for k, pattern in kinds.items():
                aggs.append(F.count(F.when(F.trim(c).rlike(pattern), 1)).alias(f"{k}{i}"))
        elif isinstance(f.dataType, DateType):
            kinds = {"birthday": None}
            aggs.append(F.count(F.when((c >= F.lit("1900-01-01").cast("date")) & (c <= F.current_date()), 1))
                        .alias(f"birthday{i}"))
        else:
            continue
        best = None
        for k in kinds:
            share = F.col(f"{k}{i}") / F.greatest(F.col(f"n{i}"), F.lit(1))
            pick = F.struct(share.alias("share"), F.lit(k).alias("kind"))
            best = pick if best is None else F.greatest(best, pick)
        rows.append(F.struct(
            F.lit(table_schema).alias("table_schema"), F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"), best["kind"].alias("value_category"),
            best["share"].cast("double").alias("value_share"),
        ))
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "table_schema string, table_name string, column_name string, value_category string, value_share double"
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def personal_columns(snapshots: DataFrame, samples: Mapping[tuple[str, str], DataFrame], threshold: float = 0.5):
    """Columns of every source's latest snapshot, classified as personal data or not.

    ``category`` comes from the column name, else from the values where the source's
    data is at hand (``samples`` maps ``(schema, table)`` to its DataFrame) and at
    least ``threshold`` of the values match.
    """
    s = snapshots.select("table_schema", "table_name", "snapshot_date", "column_name").distinct()
    latest = s.groupBy("table_schema", "table_name").agg(F.max("snapshot_date").alias("snapshot_date"))
    cols = s.join(latest, ["table_schema", "table_name", "snapshot_date"], "left_semi").select(
        "table_schema", "table_name", "column_name", name_category(F.col("column_name")).alias("name_category")
    )
    profiles = None
    for (schema_, table), df in samples.items():
        p = value_profile(df, schema_, table)
        profiles = p if profiles is None else profiles.unionByName(p)
    if profiles is not None:
        cols = cols.join(profiles, ["table_schema", "table_name", "column_name"], "left")
    else:
        cols = cols.withColumn("value_category", F.lit(None).cast("string")).withColumn(
            "value_share", F.lit(None).cast("double"))
    by_value = F.when(F.col("value_share") >= threshold, F.col("value_category"))
    category = F.coalesce(F.col("name_category"), by_value)
    birthday_named_time = (F.col("value_category") == "birthday") & F.lower("column_name").rlike(
        r"(time|date|day|_at$|valid|expire|start|end)") & F.col("name_category").isNull()
    category = F.when(birthday_named_time, F.lit(None)).otherwise(category)
    return cols.select(
        "table_schema", "table_name", "column_name", category.alias("category"),
        F.col("name_category").isNotNull().alias("by_name"), "value_share",
        category.isNotNull().alias("personal"),
    )
