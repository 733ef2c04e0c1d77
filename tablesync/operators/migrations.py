"""Move a table with all its history to other column types and partition keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync.operators.catalog import quote
from tablesync.operators.tables import finish_rebuild, rebuild_table


class MigrationError(ValueError):
    """The table cannot be migrated without losing values; it was left as it is."""


def misfits(rows: DataFrame, types: Mapping[str, str]) -> Column:
    """How many values of each column the new type can't hold, as one struct. NULL always fits.

    Text must read as a value of the new type; other values must come back unchanged from it.
    """
    counts = []
    for name, kind in types.items():
        old, column = rows.schema[name].dataType, F.col(quote(name))
        new = column.try_cast(kind)
        fits = new.isNotNull() if isinstance(old, StringType) else new.try_cast(old).eqNullSafe(column)
        counts.append(F.count(F.when(column.isNotNull() & ~fits, 1)).alias(name))
    return F.struct(*counts)


def migrate_table(spark: SparkSession, target: str, types: Mapping[str, str], keys: Sequence[str]) -> None:
    """Give ``target`` the column types ``types`` and the partition keys ``keys``, keeping every row and its name.

    All values are checked first; one that its new type can't hold is an error and changes nothing. Then the new
    table is written in full beside the old one, its rows are counted against the old ones per value of the first
    key, and only then does it take the old one's place. Whenever the job stops, one of the two is complete; a run that
    stopped between them is completed by the next one.
    """
    finish_rebuild(spark, target)
    old = spark.table(target)
    changed = {name: kind for name, kind in types.items() if old.schema[name].dataType.simpleString() != kind.lower()}
    if changed:
        wrong = {name: count for name, count in old.agg(misfits(old, changed).alias("found")).first().found.asDict().items() if count}
        if wrong:
            raise MigrationError(f"{target}: values that do not fit their new type, by column: {wrong}")

    def check(replacement: str) -> None:
        first = F.nullif(F.col(keys[0]).cast("string"), F.lit("")) if keys else F.lit(0)
        before, after = (spark.table(name).groupBy(first.alias("part")).count() for name in (target, replacement))
        if before.exceptAll(after).union(after.exceptAll(before)).take(1):
            raise MigrationError(f"{target}: the new table doesn't have the same rows")

    rebuild_table(old.withColumns({name: F.col(quote(name)).cast(kind) for name, kind in changed.items()}), target, keys, check=check)
