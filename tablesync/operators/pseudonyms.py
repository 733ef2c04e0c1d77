"""Copies for testing in which nobody can be recognised but tables still join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes at once

#: What tells who a shopper is, besides the account.
PERSONAL = ("nickname", "birthday", "mobile_masked", "extra")


def tokens(spark: SparkSession, secret: str, value: str) -> Column:
    """Keyed tokens for the texts in column ``value``: their HMAC-SHA256, in hexadecimal digits.

    Equal texts have equal tokens under one secret, in all tables and runs. NULL and '' stay as they are.

    Spark prints literals in plans and event logs. The key therefore comes from a one-row table through a
    scalar subquery, which is printed without its value.
    """
    key = secret.encode()
    if len(key) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    if len(key) > BLOCK:
        raise ValueError(f"the secret may have at most {BLOCK} bytes")
    padded = key.ljust(BLOCK, b"\0")
    pads = [tuple(bytearray(byte ^ mask for byte in padded) for mask in (0x36, 0x5C))]
    held = spark.createDataFrame(spark.sparkContext.parallelize(pads, 1), "inner_pad binary, outer_pad binary")
    inner = F.unhex(F.sha2(F.concat(held.select("inner_pad").scalar(), F.col(value).cast("binary")), 256))
    return F.when(F.col(value) == "", "").otherwise(F.sha2(F.concat(held.select("outer_pad").scalar(), inner), 256))


def pseudonymise(rows: DataFrame, secret: str, account: str = "open_id", personal: Sequence[str] = PERSONAL) -> DataFrame:
    """Replace a table's accounts by tokens and its personal columns by NULL; all else stays, repeated rows too."""
    kinds = {field.name: field.dataType for field in rows.schema.fields}
    changed = {name: F.lit(None).cast(kinds[name]) for name in personal if name in kinds}
    return rows.withColumns(changed | {account: tokens(rows.sparkSession, secret, account)})
