"""Expressions over partition keys: NULL handling, lineage labels and directory names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name the warehouse catalog gives to the partition of NULL (and empty) key values.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters the warehouse catalog escapes as %XX in partition directory names,
# besides every character below U+0020 and DEL (U+007F).
PATH_ESCAPED_CHARS = "\"#%'*/:=?\\{[]^"


def blank_to_null(column: str | Column) -> Column:
    """NULL for the empty string, the value otherwise.

    A partitioned Parquet table stores NULL and '' in the same default partition and
    reads both back as NULL, so keys are merged this way before they are compared.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.cast("string") == F.lit(""), F.lit(None)).otherwise(c)


def key_text(column: str) -> Column:
    """The key value as text, or the default partition name for NULL and ''."""
    return F.coalesce(blank_to_null(F.col(column).cast("string")), F.lit(DEFAULT_PARTITION))


def partition_label(keys: Sequence[str]) -> Column:
    """Lineage label ``k1='v1', k2='v2'`` in key order; values are not escaped."""
    items = [F.concat(F.lit(f"{k}='"), key_text(k), F.lit("'")) for k in keys]
    return F.concat_ws(", ", *items)


def _hex_escape(ch: str) -> str:
    return "%{:02X}".format(ord(ch))


def escape_path_value(value: Column) -> Column:
    """Escape a partition value the way the catalog names its directory.

    ``%`` is escaped first so that the escapes added afterwards are not escaped again.
    """
    escaped = F.regexp_replace(value, "%", "%25")
    specials = [c for c in PATH_ESCAPED_CHARS if c != "%"]
    specials += [chr(i) for i in range(1, 0x20)] + [chr(0x7F)]
    for ch in specials:
        pattern = "\\Q" + ch + "\\E" if ch != "\\" else "\\\\"
        escaped = F.regexp_replace(escaped, pattern, _hex_escape(ch))
    # U+0000 cannot be written as a regex literal through \Q..\E safely.
    escaped = F.regexp_replace(escaped, "\\x{0}", "%00")
    return escaped


def partition_path(keys: Sequence[str]) -> Column:
    """Directory name ``k1=e(v1)/k2=e(v2)`` of a partition tuple."""
    items = []
    for k in keys:
        v = blank_to_null(F.col(k).cast("string"))
        items.append(F.concat(F.lit(f"{k}="), F.coalesce(escape_path_value(v), F.lit(DEFAULT_PARTITION))))
    return F.concat_ws("/", *items)


def unescape_path_value(value: Column) -> Column:
    """Inverse of :func:`escape_path_value` for a single directory value.

    Each ``%XX`` is decoded back to its character; other characters are kept.
    """
    pieces = F.split(value, "%")
    first = F.element_at(pieces, 1)
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    decoded = F.transform(
        rest,
        lambda p: F.concat(
            F.decode(F.unhex(F.substring(p, 1, 2)), "ISO-8859-1"),
            F.substring(p, 3, F.greatest(F.length(p) - 2, F.lit(0))),
        ),
    )
    return F.when(value == F.lit(DEFAULT_PARTITION), F.lit(None)).otherwise(
        F.concat(first, F.array_join(decoded, ""))
    )


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, equal for rows whose columns are all equal, NULL equal to NULL.

    Each value is written with its length, so no two different rows read alike.
    """
    def written(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(text.isNotNull(), F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)).otherwise("-")

    return F.unhex(F.sha2(F.concat(*map(written, columns)), 256))
