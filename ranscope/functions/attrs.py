"""Reading attributes out of staged managed-object rows.

A staged row keeps its attributes as ``params: array<struct<name, value>>`` in
dump order. Names are case-sensitive and may repeat inside one row; the first
entry of a name is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel written by the dump tools for "no value".
NO_VALUE = "####"


def clean_value(value: Column) -> Column:
    """Trim blanks; empty text and the no-value sentinel become NULL."""
    v = F.trim(value)
    return F.when(v.isin("", NO_VALUE), F.lit(None).cast("string")).otherwise(v)


def _sql_text(value: str) -> str:
    """A SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _raw_attr_sql(name: str, params: str) -> str:
    return f"try_element_at(filter(`{params}`, p -> p.name = {_sql_text(name)}), 1).value"


# Attribute lookups are written as one SQL expression each: a job reads
# hundreds of attributes, and one parsed expression is one call into the JVM
# where the same expression built from Column objects is about a hundred.

def raw_attr(name: str, params: str = "params") -> Column:
    """Value of the first entry named exactly ``name``, untouched (NULL if absent)."""
    return F.expr(_raw_attr_sql(name, params))


def attr(name: str, params: str = "params") -> Column:
    """Cleaned value of the first entry named ``name``: trimmed, with '' and the no-value sentinel as NULL."""
    return F.expr(f"nullif(nullif(trim({_raw_attr_sql(name, params)}), ''), {_sql_text(NO_VALUE)})")


def has_attr(name: str, params: str = "params") -> Column:
    return F.expr(f"exists(`{params}`, p -> p.name = {_sql_text(name)})")


def first_entries(params: Column) -> Column:
    """The entries of ``params`` whose name has not appeared earlier in the row.

    In most rows no name repeats, and the list is returned as it is. In others,
    entries are sorted by (name, position) and an entry is kept when the one
    before it has another name: O(n log n) per row, no shuffle.
    """
    indexed = F.transform(params, lambda p, i: F.struct(p["name"].alias("name"), i.alias("pos"),
                                                        p["value"].alias("value")))
    # The sorted list is the argument of a lambda, so it is sorted once and not again for every entry.
    first = F.get(F.transform(F.array(F.array_sort(indexed)), lambda ordered: F.filter(
        ordered, lambda p, i: (i == 0) | (p["name"] != F.get(ordered, i - 1)["name"]))), 0)
    different = F.size(F.array_compact(F.array_distinct(params["name"])))
    return F.when(different == F.size(params), params).otherwise(
        F.transform(first, lambda p: F.struct(p["name"].alias("name"), p["value"].alias("value"))))


def try_int(value: Column) -> Column:
    """Integer of a text value, NULL when it is not an integer."""
    return value.try_cast("int")


def try_double(value: Column) -> Column:
    return value.try_cast("double")
