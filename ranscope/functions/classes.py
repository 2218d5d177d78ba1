"""Normalisation of product-specific managed-object class names.

Object-export (gexport) dumps name classes after the product that exported
them (``CELL_BTS3900``, ``BSC6900GSMFunction``...). The rules below turn them
into the plain class names the rest of the pipeline uses; class names of other
formats are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product suffixes removed (with their leading '_'), matched ignoring case.
PRODUCT_SUFFIXES = [
    "BSC6900GSM", "BSC6900UMTS", "BSC6900GU", "BSC6910GSM", "BSC6910UMTS", "BSC6910GU",
    "BTS3900", "PICOBTS3900", "BTS3911B", "PICOBTS3911B", "MICROBTS3900", "MICROBTS3911B",
]
# Controller function and equipment classes, replaced ignoring case.
FUNCTION_PATTERN = "(?i)BSC69[01]0(GSM|UMTS)Function"
EQUIPMENT_PATTERN = "(?i)BSC69[01]0Equipment"
# Trailing role suffixes removed after upper-casing.
TRAILING_ROLE_PATTERN = "(_MSCSERVER|_ENODEB)$"
# Fragment removed last.
MODEL_FRAGMENT = "3900"

NORMALISED_FORMATS = ("gexport",)


def normalize_class_name(mo: Column) -> Column:
    """Apply the export-name rules to a class-name column."""
    suffixes = "(?i)_(" + "|".join(sorted(PRODUCT_SUFFIXES, key=len, reverse=True)) + ")"
    out = F.regexp_replace(mo, suffixes, "")
    out = F.regexp_replace(out, FUNCTION_PATTERN, "FUNCTION")
    out = F.regexp_replace(out, EQUIPMENT_PATTERN, "EQUIPMENT")
    out = F.upper(out)
    out = F.regexp_replace(out, TRAILING_ROLE_PATTERN, "")
    return F.replace(out, F.lit(MODEL_FRAGMENT), F.lit(""))


def normalized_mo(mo: Column, fmt: Column) -> Column:
    """Normalised class for object-export rows, the class as written otherwise."""
    return F.when(fmt.isin(*NORMALISED_FORMATS), normalize_class_name(mo)).otherwise(mo)
