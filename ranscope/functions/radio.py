"""Column helpers for radio identifiers, distinguished names and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw-to-degree divisors of scaled vendor coordinates.
LATITUDE_DIVISOR = 93206.76
LONGITUDE_DIVISOR = 46603.38


def _text(c: Column) -> Column:
    return F.coalesce(F.trim(c.cast("string")), F.lit(""))


def cgi(mcc: Column, mnc: Column, lac: Column, ci: Column) -> Column:
    """Cell global identity ``mcc-mnc-lac-ci``; missing parts stay empty."""
    return F.concat_ws("-", _text(mcc), _text(mnc), _text(lac), _text(ci))


def bsic(ncc: Column, bcc: Column) -> Column:
    """Base station identity code: the NCC and BCC digits joined, as an integer."""
    return F.concat_ws("", _text(ncc), _text(bcc)).try_cast("int")


def scaled_latitude(raw: Column, sign: Column | None = None) -> Column:
    """Latitude in degrees from a scaled integer; ``sign`` 1 flips it south."""
    deg = raw.try_cast("double") / F.lit(LATITUDE_DIVISOR)
    if sign is None:
        return -deg
    return F.when(sign.try_cast("int") == 1, -deg).otherwise(deg)


def scaled_longitude(raw: Column) -> Column:
    return raw.try_cast("double") / F.lit(LONGITUDE_DIVISOR)


def pci(local_cell_id: Column, group: Column) -> Column:
    """Physical cell id from the local id and the cell-id group."""
    return local_cell_id.try_cast("int") + F.lit(3) * group.try_cast("int")


def dn_parent(dn: Column) -> Column:
    """A distinguished name up to (not including) its last '/'."""
    return F.when(F.instr(dn, "/") > 0, F.regexp_extract(dn, r"^(.*)/[^/]*$", 1))


def dn_ancestor(dn: Column, cls: str) -> Column:
    """The longest prefix of ``dn`` that ends in ``<cls>-<number>``; NULL if absent.

    ``BSC-1`` never matches inside ``BSC-10``: the number must end a DN element.
    """
    pattern = rf"^(.*{cls}-[0-9]+)(/|$)"
    return F.when(dn.rlike(pattern), F.regexp_extract(dn, pattern, 1))


def build_dn(*parts: tuple[str, Column]) -> Column:
    """``Class=id,...`` from (class, id) pairs; NULL when an id is missing."""
    return F.concat(*[x for i, (cls, val) in enumerate(parts)
                      for x in ([F.lit(("," if i else "") + cls + "=")] + [val])])


def dn_last_value(dn: Column) -> Column:
    """The id of the last ``Class=id`` element of a DN."""
    return F.when(F.instr(dn, "=") > 0, F.regexp_extract(dn, r"([^=,]*)$", 1))


def dn_last_class(dn: Column) -> Column:
    return F.when(F.instr(dn, "=") > 0, F.regexp_extract(dn, r"(?:^|,)([^=,]*)=[^=,]*$", 1))


def text_after(text: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker``; NULL when absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substr(text, pos + F.lit(len(marker))))


def qualified_name(name: Column, ident: Column) -> Column:
    """``name(id)``; NULL when either part is missing."""
    return F.concat(name, F.lit("("), ident, F.lit(")"))


def name_id(qualified: Column) -> Column:
    """The number inside the trailing ``(...)`` of a ``name(id)`` text."""
    return F.regexp_extract(qualified, r"\(([0-9]+)\)\s*$", 1).try_cast("int")


def site_from_cell_name(cell: Column) -> Column:
    """A 2G cell name without its last character (the sector letter)."""
    return F.when(F.length(cell) >= 1, F.left(cell, F.length(cell) - 1))


def sector_carrier_key(sector: Column, carrier: Column) -> Column:
    return F.concat(F.lit("S"), F.trim(sector), F.lit("C"), F.trim(carrier))


def age_days(as_of: Column, since: Column) -> Column:
    return F.datediff(as_of, since)


def hex_to_int(text: Column) -> Column:
    """Integer of a hexadecimal text; NULL unless it is all hex digits."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9A-Fa-f]+$"), F.conv(t, 16, 10).try_cast("bigint"))
