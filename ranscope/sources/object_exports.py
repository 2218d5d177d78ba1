"""Element exports of the second vendor: northbound (nbi) and configuration-synchronisation (cfgsyn) XML.

A first pass over a file proves that it is well formed to its end and finds
the export time; the second one streams its objects out in bounded pieces.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
from itertools import batched
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.sources.xml_dumps import local_name

# Executors run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OBJECT_COLUMNS = ["filename", "format", "exported_at", "node", "ne_version", "product_version", "mo", "object_id", "params"]
TEXT_COLUMNS = [*OBJECT_COLUMNS[:-1], "error"]
SCHEMA = ", ".join(f"{c} string" for c in TEXT_COLUMNS) + ", params array<struct<name:string,value:string>>"
ARROW_SCHEMA = pa.schema([(c, pa.string()) for c in TEXT_COLUMNS]
                         + [("params", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])))])
HEAD_LINES = 5
OBJECTS_PER_BATCH = 1000


def export_format(data: bytes) -> str | None:
    """'nbi' or 'cfgsyn' by what stands in the first lines, else None."""
    head = b"\n".join(data.split(b"\n", HEAD_LINES)[:HEAD_LINES])
    if re.search(rb"schemaLocation\s*=\s*[\"'][^\"']*_NRM_Spec", head):
        return "nbi"
    return "cfgsyn" if b"bulkcm_xml_baseline_syn" in head else None


def export_time(data: bytes) -> str | None:
    """dateTime of the fileHeader; raises ExpatError unless the file is well formed to its end."""
    found = []
    parser = expat.ParserCreate()

    def start(name, attributes):
        if local_name(name) == "fileHeader" and not found:
            found.append(attributes.get("dateTime"))
    parser.StartElementHandler = start
    parser.Parse(data, True)
    return found[0] if found else None


def _attributes(element) -> list[dict]:
    return [{"name": local_name(c.tag), "value": c.text or None}
            for child in element if local_name(child.tag) == "attributes" for c in child]


def objects(data: bytes, fmt: str):
    """(node, ne_version, product_version, mo, object_id, params) of every object of a well-formed export."""
    node = ne_version = product_version = None
    for event, elem in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        name = local_name(elem.tag)
        if event == "start":
            if name == "NE":
                node, ne_version = elem.get("neid"), elem.get("neversion")
            elif name == "module":
                product_version = elem.get("productversion")
            elif name == "node":
                node = elem.get("name")
        elif fmt == "nbi" and name == "moi":
            mo = next((v for k, v in elem.attrib.items() if local_name(k) == "type"), None)
            yield node, ne_version, product_version, mo, elem.get("fdn"), _attributes(elem)
            elem.clear()
        elif fmt == "cfgsyn" and name == "syndata":
            for obj in elem:
                yield node, elem.get("nermVersion"), elem.get("productVersion"), local_name(obj.tag), elem.get("objId"), _attributes(obj)
            elem.clear()


def _rows(path: str, data: bytes):
    filename = path.rsplit("/", 1)[-1]
    fmt = export_format(data)
    if fmt is None:
        yield {"filename": filename, "error": "unknown XML format"}
        return
    try:
        time = export_time(data)
    except (expat.ExpatError, LookupError, ValueError) as exc:
        yield {"filename": filename, "format": fmt, "error": f"unreadable: {exc}"}
        return
    for values in objects(data, fmt):
        yield dict(zip(OBJECT_COLUMNS, (filename, fmt, time, *values), strict=True))


def _read(batches):
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            for rows in batched(_rows(path.as_py(), content.as_py()), OBJECTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), schema=ARROW_SCHEMA)


def parse_exports(files: DataFrame) -> DataFrame:
    """Objects and rejects of the ``.xml`` rows of ``files`` (path, content); rejects have an ``error``."""
    parsed = files.where(F.col("path").endswith(".xml")).select("path", "content").mapInArrow(_read, SCHEMA)
    return parsed.select(*[F.try_to_timestamp(c).alias(c) if c == "exported_at" else c for c in OBJECT_COLUMNS], "error")


def export_objects(parsed: DataFrame) -> DataFrame:
    """The objects among :func:`parse_exports` rows, each once however often its file was delivered."""
    return parsed.where(F.col("error").isNull()).drop("error").distinct()
