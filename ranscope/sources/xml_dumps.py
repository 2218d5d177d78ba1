"""Parsing XML dumps: bulk configuration files, object exports and RAML 2.0.

An XML dump does not split, so each file is parsed whole by one task, with
the standard library's streaming ``iterparse`` (elements are cleared as soon
as they are emitted, and objects leave in bounded batches, so memory holds the
file's bytes and not all its objects). A first pass proves the file well
formed; one that is not gives one reject row instead of objects.

Every parser yields MO rows ``(filename, dump_time, mo, params, error)``;
``params`` is the ordered list of (name, value) attributes.
"""

from __future__ import annotations

import io
import sys
import xml.etree.ElementTree as ET
from itertools import batched
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_SCHEMA = ("filename string, dump_time string, mo string, "
                 "params array<struct<name:string,value:string>>, error string")
_PARAM = pa.struct([("name", pa.string()), ("value", pa.string())])
PARSED_ARROW_SCHEMA = pa.schema([("filename", pa.string()), ("dump_time", pa.string()), ("mo", pa.string()),
                                 ("params", pa.list_(_PARAM)), ("error", pa.string())])


def local_name(tag: str) -> str:
    """Tag without its namespace ('{uri}Class' or 'xn:Class' -> 'Class')."""
    return tag.rsplit("}", 1)[-1].rsplit(":", 1)[-1]


def bulkcm_objects(data: bytes):
    """(dump_time, mo, params) of every element with an 'id' attribute.

    params: the ids of the ancestor objects outermost first as
    ``Class_id`` (``Class_2_id`` for the second object of one class on the
    path, and so on), then ``<mo>_id``, then the children of the object's
    'attributes' element as (local name, text) in document order.
    """
    stack: list[list] = []  # [class, id, attributes]
    dump_time = None
    depth_names: list[str] = []
    for event, elem in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        name = local_name(elem.tag)
        if event == "start":
            if not depth_names:
                dump_time = elem.get("dateTime")
            depth_names.append(name)
            if elem.get("id") is not None:
                stack.append([name, elem.get("id"), [], len(depth_names)])
            continue
        depth = len(depth_names)
        depth_names.pop()
        if stack and name == "attributes" and depth == stack[-1][3] + 1:
            stack[-1][2].extend((local_name(c.tag), c.text or "") for c in elem)
            elem.clear()
        elif stack and depth == stack[-1][3] and elem.get("id") is not None:
            mo, own_id, attrs, _ = stack.pop()
            seen: dict[str, int] = {}
            params = []
            for cls, cid, _, _ in stack:
                seen[cls] = seen.get(cls, 0) + 1
                params.append((f"{cls}_id" if seen[cls] == 1 else f"{cls}_{seen[cls]}_id", cid))
            params.append((f"{mo}_id", own_id))
            params.extend(attrs)
            yield dump_time, mo, params
            elem.clear()


def gexport_objects(data: bytes):
    """(None, mo, params) of every 'object' inside a 'class' element.

    mo is the class element's name as written; params start with the
    object's technique and version, then each 'parameter' child's name and value.
    """
    cls = None
    for event, elem in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        name = local_name(elem.tag)
        if event == "start":
            if name == "class":
                cls = elem.get("name")
            continue
        if name == "object" and cls is not None:
            params = [("technique", elem.get("technique")), ("version", elem.get("version"))]
            params.extend((p.get("name"), p.get("value")) for p in elem if local_name(p.tag) == "parameter")
            yield None, cls, params
            elem.clear()
        elif name == "class":
            cls = None
            elem.clear()


def raml_objects(data: bytes):
    """(dump time, mo, params) of every 'managedObject'.

    params start with DISTNAME and VERSION from the element's attributes,
    then each 'p' child as (name attribute, text); the dump time is the
    header log's dateTime.
    """
    dump_time = None
    for event, elem in ET.iterparse(io.BytesIO(data), events=("end",)):
        name = local_name(elem.tag)
        if name == "log" and dump_time is None:
            dump_time = elem.get("dateTime")
        elif name == "managedObject":
            params = [("DISTNAME", elem.get("distName")), ("VERSION", elem.get("version"))]
            params.extend((p.get("name"), p.text or "") for p in elem if local_name(p.tag) == "p")
            yield dump_time, elem.get("class"), params
            elem.clear()


OBJECTS_PER_BATCH = 1000
PARSERS = {"bulkcm": bulkcm_objects, "gexport": gexport_objects, "raml20": raml_objects}


def _file_rows(filename: str, data: bytes, parse):
    """Rows of one file: its objects, or one reject unless it is well formed to its end."""
    try:
        expat.ParserCreate().Parse(data, True)
    except (expat.ExpatError, LookupError, ValueError) as exc:
        yield {"filename": filename, "error": f"unparseable: {exc}"}
        return
    for dump_time, mo, params in parse(data):
        yield {"filename": filename, "dump_time": dump_time, "mo": mo, "params": [{"name": n, "value": v} for n, v in params]}


def _parse_batches(kind: str):
    def run(batches):
        for batch in batches:
            for filename, content in zip(batch.column("member_path"), batch.column("content"), strict=True):
                for rows in batched(_file_rows(filename.as_py(), content.as_py() or b"", PARSERS[kind]), OBJECTS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(rows), schema=PARSED_ARROW_SCHEMA)
    return run


def parse_xml(leaves: DataFrame, kind: str) -> DataFrame:
    """Parsed objects and rejects of leaves (member_path, content) of one XML format.

    Rows with ``error`` NULL are objects; others name a rejected file. The
    dump time is turned into a timestamp by Spark.
    """
    parsed = leaves.select("member_path", "content").mapInArrow(_parse_batches(kind), PARSED_SCHEMA)
    return parsed.withColumn("dump_time", F.try_to_timestamp(F.col("dump_time")))


def split_parsed(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(objects, rejected files) of a parse result."""
    rows = parsed.where(F.col("error").isNull()).select(*columns)
    rejects = parsed.where(F.col("error").isNotNull()).select("filename", F.col("error").alias("reason"))
    return rows, rejects
