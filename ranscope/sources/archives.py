"""Unpacking the dump inbox into leaf files.

The inbox is a table of files ``(path, content, received)``. Dumps arrive
plain, gzipped, or as tar and zip archives nested in each other; the content
type is judged by its leading bytes, never by the name. Unpacking is per file
(an archive does not split), so it runs as an Arrow-batched Python step over
the partitions of the inbox table: every task unpacks its own files and no
file passes through the driver.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import lzma
import posixpath
import sys
import tarfile
import zipfile
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leading bytes of the archive types: gzip magic, zip local header, and the
# "ustar" tag that a tar header carries at byte 257.
GZIP_MAGIC = b"\x1f\x8b"
ZIP_MAGIC = b"PK\x03\x04"
TAR_MAGIC = b"ustar"
TAR_MAGIC_OFFSET = 257

# Member that marks a zip as an office workbook: a document, not an archive.
WORKBOOK_PART = "xl/workbook.xml"

LEAF_SCHEMA = "source_path string, member_path string, size bigint, digest string, received timestamp, content binary"
LEAF_ARROW_SCHEMA = pa.schema([("source_path", pa.string()), ("member_path", pa.string()), ("size", pa.int64()),
                               ("digest", pa.string()), ("received", pa.timestamp("us", tz="UTC")),
                               ("content", pa.binary())])


def archive_kind(data: bytes) -> str | None:
    """'gzip', 'zip', 'tar' or None, from the leading bytes."""
    if data[:2] == GZIP_MAGIC:
        return "gzip"
    if data[:4] == ZIP_MAGIC:
        return "zip"
    if data[TAR_MAGIC_OFFSET:TAR_MAGIC_OFFSET + len(TAR_MAGIC)] == TAR_MAGIC:
        return "tar"
    return None


def _member_path(container: str, member: str) -> str:
    """Path of an archive member: the container's folder plus the member path with '/' as '_'."""
    folder = posixpath.dirname(container)
    flat = member.replace("/", "_")
    return f"{folder}/{flat}" if folder else flat


# What damaged, encrypted and oddly compressed archives raise.
UNREADABLE = (OSError, EOFError, RuntimeError, ValueError, NotImplementedError, zlib.error, lzma.LZMAError, zipfile.BadZipFile, tarfile.TarError)
# Leaves are handed on once so many bytes have gathered.
PIECE_BYTES = 32 << 20


def is_workbook(data: bytes) -> bool:
    """Whether zip bytes hold an office workbook (kept whole, read by the workbook readers)."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            return WORKBOOK_PART in z.namelist()
    except zipfile.BadZipFile:
        return False


def _members(kind: str, data: bytes):
    if kind == "zip":
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if not info.is_dir():
                    yield info.filename, z.read(info)
    else:
        with tarfile.open(fileobj=io.BytesIO(data)) as t:
            for info in t.getmembers():
                if info.isfile():
                    yield info.name, t.extractfile(info).read()


def leaves(path: str, data: bytes, within: frozenset[bytes] = frozenset()):
    """(member_path, bytes) of every leaf file inside one delivered file.

    A file that claims an archive type but does not decode is kept as a leaf,
    so that format detection rejects it instead of the whole batch failing.
    A zip that is an office workbook is a leaf too, and so is an archive that
    lies inside itself; ``within`` holds the digests of the archives around.
    """
    kind = archive_kind(data)
    digest = hashlib.sha256(data).digest() if kind else b""
    if kind is None or digest in within or (kind == "zip" and is_workbook(data)):
        yield path, data
        return
    within = within | {digest}
    try:
        if kind == "gzip":
            inner = gzip.decompress(data)
            yield from leaves(path[:-3] if path.endswith(".gz") else path, inner, within)
            return
        members = list(_members(kind, data))
    except UNREADABLE:
        yield path, data
        return
    for name, content in members:
        yield from leaves(_member_path(path, name), content, within)


def _expand_batches(batches):
    def empty():
        return {name: [] for name in LEAF_ARROW_SCHEMA.names}

    for batch in batches:
        out, gathered = empty(), 0
        for path, content, received in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(),
                                           batch.column("received").to_pylist()):
            for member, data in leaves(path, content or b""):
                out["source_path"].append(path)
                out["member_path"].append(member)
                out["size"].append(len(data))
                out["digest"].append(hashlib.sha256(data).hexdigest())
                out["received"].append(received)
                out["content"].append(data)
                gathered += len(data)
                if gathered >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pydict(out, schema=LEAF_ARROW_SCHEMA)
                    out, gathered = empty(), 0
        yield pa.RecordBatch.from_pydict(out, schema=LEAF_ARROW_SCHEMA)


def expand_files(files: DataFrame) -> DataFrame:
    """Every leaf of every delivered file, with its bytes.

    Returns source_path, member_path, size, digest (SHA-256 of the leaf),
    received and content; one row per leaf per delivery.
    """
    return files.select("path", "content", "received").mapInArrow(_expand_batches, LEAF_SCHEMA)


def distinct_leaves(files: DataFrame) -> DataFrame:
    """Leaves with a file delivered twice kept once.

    Repeated deliveries are dropped before unpacking, keyed by path and a
    digest of the bytes, so an archive delivered twice is unpacked once; the
    leaves are then made distinct by (source_path, member_path, digest).
    """
    once = (files.withColumn("_digest", F.sha2(F.col("content"), 256))
            .dropDuplicates(["path", "_digest"]).drop("_digest"))
    return expand_files(once).dropDuplicates(["source_path", "member_path", "digest"])


def expand_archives(files: DataFrame) -> DataFrame:
    """(source_path, member_path, size): one row per leaf file of the inbox."""
    return distinct_leaves(files).select("source_path", "member_path", "size").distinct()
