"""A Parquet table published through numbered manifests.

Layout under the table's root folder::

    data/<run>/_part=<id>/part-*.parquet   rows, written once, never changed
    _manifests/<version>.json              which part folders form the table

A write puts new rows in a fresh ``data/<run>`` folder; only then is the
next manifest written (to a temporary name, then renamed), which is the one
visible change. Readers take the highest manifest, so they see the old table
until the swap and the whole new one after it, never a partial write. A part
is a range of assay keys, so a refresh rewrites only the parts that hold the
assays it touches and the new manifest reuses every other part's folder.
Folders of earlier versions are left in place for readers that still hold
them; removing them is an operator's decision.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"


class _Files:
    """The few Hadoop FileSystem calls the table needs, through the JVM."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        p = self._path(path)
        if not self.fs.exists(p):
            return []
        names = [s.getPath().getName() for s in self.fs.listStatus(p)]
        return [n for n in names if not n.startswith(".")]

    def write_atomic(self, path: str, text: str) -> None:
        """Write ``text`` to a temporary file beside ``path``, then rename it.
        Fails if ``path`` already exists (another writer got there first)."""
        final = self._path(path)
        tmp = self._path(f"{path}.tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self.fs.exists(final) or not self.fs.rename(tmp, final):
            self.fs.delete(tmp, False)
            raise RuntimeError(f"could not publish {path}: a concurrent writer won")

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def replace_folder(self, new: str, target: str) -> None:
        """Put the folder ``new`` in the place of ``target``. What was there is
        kept beside it under a name of its own, for its owner to remove."""
        if self.fs.exists(self._path(target)):
            aside = f"{target}-replaced-{uuid.uuid4().hex}"
            if not self.fs.rename(self._path(target), self._path(aside)):
                raise RuntimeError(f"could not move {target} aside")
        if not self.fs.rename(self._path(new), self._path(target)):
            raise RuntimeError(f"could not put {new} in the place of {target}")

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created and left empty."""
        self.fs.delete(self._path(path), True)


class VersionedTable:
    """A table of ``schema`` rows stored in parts of ``part_of(row)``.

    ``part_of`` maps a row to its part id (a long); by default every row is
    in part 0, which suits small tables. ``layout`` describes that mapping
    (e.g. the part width) and is stored in every manifest this object
    writes, so a later writer can map rows to the same parts.

    With ``key_column``, each manifest also records every part's highest
    value of that column, read back from the written files, so the highest
    key outside some parts is known without reading those parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        part_of: Column | None = None,
        layout: dict | None = None,
        key_column: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.part_of = part_of if part_of is not None else F.lit(0).cast("long")
        self.layout = dict(layout or {})
        self.key_column = key_column
        self.files = _Files(spark, self.root)

    # -- reading -------------------------------------------------------------

    def manifest(self, version: int | None = None) -> dict | None:
        """The manifest of ``version``, by default the current one; None before
        the first publish."""
        if version is not None:
            return json.loads(self.files.read_text(self._manifest_path(version)))
        versions = sorted(
            int(n[: -len(".json")]) for n in self.files.children(f"{self.root}/_manifests") if n.endswith(".json")
        )
        if not versions:
            return None
        return json.loads(self.files.read_text(self._manifest_path(versions[-1])))

    def read(self, parts: list[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (by default the current one), or those of
        some parts only (file-level pruning)."""
        manifest = self.manifest(version)
        folders = (manifest or {}).get("parts", {})
        chosen = None if parts is None else {str(p) for p in parts}
        wanted = folders if chosen is None else {k: v for k, v in folders.items() if k in chosen}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{rel}" for _, rel in sorted(wanted.items(), key=lambda kv: int(kv[0]))]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def changed_parts(self, old: int, new: int) -> list[int]:
        """The parts that two versions do not store in the same folder."""
        one, two = (self.manifest(v)["parts"] for v in (old, new))
        return sorted(int(p) for p in one.keys() | two.keys() if one.get(p) != two.get(p))

    # -- writing -------------------------------------------------------------

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:020d}.json"

    def _stage(self, rows: DataFrame) -> tuple[str, dict[str, str], dict[str, int]]:
        """Write rows to a fresh data folder; return it, its part folders and,
        with a key column, each written part's highest key."""
        run = f"data/{uuid.uuid4().hex}"
        target = f"{self.root}/{run}"
        columns = [f.name for f in self.schema.fields]
        rows.select(*columns, self.part_of.alias(PART)).write.partitionBy(PART).parquet(target)
        parts = {
            name.split("=", 1)[1]: f"{run}/{name}"
            for name in self.files.children(target)
            if name.startswith(f"{PART}=")
        }
        highest = {}
        if self.key_column and parts:
            # one small row per written part, from the key column alone
            written = self.spark.read.parquet(target).groupBy(PART).agg(F.max(self.key_column))
            highest = {str(p): k for p, k in written.collect()}
        return target, parts, highest

    def _swap(self, parts: dict[str, str], meta: dict, highest: dict[str, int] | None = None) -> int:
        current = self.manifest()
        version = (current or {}).get("version", 0) + 1
        body = {"version": version, "parts": parts, "meta": meta, "layout": self.layout}
        if highest is not None:
            body["highest_key"] = highest
        self.files.write_atomic(self._manifest_path(version), json.dumps(body, sort_keys=True))
        return version

    def highest_key(self, outside: list[int] | None = None) -> int | None:
        """The highest key of the table, or of the parts not in ``outside``;
        None when those parts hold no key. Read from the manifest when it
        records the parts' highest keys, else from the parts' key column."""
        manifest = self.manifest() or {}
        skipped = {str(p) for p in (outside or [])}
        wanted = [k for k in manifest.get("parts", {}) if k not in skipped]
        recorded = manifest.get("highest_key")
        if recorded is not None and all(k in recorded for k in wanted):
            keys = [recorded[k] for k in wanted if recorded[k] is not None]
            return max(keys) if keys else None
        if not wanted or not self.key_column:
            return None
        return self.read([int(k) for k in wanted]).agg(F.max(self.key_column)).first()[0]

    def publish(self, rows: DataFrame, meta: dict | None = None, allow_empty: bool = False) -> bool:
        """Replace the whole table with ``rows``.

        The rows are staged first. When they are empty and ``allow_empty`` is
        false, nothing is published, the current table stays as it is, and
        False is returned.
        """
        target, parts, highest = self._stage(rows)
        if not parts and not allow_empty:
            self.files.delete_own(target)
            return False
        self._swap(parts, meta or {}, highest if self.key_column else None)
        return True

    def replace_parts(self, affected: list[int], rows: DataFrame, meta: dict | None = None) -> int:
        """Replace the ``affected`` parts by ``rows`` (which must hold only
        rows of those parts) in one visible change; parts left without rows
        disappear, all others keep their folders. ``meta`` is added to what the
        current version carries."""
        target, written, highest = self._stage(rows)
        manifest = self.manifest() or {}
        current = dict(manifest.get("parts", {}))
        recorded = manifest.get("highest_key")
        # the recorded keys stay complete only if every kept part has one
        kept_highest = dict(recorded or {}) if recorded is not None or not current else None
        for part in affected:
            current.pop(str(part), None)
            if kept_highest is not None:
                kept_highest.pop(str(part), None)
        stray = set(written) - {str(p) for p in affected}
        if stray:
            raise ValueError(f"rows outside the affected parts: {sorted(stray)[:5]}")
        current.update(written)
        if not written:
            self.files.delete_own(target)
        if kept_highest is not None and self.key_column:
            kept_highest.update(highest)
        else:
            kept_highest = None
        return self._swap(current, {**manifest.get("meta", {}), **(meta or {})}, kept_highest)


def stored_layout(spark: SparkSession, root: str) -> dict:
    """The layout recorded by the current manifest under ``root`` (empty
    when the table has none yet)."""
    return (VersionedTable(spark, root, StructType([])).manifest() or {}).get("layout") or {}
