"""A bundle of source DataFrames and the ways to obtain one."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from anlage.sources.schemas import REFERENCE_SCHEMAS, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one source table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SCHEMAS.get(name) or REFERENCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class SchemaMismatch(ValueError):
    """A source file's columns differ from the declared schema."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Raise if a source file's column names or types differ from the declared
    ones: a renamed column would otherwise read as NULL."""
    found, declared = spark.read.parquet(table_path(root, name)).schema, SCHEMAS[name]
    got, want = ([(f.name, f.dataType.simpleString()) for f in s.fields] for s in (found, declared))
    if got != want:
        raise SchemaMismatch(f"{name}: file has {got}, declared {want}")


@dataclass(frozen=True)
class Sources:
    """The normalized tables the expression summary is built from."""

    gxd_assaytype: DataFrame
    voc_term: DataFrame
    gxd_assay: DataFrame
    gxd_specimen: DataFrame
    gxd_insituresult: DataFrame
    gxd_isresultstructure: DataFrame
    gxd_gellane: DataFrame
    gxd_gellanestructure: DataFrame
    gxd_gelband: DataFrame
    img_imagepane: DataFrame
    gxd_allelegenotype: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.gxd_assay.sparkSession

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced, e.g. restricted or edited ones."""
        return replace(self, **tables)

    @classmethod
    def names(cls) -> tuple[str, ...]:
        return tuple(f.name for f in fields(cls))


def load_sources(spark: SparkSession, root: str) -> Sources:
    """Read every source table under ``root`` (``<root>/<table>.parquet``);
    files that don't have the declared columns raise ``SchemaMismatch``."""
    for name in Sources.names():
        check_schema(spark, root, name)
    return Sources(**{name: read_table(spark, root, name) for name in Sources.names()})


def from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap already-built DataFrames, e.g. temp views or a JDBC read."""
    return Sources(**{name: frames[name] for name in Sources.names()})


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path the file stream source accepts for one table: the table's
    folder, or a one-file pattern when the table is a single file."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    head, _, leaf = path.rpartition("/")
    return f"{head}/[{leaf[0]}]{leaf[1:]}"
