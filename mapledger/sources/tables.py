"""Reading the extract tables.

An extract folder holds one Parquet table (a file or a folder of part files)
per element kind plus the file metadata:

- ``extract_files``: file, area, snapshot, declared bounds, source tool.
- ``extract_nodes``: one row per node element occurrence, attributes as text.
- ``extract_ways``: the same for ways, with the ``nd`` reference list.
- ``extract_relations``: the same for relations, with their members.

Reads are lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FILES = "extract_files"
NODES = "extract_nodes"
WAYS = "extract_ways"
RELATIONS = "extract_relations"

NODE_COLUMNS = ["id", "file", "lat", "lon", "user", "uid", "version", "changeset", "timestamp", "tag"]
WAY_COLUMNS = ["id", "file", "user", "uid", "version", "changeset", "timestamp", "nd", "tag"]
RELATION_COLUMNS = ["id", "file", "user", "uid", "version", "changeset", "timestamp", "member", "tag"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early on a frame without the columns a job needs; selecting a
    missing ``user`` column would otherwise resolve to the session user."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")


@dataclass(frozen=True)
class Extracts:
    """The four extract tables of one folder, read lazily."""

    spark: SparkSession
    base_dir: str

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, FILES)

    @property
    def nodes(self) -> DataFrame:
        df = read_table(self.spark, self.base_dir, NODES)
        require_columns(df, NODE_COLUMNS, NODES)
        return df

    @property
    def ways(self) -> DataFrame:
        df = read_table(self.spark, self.base_dir, WAYS)
        require_columns(df, WAY_COLUMNS, WAYS)
        return df

    @property
    def relations(self) -> DataFrame:
        df = read_table(self.spark, self.base_dir, RELATIONS)
        require_columns(df, RELATION_COLUMNS, RELATIONS)
        return df
