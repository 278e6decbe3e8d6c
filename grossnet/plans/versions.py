"""Tables that change together under one commit record.

A table is kept in parts, usually one for each year.  A change writes the new
parts of all its tables to folders of its own and, last of all, a record that
says which folder holds each part.  Readers follow the newest complete record.
So a change that stops half-way leaves every table as it was, and the next one
writes over what it left.  One change may run at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR = "stored_year"
RECORD = "table string, part int, version int, columns string, rows bigint, digest decimal(38,0)"


class Part(NamedTuple):
    """Where a part of a table is, and what it was made from."""

    table: str
    part: int | None
    version: int
    columns: str
    rows: int | None = None
    digest: object = None


def completed_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete ``name=number`` folders in ``folder``, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    done = [p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(name.split("=", 1)[1]) for name in done)


def digests(frame: DataFrame, by: Column | None = None) -> dict:
    """Row count and sum of row hashes, for each value of ``by`` (a few) or under None."""
    # A hash passes over nulls, so it also takes in which columns are null.
    columns = [F.col(f"`{c}`") for c in frame.columns]
    total = F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)"))
    found = frame.groupBy((F.lit(None) if by is None else by).cast("int").alias("part")).agg(F.count("*").alias("rows"), total.alias("digest"))
    return {row["part"]: (row["rows"], row["digest"]) for row in found.collect()}


class VersionedTables:
    """The tables under ``root`` as the newest record has them, with the changes made since.

    Changes are written at once but seen by others only after ``commit``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        commits = completed_numbers(spark, os.path.join(root, "commits"))
        self.version = (commits[-1] if commits else 0) + 1
        rows = spark.read.schema(RECORD).parquet(self._folder("commits", commits[-1])).collect() if commits else []
        self.parts = {(row["table"], row["part"]): Part(*row) for row in rows}

    def __contains__(self, table: str) -> bool:
        return any(name == table for name, _ in self.parts)

    def made_from(self, table: str) -> dict:
        """Row count and digest that each part of ``table`` was made from."""
        return {part: (at.rows, at.digest) for (name, part), at in self.parts.items() if name == table}

    def read(self, table: str, years: Iterable[int | None] | None = None) -> DataFrame:
        """The rows of ``table``, of some years or all."""
        wanted = None if years is None else set(years)
        held: dict[tuple[int, str], list] = {}
        for (name, part), at in self.parts.items():
            if name == table:
                held.setdefault((at.version, at.columns), []).append(part)
        if not held:
            raise FileNotFoundError(f"{self.root} holds no {table}")
        frames = []
        for (version, columns), parts in sorted(held.items()):
            schema = T.StructType.fromJson(json.loads(columns))
            # With the schema given, a part without rows reads as an empty table.
            frame = self.spark.read.schema(schema).parquet(self._folder(table, version))
            if YEAR in schema.names:
                frame = frame.where(_is_one_of(F.col(YEAR), parts if wanted is None else wanted & set(parts))).drop(YEAR)
            frames.append(frame)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def write(self, table: str, frame: DataFrame, years: Iterable[int | None] | None = None, year: Column | None = None, made_from: dict | None = None) -> None:
        """Replace some years of ``table``, where ``year`` tells a row's year, or the whole table.

        With ``made_from`` only its years are recorded, so that others cease to exist.
        """
        if year is None:
            self.drop(table)
            self._save(table, frame, {None}, made_from)
        else:
            changed = set(years)
            self.drop(table, changed)
            self._save(table, frame.withColumn(YEAR, year.cast("int")).where(_is_one_of(F.col(YEAR), changed)), changed, made_from)

    def append(self, table: str, frame: DataFrame) -> None:
        """Add rows to ``table`` as a part of their own."""
        self._save(table, frame, {self.version}, None)

    def drop(self, table: str, years: Iterable[int | None] | None = None) -> None:
        """Forget ``table`` or some of its years."""
        gone = None if years is None else set(years)
        self.parts = {key: at for key, at in self.parts.items() if key[0] != table or (gone is not None and key[1] not in gone)}

    def commit(self) -> None:
        """Let everybody see the changes."""
        frame = self.spark.createDataFrame(list(self.parts.values()), RECORD).coalesce(1)
        frame.write.mode("overwrite").parquet(self._folder("commits", self.version))

    def _save(self, table: str, frame: DataFrame, parts: set, made_from: dict | None) -> None:
        writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(YEAR) if YEAR in frame.columns else writer).parquet(self._folder(table, self.version))
        columns = frame.schema.json()
        for part in parts if made_from is None else parts & made_from.keys():
            self.parts[table, part] = Part(table, part, self.version, columns, *(made_from or {}).get(part, (None, None)))

    def _folder(self, table: str, version: int) -> str:
        return os.path.join(self.root, table, f"version={version}")


def _is_one_of(column: Column, years: Iterable[int | None]) -> Column:
    dated = [year for year in years if year is not None]
    found = column.isin(*dated) if dated else F.lit(False)
    return F.coalesce(found, F.lit(False)) | column.isNull() if None in years else found
