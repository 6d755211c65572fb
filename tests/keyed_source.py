"""A small keyed store as a Spark data source, for trying what needs one without a server.

Options: `folder` (shared by all tasks), `table`, and `keys`, a JSON object with the key columns of
each table. Rows are dealt to buckets by key. Every task writes a file with its rows in the order of
the buckets, a commit lists the files, and readers take some buckets each and keep the latest row of
a key. So no process holds a whole table.
"""

from __future__ import annotations

import glob
import json
import os
import pickle
import uuid
import zlib
from dataclasses import dataclass
from itertools import batched

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

BUCKETS = 256
ROWS = 20_000  # what a task holds at a time, about


@dataclass
class Written(WriterCommitMessage):
    path: str
    rows: int


@dataclass
class Buckets(InputPartition):
    first: int
    end: int


def commits(path: str) -> list[tuple[str, list[Written]]]:
    """The schema and files of every commit, oldest first."""
    found = []
    for name in sorted(glob.glob(f"{glob.escape(path)}/commit-*")):
        with open(name, "rb") as commit:
            found.append(pickle.load(commit))
    return found


class KeyedReader(DataSourceReader):
    def __init__(self, path: str, keys: list[int]):
        self.path, self.keys = path, keys

    def partitions(self) -> list[Buckets]:
        rows = sum(part.rows for _, parts in commits(self.path) for part in parts)
        step = min(BUCKETS, max(1, BUCKETS * ROWS // max(1, rows)))
        return [Buckets(b, min(b + step, BUCKETS)) for b in range(0, BUCKETS, step)]

    def read(self, partition: Buckets):
        stored = {}
        for written in (part for _, parts in commits(self.path) for part in parts):
            with open(written.path, "rb") as part:
                part.seek(-8, os.SEEK_END)
                part.seek(int.from_bytes(part.read(8), "big"))
                for begins in pickle.load(part):
                    part.seek(begins[partition.first])
                    while part.tell() < begins[partition.end]:
                        stored |= {tuple(row[k] for k in self.keys): row for row in pickle.load(part)}
        yield from stored.values()


class KeyedWriter(DataSourceWriter):
    def __init__(self, path: str, schema: StructType, keys: list[int]):
        self.path, self.schema, self.keys = path, schema.json(), keys

    def write(self, rows):
        os.makedirs(self.path, exist_ok=True)
        path, n, index = f"{self.path}/part-{uuid.uuid4().hex}", 0, []
        with open(path, "wb") as part:
            for some in batched(rows, ROWS):
                buckets = [[] for _ in range(BUCKETS)]
                for row in some:
                    buckets[zlib.crc32(repr([row[k] for k in self.keys]).encode()) % BUCKETS].append(tuple(row))
                begins = []
                for bucket in buckets:
                    begins.append(part.tell())
                    if bucket:
                        pickle.dump(bucket, part)
                index.append([*begins, part.tell()])
                n += len(some)
            at = part.tell()
            pickle.dump(index, part)
            part.write(at.to_bytes(8, "big"))
        return Written(path, n)

    def commit(self, messages):
        os.makedirs(self.path, exist_ok=True)
        with open(f"{self.path}/commit-{len(commits(self.path)):08d}", "wb") as commit:
            pickle.dump((self.schema, [m for m in messages if m and m.rows]), commit)


class KeyedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "keyed"

    def path(self) -> str:
        return os.path.join(self.options["folder"], self.options["table"])

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(commits(self.path())[-1][0]))

    def keys(self, schema: StructType) -> list[int]:
        return [schema.fieldNames().index(k) for k in json.loads(self.options["keys"])[self.options["table"]]]

    def reader(self, schema: StructType) -> KeyedReader:
        return KeyedReader(self.path(), self.keys(schema))

    def writer(self, schema: StructType, overwrite: bool) -> KeyedWriter:
        return KeyedWriter(self.path(), schema, self.keys(schema))
