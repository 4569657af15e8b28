"""Parallel reader for a paged JSON REST service.

The service returns objects in ascending id order for ``offset``/``limit``
requests.  Partition ``i`` of ``n`` (per entity) reads pages i, i+n, i+2n, ...
until a page comes back empty, so the pages are fetched by executors in
parallel and the driver never sees the objects.  Each output row is one
page: (entity, page number, JSON array text).  Pages are handed to Spark one by
one, so a process holds one page however many there are.

The fetch function is named by ``fetcher`` (``"package.module:function"``),
imported on the executors, and called as ``fetch(entity, offset, limit,
options)`` returning a list of JSON-serialisable objects.
"""

from __future__ import annotations

import importlib
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "entity string, page int, object_value string"
_PAGE = pa.schema([("entity", pa.string()), ("page", pa.int32()), ("object_value", pa.string())])


def _resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class _PageSlice(InputPartition):
    def __init__(self, entity: str, index: int, stride: int):
        super().__init__((entity, index, stride))
        self.entity, self.index, self.stride = entity, index, stride


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.entities = [e for e in self.options.get("entities", "").split(",") if e]
        self.page_size = int(self.options.get("page_size", "50"))
        self.parallelism = int(self.options.get("parallelism", "4"))

    def partitions(self):
        return [_PageSlice(e, i, self.parallelism) for e in self.entities for i in range(self.parallelism)]

    def read(self, partition):
        fetch = _resolve(self.options["fetcher"])
        page = partition.index
        while True:
            objects = fetch(partition.entity, page * self.page_size, self.page_size, self.options)
            if not objects:
                return
            text = json.dumps(objects, ensure_ascii=False)
            yield pa.RecordBatch.from_pydict({"entity": [partition.entity], "page": [page], "object_value": [text]}, schema=_PAGE)
            page += partition.stride


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json")`` with options ``entities``
    (comma-separated), ``fetcher``, ``page_size`` and ``parallelism``."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PagedReader(self.options)


def read_paged_json(spark: SparkSession, entities: list[str], fetcher: str, page_size: int = 50,
                    parallelism: int = 4, options: dict | None = None) -> DataFrame:
    """Pages of every entity as rows of (entity, page, object_value)."""
    spark.dataSource.register(PagedJsonSource)
    reader = (spark.read.format("paged_json").option("entities", ",".join(entities)).option("fetcher", fetcher)
              .option("page_size", str(page_size)).option("parallelism", str(parallelism)))
    for k, v in (options or {}).items():
        reader = reader.option(k, str(v))
    return reader.load()
