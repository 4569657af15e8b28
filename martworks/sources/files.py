"""Delimited text files: typed reads and bulk loads with a reject table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from martworks.functions.columns import decimal_comma as _decimal_comma


def read_csv(spark: SparkSession, uri: str, schema: StructType, sep: str = ",", header: bool = False,
             decimal_comma: Sequence[str] = (), decimal_type: DataType | str = "double", options: dict | None = None) -> DataFrame:
    """Read ``,`` or ``;`` files with a declared schema from any file system
    Spark can reach.  Columns in ``decimal_comma`` are read as text and
    converted with the comma as decimal point.  ``options`` are those of
    Spark's CSV reader."""
    if decimal_comma:
        from pyspark.sql.types import StringType, StructField
        text_schema = StructType([StructField(f.name, StringType(), True) if f.name in decimal_comma else f
                                  for f in schema.fields])
    else:
        text_schema = schema
    df = spark.read.schema(text_schema).options(**(options or {}) | {"sep": sep, "header": str(header).lower()}).csv(uri)
    for c in decimal_comma:
        df = df.withColumn(c, _decimal_comma(c, decimal_type))
    return df


_INTEGRAL = ("byte", "short", "integer", "long")

#: A whole number and nothing else, not even a line end after it.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def _typed_field(text, data_type: DataType, timestamp_format: str | None):
    if data_type.typeName() in _INTEGRAL:
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    if data_type.typeName() == "timestamp" and timestamp_format:
        return F.try_to_timestamp(text, F.lit(timestamp_format))
    if data_type.typeName() == "string":
        return text
    return text.try_cast(data_type)


def parse_delimited(lines: DataFrame, line_col: str, schema: StructType, sep: str = ",",
                    not_null: Sequence[str] = (), empty_as_null: bool = True,
                    timestamp_format: str | None = "yyyy-MM-dd HH:mm:ss", null_value: str | None = None) -> DataFrame:
    """Split text lines into typed fields and flag the lines that do not
    parse.  A line is good when it has exactly ``len(schema)`` fields, every
    non-empty field converts to its type, and the ``not_null`` fields are not
    empty.  Adds the typed columns (NULL for rejected lines) and ``rejected``.
    """
    parts = F.split(F.col(line_col), sep, -1)
    n = len(schema.fields)
    raw = [F.try_element_at(parts, F.lit(i + 1)) for i in range(n)]
    checks = [F.size(parts) == n]
    typed = []
    for f, text in zip(schema.fields, raw):
        if null_value is not None:
            text = F.when(text != F.lit(null_value), text)
        empty = F.coalesce(text == F.lit(""), F.lit(null_value is not None))
        value = _typed_field(text, f.dataType, timestamp_format)
        if empty_as_null:
            value = F.when(~empty, value)
            converts = empty | value.isNotNull()
        else:
            converts = value.isNotNull()
        if f.name in not_null:
            converts = converts & ~empty
        checks.append(F.coalesce(converts, F.lit(False)))
        typed.append((f.name, value.cast(f.dataType)))
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    good = F.coalesce(good & F.col(line_col).isNotNull(), F.lit(False))
    out = lines.withColumn("rejected", ~good)
    for name, value in typed:
        out = out.withColumn(name, F.when(F.col("rejected"), F.lit(None)).otherwise(value))
    return out


@dataclass(frozen=True)
class Field:
    """A field of a text line: its Spark type and the pattern that its text
    must match.  An empty text is a missing value unless the field is required."""

    name: str
    kind: str = "string"
    pattern: str | None = None
    required: bool = False


def parse_fields(lines: DataFrame, line_col: str, fields: Sequence[Field], sep: str = ";") -> DataFrame:
    """Split each line at ``sep``, without quotes or trimming, into typed
    columns.  ``reason`` is NULL for a good line, ``field_count`` for one with
    too many or too few fields, and else the name of the first invalid field.
    The fields of a bad line are NULL."""
    parts = F.split(F.col(line_col), f"\\Q{sep}\\E", -1)
    problems, typed = [F.when(F.coalesce(F.size(parts) != len(fields), F.lit(True)), F.lit("field_count"))], {}
    for i, field in enumerate(fields):
        text = F.get(parts, F.lit(i))
        value = text if field.kind == "string" else text.try_cast(field.kind)
        right = value.isNotNull() if field.pattern is None else text.rlike(field.pattern) & value.isNotNull()
        if not field.required:
            right = (text == "") | right
        problems.append(F.when(~right, F.lit(field.name)))
        typed[field.name] = F.when(F.col("reason").isNull() & (text != ""), value)
    return lines.withColumn("reason", F.coalesce(*problems)).withColumns(typed)


def load_with_rejects(spark: SparkSession, uri: str, schema: StructType, sep: str = ",",
                      not_null: Sequence[str] = (), timestamp_format: str | None = "yyyy-MM-dd HH:mm:ss"
                      ) -> tuple[DataFrame, DataFrame]:
    """Bulk load of a headerless delimited file: (good typed rows, rejected
    raw lines).  Good plus rejected lines equal the input lines."""
    lines = spark.read.text(uri).withColumnRenamed("value", "line")
    parsed = parse_delimited(lines, "line", schema, sep, not_null, timestamp_format=timestamp_format)
    good = parsed.where(~F.col("rejected")).select(*[f.name for f in schema.fields])
    rejects = parsed.where(F.col("rejected")).select("line")
    return good, rejects
