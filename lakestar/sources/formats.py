"""Files in a declared format that give back every value as it was.

CSV cells are text: each value is cast to a string and back.  NULL is written as ``\\N`` and empty text as ``""``.  Line
breaks become ``\\n`` and ``\\r``, the zero character ``\\0`` and a backslash ``\\s``, so that a record is always one
line and large files can be split between tasks.  Text files hold one value per line and change nothing.

What a format cannot hold is told apart before writing: :meth:`Format.accepts`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that would end a record or an escape, and what is written instead.  The backslash is replaced first and restored last.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def escape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES.items()), text)


class Format:
    """How the rows of a dataset become files: ``write`` takes accepted rows only."""

    name: str

    def accepts(self, df: DataFrame) -> Column:
        """Whether the format can hold a row; never NULL."""
        raise NotImplementedError

    def write(self, df: DataFrame, path: str, mode: str = "overwrite") -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class Csv(Format):
    """CSV with a header line."""

    sep: str = ","
    encoding: str = "UTF-8"
    name = "csv"

    def _options(self) -> dict:
        return {
            "header": True, "sep": self.sep, "encoding": self.encoding, "nullValue": "\\N", "emptyValue": "", "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        }

    def accepts(self, df: DataFrame) -> Column:
        if self.encoding != "ISO-8859-1":
            return F.lit(True)
        foreign = (F.coalesce(F.col(f.name).rlike(r"[^\x00-\xFF]"), F.lit(False)) for f in df.schema if f.dataType == T.StringType())
        return ~reduce(Column.__or__, foreign, F.lit(False))

    def write(self, df: DataFrame, path: str, mode: str = "overwrite") -> None:
        cells = df.select(*[escape(F.col(c).cast("string")).alias(c) for c in df.columns])
        cells.write.mode(mode).options(**self._options() | {"quoteAll": True}).csv(path)

    def read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
        cells = spark.read.options(**self._options() | {"mode": "FAILFAST"}).schema(text).csv(path)
        return cells.select(*[unescape(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])


@dataclass(frozen=True)
class Lines(Format):
    """Plain text: a file for each value of ``file``, holding the values of ``value`` in the order of ``order``.

    Each file is written by one task, as its lines have one order; the rows are sorted outside memory where needed.
    The order itself is not stored.
    """

    file: str
    order: str
    value: str
    name = "text"

    def accepts(self, df: DataFrame) -> Column:
        return F.col(self.file).isNotNull() & F.coalesce(~F.col(self.value).rlike(r"[\r\n]"), F.lit(False))

    def write(self, df: DataFrame, path: str, mode: str = "overwrite") -> None:
        files = df.repartition(self.file).sortWithinPartitions(self.file, self.order)
        files.select(self.file, self.value).write.mode(mode).partitionBy(self.file).text(path, lineSep="\n")

    def read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        stored = T.StructType([schema[self.value], schema[self.file]])
        return spark.read.schema(stored).text(path, lineSep="\n").select(self.file, self.value)
