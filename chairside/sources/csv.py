"""Reading the clinic's CSV extracts.

The extracts carry a header row whose names do not always match the declared
columns (``DOB `` with a trailing space, ``contactno``, ``Cost``...), so columns
are bound by position: Spark applies the declared schema in order and ignores
the header names. UTF-8 byte-order marks, CRLF line ends and quoted commas are
handled by the reader, and so are doubled quotes. Empty fields read as NULL; text such as
``N/A`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.sources.schema import table


def load_csv(spark: SparkSession, path: str, name: str, raw: bool = False,
             multi_line: bool = False) -> DataFrame:
    """Read the extract at ``path`` as table ``name``.

    Typed reads fail fast on a value that does not parse. With ``raw`` every
    column is read as text, so :func:`parse_failures` can report bad values and
    :func:`typed` can cast the rest. Set ``multi_line`` if quoted values hold line breaks;
    Spark then can't split a file, and one task reads each.
    """
    spec = table(name)
    schema = (T.StructType([T.StructField(c, T.StringType(), True) for c in spec.column_names])
              if raw else spec.schema)
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("encoding", "UTF-8")
              .option("multiLine", multi_line)
              .option("quote", '"').option("escape", '"')  # a quote within quotes is doubled
              .option("mode", "PERMISSIVE" if raw else "FAILFAST")
              .option("dateFormat", "yyyy-MM-dd"))
    return reader.csv(path)


def parse_failures(raw: DataFrame, name: str) -> Column:
    """Array of ``struct(column_name, rule)`` for raw text that does not fit its declared type.

    ``unparseable`` covers text that is not a number or date, and numbers too
    large for their declared decimal precision.
    """
    checks = []
    for c in table(name).columns:
        if isinstance(c.dtype, T.StringType):
            continue
        bad = F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull()
        checks.append(F.when(bad, F.struct(F.lit(c.name).alias("column_name"),
                                            F.lit("unparseable").alias("rule"))))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast(
        "array<struct<column_name:string,rule:string>>")


def typed(raw: DataFrame, name: str, *others: Column) -> DataFrame:
    """Raw text columns in their declared types (unparseable values become NULL), and ``others``."""
    return raw.select(*[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in table(name).columns], *others)
