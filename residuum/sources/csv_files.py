"""CSV utilities: round-trip reads and writes, type inference and per-line validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from residuum.functions import parsing
from residuum.functions.columns import all_of
from residuum.sources.saved import FileFormat

# RFC 4180 quoting. Spark's defaults trim surrounding whitespace on write and split rows at
# embedded newlines on read. Empty strings and nulls are written identically.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
CSV = FileFormat("csv", _DIALECT | {"multiLine": "true", "lineSep": "\n"})

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Inference picks the first type that parses all of a column's values, falling back to "string".
INFERRED_TYPES = {
    "bigint": parsing.parse_integer,
    "double": parsing.parse_decimal,
    "date": parsing.parse_day,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header. If ``schema`` is omitted, infer it with an extra full scan.

    ``multi_line`` allows newlines in quoted values, but makes files unsplittable (one task each).
    """
    reader = spark.read.options(**(CSV.options if multi_line else _DIALECT))
    return reader.csv(path, schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with headers. Fails if ``path`` already exists."""
    df.write.options(**CSV.options).csv(path)


@dataclass(frozen=True)
class Field:
    """A CSV field spec. Empty values and ``null_words`` are null; all other values must parse."""

    name: str
    parse: Callable[[Column], Column]
    null_words: tuple[str, ...] = ()


def _is_header() -> Column:
    return F.col("line_no") == 1


def check_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate rows of ``line_no`` and ``line_text``, adding a ``status`` and the typed fields.

    Headers and blank lines are skipped. A line is accepted if splitting it on commas yields exactly
    the expected fields and all are valid; for any other line, the typed fields are null. Lines are
    validated independently, so an unbalanced quote cannot corrupt subsequent lines.
    """
    raw_cols = [F.col(f"_{field.name}") for field in fields]
    parsed_cols = [F.col(field.name) for field in fields]
    field_checks = [
        raw.isNull() | raw.isin(*field.null_words) | parsed.isNotNull()
        for field, raw, parsed in zip(fields, raw_cols, parsed_cols)
    ]
    status = (
        F.when(_is_header() | (F.trim("line_text") == ""), SKIPPED)
        .when((F.size("_parts") == len(fields)) & all_of(field_checks), ACCEPTED)
        .otherwise(REJECTED)
    )
    is_accepted = F.col("_status") == ACCEPTED
    typed_cols = [
        F.when(is_accepted, col).alias(f.name) for f, col in zip(fields, parsed_cols)
    ]
    cleaned = {
        f"_{f.name}": parsing.clean_field(F.get("_parts", i))
        for i, f in enumerate(fields)
    }
    # Use a generator to block predicate pushdown. A filter on plain columns would be pushed below
    # the projections and repeat all parsing for every field reference.
    result_cols = F.inline(
        F.array(F.struct(F.col("_status").alias("status"), *typed_cols))
    )
    return (
        lines.withColumn("_parts", F.split("line_text", ","))
        .withColumns(cleaned)
        .withColumns(
            {field.name: field.parse(raw) for field, raw in zip(fields, raw_cols)}
        )
        .withColumn("_status", status)
        .select(*lines.columns, result_cols)
    )


def infer_types(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return the ``inferred_type`` and value counts for each ``file_name`` and ``position``.

    Ignores headers and lines without exactly ``num_fields`` fields. Inference uses all values, but
    aggregates them per type before the shuffle, so a large file does not create an oversized task.
    """
    value = F.col("value")
    num_commas = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit(","))
    )
    candidate_types = [
        F.when(F.count(parse(value)) == F.count(value), type_name)
        for type_name, parse in INFERRED_TYPES.items()
    ]
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    return (
        lines.where(~_is_header() & (num_commas == num_fields - 1))
        .select(
            "file_name", F.posexplode(F.split("line_text", ",")).alias("place", "text")
        )
        .withColumn("value", parsing.clean_field(F.col("text")))
        .withColumn("value", F.when(value != parsing.NOT_A_NUMBER, value))
        .groupBy("file_name", (F.col("place") + 1).alias("position"))
        .agg(
            F.when(F.count(value) > 0, inferred_type).alias("inferred_type"),
            F.count(value).alias("num_values"),
            F.count_if(value.isNull()).alias("num_missing"),
        )
    )
