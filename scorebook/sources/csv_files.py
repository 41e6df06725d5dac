"""CSV readers that map columns by a fixed schema, by each file's header, or by position alone.

All readers skip blank lines, ignore extra cells and read missing or empty cells as null, so
malformed lines do not fail a read. A path may be a file, a directory or a glob, on any storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode_outer,
    lower,
    min_by,
    posexplode,
    size,
    transform,
)
from pyspark.sql.streaming import DataStreamReader

from scorebook.functions.csv_cells import (
    header_names,
    is_blank,
    split_cells,
    cast_cell_sql,
)
from scorebook.operators.frames import literal_array
from scorebook.operators.joins import lookup_join
from scorebook.runtime import scratch
from scorebook.schemas import TableSpec

FILE = "file_path"

# Spark's CSV reader fails on lines that exceed its column limit, so it is only used to skip headers
# and blank lines. A delimiter that cannot occur within a line makes it return each line unsplit.
_WHOLE_LINE_OPTIONS = {"sep": "\r", "quote": "", "recursiveFileLookup": True}


def read_typed(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec,
    *,
    with_file: bool = False,
) -> DataFrame:
    """Skip each file's header and cast cells to ``spec`` by position; invalid values become null.

    ``with_file`` adds the column ``file_path``.
    """
    df = _cast_to_spec(
        _read_cells(spark.read, path, len(spec.names), header=True), spec
    )
    return df if with_file else df.drop(FILE)


def stream_typed(
    spark: SparkSession, path: str, spec: TableSpec, batch_bytes: int
) -> DataFrame:
    """Stream the files in directory ``path``, like :func:`read_typed` with ``file_path``."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return _cast_to_spec(_read_cells(reader, path, len(spec.names), header=True), spec)


def read_headerless(
    spark: SparkSession, path: str, width: int | None = None
) -> DataFrame:
    """Read every line into string columns _c0, _c1, ...

    ``width`` defaults to the maximum column count across the files' first lines.
    """
    width = width or _max_header_width(_read_headers(spark, path))
    return _read_cells(spark.read, path, width, header=False).selectExpr(
        *(f"{_text_cell_sql(index)} AS _c{index}" for index in range(width))
    )


def read_by_header(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``columns`` as strings, matching them case-insensitively to each file's header.

    Spark's built-in reader applies one header to all files, which misaligns columns when headers
    differ. ``columns`` defaults to the union of all header names.
    """
    headers = scratch.checkpoint(_read_headers(spark, path))
    if columns is None:
        columns = _collect_header_names(headers)
    lowercase_names = transform("names", lambda name: lower(name))
    positions = transform(
        literal_array(columns),
        lambda column: array_position(lowercase_names, lower(column)).cast("int") - 1,
    )
    lines = _read_cells(spark.read, path, _max_header_width(headers), header=True)
    return (
        lookup_join(lines, headers.select(FILE, positions.alias("places")))
        .selectExpr(
            *(_text_cell_sql(f"places[{index}]") for index in range(len(columns)))
        )
        .toDF(*columns)
    )


def _read_cells(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    width: int,
    *,
    header: bool,
) -> DataFrame:
    """Read the file path and first ``width`` cells of each line."""
    lines = reader.csv(path, "line string", header=header, **_WHOLE_LINE_OPTIONS)
    # The generator blocks predicate pushdown, so each line is split once instead of once per filter.
    cells = explode_outer(array(split_cells("line", width)))
    return lines.select(col("_metadata.file_path").alias(FILE), cells.alias("cells"))


def _cast_to_spec(lines: DataFrame, spec: TableSpec) -> DataFrame:
    raw_df = lines.selectExpr(
        FILE,
        *(f"get(cells, {index}) AS `{name}`" for index, name in enumerate(spec.names)),
    )
    casts = {
        name: cast_cell_sql(f"`{name}`", dtype) for name, dtype in spec.columns.items()
    }
    return raw_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in casts.items()), FILE
    )


def _text_cell_sql(index: int | str) -> str:
    return cast_cell_sql(f"get(cells, {index})", "string")


def _max_header_width(headers: DataFrame) -> int:
    return headers.agg(F.max(size("names"))).first()[0] or 1


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the column names from each file's first non-blank line."""
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .filter(~is_blank("value"))
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS seen"
        )
        .groupBy(FILE)
        .agg(min_by("value", "seen").alias("header"))
        .select(FILE, header_names("header").alias("names"))
    )


def _collect_header_names(headers: DataFrame) -> list[str]:
    names = (
        headers.select(posexplode("names").alias("place", "name"))
        .filter("name != ''")
        .groupBy(lower("name"))
        .agg(F.min("place").alias("place"), F.min("name").alias("name"))
        .orderBy("place", "name")
    )
    return [row.name for row in names.collect()]
