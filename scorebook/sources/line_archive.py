"""Convert between CSV files and an archive with one row per line (see ``schemas.CSV_LINES``)."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scorebook.functions.csv_cells import is_blank, strip_byte_order_mark
from scorebook.operators.csv_lines import is_data_line, filter_by_file_kind
from scorebook.operators.joins import lookup_join
from scorebook.runtime import filesystem, scratch
from scorebook.schemas import CSV_LINES, LEAGUE_TABLES, TableSpec
from scorebook.sources.lake import RAW, Lake

_LANDING_DIR = "landing"


def unpack_to_raw_zone(
    lines: DataFrame, lake: Lake, specs: Sequence[TableSpec] = LEAGUE_TABLES
) -> None:
    """Unpack lines into new files in the lake's raw zone, to be read by column position.

    Data lines are written as is, under the standard header, to one file per task and file kind.
    This takes one scan and no shuffle, regardless of the size or number of archived files.
    """
    headers = [
        struct(lit(spec.file_kind), lit(False), lit(",".join(spec.names)))
        for spec in specs
    ]
    output_type = "array<struct<kind: string, is_data: boolean, text: string>>"
    line = array(struct("file_kind", lit(True), _pad_skippable_line())).cast(
        output_type
    )
    line_with_headers = concat(array(*headers).cast(output_type), line)
    spark = lake.spark
    with filesystem.owned_folder(
        spark, lake.raw_root or lake.root, _LANDING_DIR
    ) as temp_dir:
        (
            lines.filter(col("file_kind").isin([spec.file_kind for spec in specs]))
            .filter("line_no > 1")
            .select(
                inline(
                    when(_is_first_in_partition(), line_with_headers).otherwise(line)
                )
            )
            .sortWithinPartitions("kind", "is_data")
            .drop("is_data")
            .write.save(
                f"{temp_dir}/files", "text", partitionBy="kind", maxRecordsPerFile=0
            )
        )
        for spec in specs:
            kind_dir = f"{temp_dir}/files/kind={spec.file_kind}"
            filesystem.create_directory(spark, kind_dir)
            filesystem.move(
                spark,
                kind_dir,
                filesystem.unique_path(lake.raw_path(spec), _LANDING_DIR),
            )


@contextmanager
def landing_zone(lake: Lake) -> Iterator[Lake]:
    """Yield the lake with a new, empty raw zone in shared scratch space, deleted on exit."""
    with filesystem.owned_folder(
        lake.spark, scratch.get_scratch_root(lake.spark), _LANDING_DIR
    ) as temp_dir:
        yield dataclasses.replace(lake, raw_root=temp_dir)


def unpack_headerless(lines: DataFrame, spec: TableSpec) -> str:
    """Unpack one file kind into a new directory of CSV files, treating header lines as data."""
    path = scratch.new_scratch_path(lines.sparkSession, _LANDING_DIR)
    text = when(col("line_no") == 1, strip_byte_order_mark("line_text"))
    without_bom = filter_by_file_kind(lines, spec).withColumn(
        "line_text", text.otherwise(col("line_text"))
    )
    # A blank first line prevents readers from treating a later line's U+FEFF as a byte order mark.
    _write_text(without_bom, path, first_line="")
    return path


def unpack_with_original_headers(lines: DataFrame, spec: TableSpec) -> str:
    """Unpack one file kind into a new directory of CSV files, keeping each line's original header.

    One file is written per input partition and header, which splits large archived files and
    compacts small ones. A missing or blank header is written as a single empty column name, so
    that readers do not treat the first data line as the header.
    """
    path = scratch.new_scratch_path(lines.sparkSession, _LANDING_DIR)
    headers = (
        lines.filter("line_no = 1")
        .filter(~is_blank(strip_byte_order_mark("line_text")))
        .selectExpr("file_id", "line_text AS header")
    )
    row_number = F.row_number().over(
        Window.partitionBy("file").orderBy("file_id", "line_no")
    )
    (
        lookup_join(filter_by_file_kind(lines, spec).filter(is_data_line()), headers)
        .fillna({"header": '""'})
        .withColumn("file", concat_ws("-", sha2("header", 256), spark_partition_id()))
        .withColumn("place", row_number)
        .sortWithinPartitions("file", "place")
        .select("file", _line_with_header(col("header"), col("place") == 1))
        .write.save(path, "text", partitionBy="file", maxRecordsPerFile=0)
    )
    return path


def read_raw_zone_lines(lake: Lake) -> DataFrame:
    """Read the raw zone's files as numbered lines, so that audits can report a file and line.

    Returns the ``CSV_LINES`` columns plus ``file_path``; ``file_id`` is a hash of that path.
    Lines are numbered within each input split, so the per-file window only sums split sizes.
    """
    raw_df = lake.spark.read.text(
        lake.path(RAW, ""), recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS landed_at",
        "monotonically_increasing_id() AS seen",
        "value AS line_text",
    )
    raw_df = scratch.written_table(raw_df, "raw-lines")
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    split_offsets = (
        raw_df.groupBy("file_path", "split")
        .agg(count("*").alias("size"), F.max("seen").alias("last_seen"))
        .select(
            "file_path", "split", (cumulative_lines - col("last_seen")).alias("shift")
        )
    )
    numbered_df = lookup_join(raw_df, split_offsets).withColumns(
        {
            "file_id": xxhash64("file_path"),
            "line_no": col("seen") + col("shift"),
            "file_kind": regexp_extract(
                "file_path", rf".*/{RAW}/([^/]+?)(\.csv)?(/|\z)", 1
            ),
        }
    )
    return numbered_df.select(*CSV_LINES.names, "file_path")


def _write_text(lines: DataFrame, path: str, first_line: str) -> None:
    """Write ``line_text`` as one file per task, each starting with ``first_line``."""
    text = _line_with_header(lit(first_line), _is_first_in_partition())
    lines.select(text).write.save(path, "text", maxRecordsPerFile=0)


def _is_first_in_partition() -> Column:
    """Flag each partition's first row. The ID's low 33 bits are the index within the partition."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0


def _line_with_header(first_line: Column, is_first_row: Column) -> Column:
    """Return ``line_text``, prepending ``first_line`` on the first row of a file."""
    prefix = when(is_first_row, concat(first_line, lit("\n")))
    return concat_ws("", prefix, _pad_skippable_line()).alias("line_text")


def _pad_skippable_line() -> Column:
    """Append an empty cell to ``line_text`` if readers would skip it, unless it is only spaces."""
    suffix = when(expr("trim(line_text) != ''") & is_blank("line_text"), ",")
    return concat_ws("", "line_text", suffix)
