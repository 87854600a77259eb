"""Headed CSV extract files on storage.

Spark's CSV reader takes one header layout and one encoding per read, while
extract files differ in both. Files are therefore read as plain lines and
handed to the per-file parser of :mod:`orderstar.sources.csv_lines`, which
decides each file's encoding and maps each file's own header.

Large files are read in blocks by several tasks. The lines of each block are
counted first, so that every line gets its number within the whole file. Lines
keep their bytes; only a byte order mark at the start of a file is dropped. They
end at line feeds, and a carriage return before the line feed is dropped. A
quoted field spanning lines is not supported: every line is one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.sources.csv_lines import parse_extract_lines


def read_file_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Lines of the files under ``path``: file_name, line_no (from 1), line bytes.

    The line break that ends a file does not start another line.
    """
    files = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path)
    # Spark gives names as in URLs, but leaves a plus sign as it is.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    # Within a block, ids follow the lines without gaps.
    block = [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")]
    lines = files.select("value", name.alias("file_name"), *block, F.monotonically_increasing_id().alias("_id"))
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    size = F.octet_length("value")
    line = F.col("value").cast("binary")
    ends_in_return = F.substring(line, -1, 1) == F.lit(b"\r")
    return lines.join(F.broadcast(before), ["_path", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        F.when(ends_in_return, F.substring(line, F.lit(1), size - 1)).otherwise(line).alias("line"),
    )


def read_extract_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Staging rows of every record of the CSV extract files under ``path``."""
    lines = read_file_lines(spark, path, glob)
    return parse_extract_lines(lines)
