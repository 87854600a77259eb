"""Headed CSV extract files delivered as raw lines.

The files arrive as rows of (file_name, line_no, line bytes). A file is its
lines in line_no order; line 1 is the header with the export's display
names. Files differ: some are Latin-1 rather than UTF-8, some carry an extra
unmapped column, some lack a column, some list columns in another order.

Parsing stays in Spark's own expressions:

* a file's encoding is decided once per file (all bytes valid UTF-8, else
  Latin-1), by a per-file aggregate;
* the header of each file is split into fields and mapped to staging names
  once per file, giving the position of every staging column in that file;
* each record is split by an RFC 4180 field pattern (comma separator,
  double-quote quoting, a doubled quote inside quotes is one quote) and its
  values are picked by the positions of its file, so columns match by name.

Every record line of every file gives one row; values are untouched, an
empty field is NULL, and each value takes the type of its staging column.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.lookup import broadcast_if_small
from orderstar.schema import HEADER_MAP, STAGING_COLUMNS, STAGING_NAMES
from orderstar.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# One field of a record, preceded by its separator: a quoted field that ends at a
# field boundary, or an unquoted run without commas. A comma is put in front of
# each record so that every field, the first included, has a separator.
# The possessive quantifier keeps the matcher from recursing once per character of a long field.
FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)'


def header_map_column() -> Column:
    """The display-header to staging-name map as a Spark map literal."""
    pairs = []
    for header, name in HEADER_MAP.items():
        pairs += [F.lit(header), F.lit(name)]
    return F.create_map(*pairs)


def split_record(text: Column) -> Column:
    """Fields of one CSV record as array<string>; empty fields are NULL."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(t)
        return F.nullif(value, F.lit(""))

    return F.transform(tokens, unquote)


def decode(line: Column, utf8: Column) -> Column:
    """Line bytes as text: UTF-8 when the file is valid UTF-8, else Latin-1."""
    return F.when(utf8, line.cast("string")).otherwise(F.decode(line, "ISO-8859-1"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: utf8, records, header fields, mapped names and column positions.

    ``pos_<column>`` is the 1-based position of the staging column in the
    file, 0 when the file lacks it.
    """
    per_file = lines.groupBy("file_name").agg(
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("records"),
    )
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    mapping = header_map_column()
    layout = per_file.join(headers, "file_name", "left").select(
        "file_name", "utf8", "records",
        split_record(decode(F.col("_header"), F.col("utf8"))).alias("header_fields"),
    )
    mapped = F.transform("header_fields", lambda h: F.when(h.isNotNull(), F.try_element_at(mapping, h)))
    layout = layout.withColumn("mapped_names", F.filter(mapped, lambda x: x.isNotNull())) \
        .withColumn("_mapped_all", mapped)
    positions = [F.array_position("_mapped_all", F.lit(name)).cast("int").alias(f"pos_{name}") for name in STAGING_NAMES]
    return layout.select("*", *positions).drop("_mapped_all")


def record_fields(lines: DataFrame) -> DataFrame:
    """Record lines with their raw field values per staging column (strings, NULL when absent).

    ``_record`` is the line as text; ``_misshapen`` tells whether its number of
    fields differs from the header's.

    The per-file layouts (one small row per file) are materialised once and
    broadcast when their size allows, so record lines are never shuffled by
    file and a file holding most of the lines does not land in one task.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    layouts = file_layouts(lines).select(
        "file_name", "utf8", F.size("header_fields").alias("_columns"), *[f"pos_{n}" for n in STAGING_NAMES])
    layouts = broadcast_if_small(layouts.checkpoint(eager=True))
    records = lines.where(F.col("line_no") > 1).join(layouts, "file_name")
    text = decode(F.col("line"), F.col("utf8"))
    with_fields = records.select("file_name", "line_no", text.alias("_record"), "_columns", split_record(text).alias("_fields"), *[f"pos_{n}" for n in STAGING_NAMES])
    values = [
        F.when(F.col(f"pos_{n}") > 0, F.try_element_at("_fields", F.col(f"pos_{n}"))).alias(n)
        for n in STAGING_NAMES
    ]
    misshapen = (F.size("_fields") != F.col("_columns")).alias("_misshapen")
    return with_fields.select("file_name", "line_no", "_record", misshapen, *values)


# Shapes a value must have to count as an integer or a decimal number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EXPONENT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+$"


def typed_value(name: str, kind: str) -> Column:
    """The text in column ``name`` as a value of type ``kind``; NULL when it does not fit, blanks around numbers included."""
    text = F.col(name)
    if kind == "string":
        return text
    shaped = text.rlike(INTEGER_TEXT)
    if kind == "double":
        shaped = shaped | text.rlike(DECIMAL_TEXT) | text.rlike(EXPONENT_TEXT) | (text == "NaN")
    return F.when(shaped, text.try_cast(kind))


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """The staging rows of all record lines, typed as the staging columns."""
    raw = record_fields(lines)
    return raw.select(*[typed_value(n, t).alias(n) for n, t in STAGING_COLUMNS])


def load_report(lines: DataFrame, store, rejects: str = "stg_rejected_values") -> DataFrame:
    """Per file: records, misshapen_records, and the values of all others that fit their column or do not.

    What did not fit is stored as the table ``rejects``: file_name, line_no,
    column_name and value; for a misshapen record column_name is NULL and
    value is the whole record.
    """
    raw = record_fields(lines)
    lost = [F.when(F.col(n).isNotNull() & typed_value(n, t).isNull(), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")))
            for n, t in STAGING_COLUMNS if t != "string"]
    whole = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.col("_record").alias("value")))
    rejected = F.when(F.col("_misshapen"), whole).otherwise(F.filter(F.array(*lost), lambda x: x.isNotNull()))
    stored = store.replace(rejects, raw.select("file_name", "line_no", F.inline(rejected)))
    values = F.size(F.filter(F.array(*STAGING_NAMES), lambda x: x.isNotNull()))
    per_file = raw.groupBy("file_name").agg(
        F.count(F.when(F.col("_misshapen"), 1)).alias("misshapen_records"),
        F.sum(F.when(~F.col("_misshapen"), values)).alias("values"),
    )
    losses = stored.where("column_name is not null").groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_values"))
    none = F.lit(0).cast("bigint")
    lost_values = F.coalesce("rejected_values", none)
    return (
        file_layouts(lines).select("file_name", "records").join(per_file, "file_name", "left").join(losses, "file_name", "left")
        .select(
            "file_name", "records", F.coalesce("misshapen_records", none).alias("misshapen_records"),
            (F.coalesce("values", none) - lost_values).alias("stored_values"), lost_values.alias("rejected_values"),
        )
        .orderBy("file_name")
    )


def ingest_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def load_staging(lines: DataFrame, store, table: str = "stg_supply_chain") -> DataFrame:
    """Parse all extract files and store them as the staging table, replacing it.

    Rows and columns read are logged; the rows are counted on the stored
    table, whose Parquet footers hold the counts, so the records are not
    parsed twice.
    """
    stored = store.replace(table, parse_extract_lines(lines))
    shape = ingest_shape(stored).first()
    log.info("read %s rows and %s columns", shape["rows"], shape["columns"])
    return stored


def inferred_types(lines: DataFrame) -> DataFrame:
    """The type each staging column supports over all records.

    'int' when every non-empty value is an integer within 32-bit range;
    'bigint' when all are integers and some lie outside it; 'double' when
    all are decimal numbers or NaN, not all integers; 'string' otherwise or
    when the column has no non-empty value. Blanks around a number make it
    text.

    Each record is turned into one (column, value) cell per staging column
    inside its task, and the cells are counted per column with partial
    aggregation, so only 53 small groups are shuffled.
    """
    raw = record_fields(lines)
    cells = raw.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(name).alias("v")) for i, name in enumerate(STAGING_NAMES)
    ])))
    v = F.col("v")
    is_int = v.rlike(INTEGER_TEXT)
    is_num = is_int | v.rlike(DECIMAL_TEXT) | v.rlike(EXPONENT_TEXT) | (v == F.lit("NaN"))
    counts = cells.groupBy("position").agg(
        F.count(v).alias("_v"),
        F.count(F.when(~is_int, F.lit(1))).alias("_ni"),
        F.count(F.when(is_int & v.try_cast("int").isNull(), F.lit(1))).alias("_wide"),
        F.count(F.when(~is_num, F.lit(1))).alias("_nn"),
    )
    columns = lines.sparkSession.createDataFrame(
        [(i + 1, name) for i, name in enumerate(STAGING_NAMES)], "position int, column_name string")
    dtype = (
        F.when(F.coalesce(F.col("_v"), F.lit(0)) == 0, F.lit("string"))
        .when((F.col("_ni") == 0) & (F.col("_wide") == 0), F.lit("int"))
        .when(F.col("_ni") == 0, F.lit("bigint"))
        .when(F.col("_nn") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return (
        F.broadcast(columns).join(counts, "position", "left")
        .select("position", "column_name", dtype.alias("data_type"), F.lit(True).alias("nullable"))
        .orderBy("position")
    )


def header_audit(lines: DataFrame) -> DataFrame:
    """Per file: utf8, records, header_columns, unmapped_headers, missing_columns."""
    mapping = header_map_column()
    names = F.array(*[F.lit(n) for n in STAGING_NAMES])
    layouts = file_layouts(lines)
    return layouts.select(
        "file_name", "utf8", "records",
        F.size("header_fields").cast("int").alias("header_columns"),
        F.filter("header_fields", lambda h: h.isNull() | ~F.map_contains_key(mapping, F.coalesce(h, F.lit(""))))
        .alias("unmapped_headers"),
        F.filter(names, lambda n: ~F.array_contains("mapped_names", n)).alias("missing_columns"),
    ).orderBy("file_name")
