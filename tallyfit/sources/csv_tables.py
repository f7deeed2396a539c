"""Load CSV files whose column names, order and types are not known in advance.

The first non-empty line of each file is its header. Columns are aligned across files by name, and
each column's type is inferred from all of its values in all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    url_decode,
    when,
)

from tallyfit.functions.names import make_unique_names, named, quoted
from tallyfit.functions.parsing import parse_as
from tallyfit.operators.joins import lookup
from tallyfit.operators.ordering import with_running_totals
from tallyfit.runtime import create_local_frame, materialise, measure_size, memoize
from tallyfit.sources.files import HadoopPath
from tallyfit.sources.store import TableStore
from tallyfit.sources.text import LINE_SCHEMA, infer_types

RECORD_KEY = ("file_name", "record_no")
_SPARK_TYPES = {
    "empty": "string",
    "string": "string",
    "integer": "int",
    "double": "double",
}
# Matches a comma and the next field: quoted (inner quotes doubled), or else up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_CELL_SCHEMA = "struct<column_name string, inferred_type string, number_value double, text_value string>"
_COLUMN_METADATA_SCHEMA = "column_name string, stored_name string, inferred_type string"


def load_csv_files(
    spark: SparkSession, csv_files: str, output: str | None = None
) -> DataFrame:
    """Load a directory of CSV files into one typed table, aligning columns by header name.

    Returns ``records``: ``file_name``, a 1-based ``record_no`` and one column per header name. Also
    writes each file's header to ``headers`` and the inferred types to ``columns``. A name that
    collides with another (case-insensitively) gets a trailing underscore. Empty and duplicate
    header names are ignored, as are extra fields; missing, empty and ``NA`` fields become null.
    """
    return _load_into_store(spark, csv_files, output).read("records")


def csv_cells(
    spark: SparkSession, csv_files: str, output: str | None = None
) -> DataFrame:
    """Load as in :func:`load_csv_files`, then unpivot to one row per record and column in its file.

    Each value goes in ``number_value`` or ``text_value``, based on its column's ``inferred_type``.
    """
    store = _load_into_store(spark, csv_files, output)

    def build_cell(name: str, stored_name: str, inferred_type: str) -> Column:
        value, null = named(stored_name), lit(None)
        number, text = (
            (null, value) if _SPARK_TYPES[inferred_type] == "string" else (value, null)
        )
        return struct(lit(name), lit(inferred_type), number.cast("double"), text).cast(
            _CELL_SCHEMA
        )

    cells = array(*(build_cell(*column) for column in store.read("columns").collect()))
    records = store.read("records").select(
        *RECORD_KEY, cells.cast(f"array<{_CELL_SCHEMA}>").alias("cells")
    )
    return (
        lookup(records, measure_size(store.read("headers")), "file_name")
        .select(*RECORD_KEY, "names", inline("cells"))
        .where("array_contains(names, column_name)")
        .drop("names")
    )


def _load_into_store(
    spark: SparkSession, csv_files: str, output: str | None
) -> TableStore:
    store = TableStore.for_job(spark, "csv-files", output, [csv_files])
    get_lines = memoize(lambda: _read_numbered_lines(spark, csv_files))
    names_col = transform("fields", lambda field: trim(_unquote(field))).alias("names")
    headers = store.table(
        "headers",
        lambda: get_lines().where("record_no = 0").select(RECORD_KEY[0], names_col),
    )
    name_rows = headers.select(explode("names")).distinct().collect()
    column_names = sorted(name for (name,) in name_rows if name)
    stored_names = dict(zip(column_names, make_unique_names(column_names, RECORD_KEY)))
    get_raw_records = memoize(
        lambda: _align_columns_by_name(
            get_lines().where("record_no > 0"), headers, stored_names
        )
    )

    def infer_schema() -> DataFrame:
        type_rows = (
            infer_types(get_raw_records().drop(*RECORD_KEY)).collect()
            if column_names
            else []
        )
        types = {row.column_name: row.inferred_type for row in type_rows}
        metadata_rows = [
            (name, stored_name, types[stored_name])
            for name, stored_name in stored_names.items()
        ]
        return create_local_frame(spark, metadata_rows, _COLUMN_METADATA_SCHEMA)

    typed_cols = [
        parse_as(quoted(stored_name), _SPARK_TYPES[inferred_type]).alias(stored_name)
        for _, stored_name, inferred_type in sorted(
            store.table("columns", infer_schema).collect()
        )
    ]
    store.table("records", lambda: get_raw_records().select(*RECORD_KEY, *typed_cols))
    return store


def _read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw ``fields`` of each non-empty line, numbered from 0 within its file.

    Avoids shuffling the lines: they are counted per file split, and only the counts are summed.
    """
    lines = materialise(
        spark.read.schema(LINE_SCHEMA)
        .text(input_dir, recursiveFileLookup=True)
        .where("raw_line != ''")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            "raw_line",
        )
    ).frame
    split_counts = lines.groupBy("file", "split").agg(
        count("*").alias("lines"), F.max("line").alias("last_line")
    )
    # Identify each file by its path relative to the input directory.
    prefix_pattern = (
        rf"^[^/]*(//[^/]*)?(/[^/]+){{0,{HadoopPath(spark, input_dir).depth()}}}/"
    )
    relative_path = replace(
        regexp_replace("file", prefix_pattern, ""), lit("+"), lit("%2B")
    )
    running_totals = with_running_totals(split_counts, ["file"], ["split"], ["lines"])
    running_totals = materialise(
        running_totals.withColumn("file_name", url_decode(relative_path))
    )
    return lookup(lines, running_totals, ["file", "split"]).select(
        "file_name",
        expr("lines_upto - 1 - (last_line - line) AS record_no"),
        regexp_extract_all(concat(lit(","), "raw_line"), lit(_FIELD_PATTERN)).alias(
            "fields"
        ),
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def _align_columns_by_name(
    records: DataFrame, headers: DataFrame, stored_names: dict[str, str]
) -> DataFrame:
    """Extract one string column per header name, using its position in each file's header."""
    positions = array(*(array_position("names", name) - 1 for name in stored_names))
    positions_df = headers.select(
        "file_name", positions.cast("array<int>").alias("places")
    )

    def extract_field(index: int) -> Column:
        field = get("fields", col("places")[index])
        return when(~field.isin("", "NA", '""', '"NA"'), _unquote(field))

    string_cols = [
        extract_field(index).alias(name)
        for index, name in enumerate(stored_names.values())
    ]
    return lookup(records, measure_size(positions_df), "file_name").select(
        *RECORD_KEY, *string_cols
    )
