"""Strict readers for incoming JSON Lines and CSV files.

Spark's built-in readers are too permissive for ingestion: they accept trailing text after a JSON
object, stray quotes in CSV and more. These readers parse each line independently against a declared
schema. A line that is not exactly one well-formed record is returned unchanged in ``bad_record``.

The schema's first column is the record id and must be a 64-bit integer. Input columns other than
``raw_line``, such as the file name, are passed through.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from threshmill.functions.common import bind
from threshmill.scratch import new_scratch_dir

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Captures the text before the next JSON number with a fraction or exponent, then the number itself.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
_CSV_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files at `path` as ``raw_line`` and ``file_name`` columns."""
    lines = spark.read.text(path).select("value", "_metadata.file_path")
    return lines.toDF("raw_line", "file_name")


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank ``raw_line`` as a JSON record, ignoring fields not in the schema."""
    id_col = schema.names[0]
    string_fields = [StructField(name, StringType()) for name in schema.names[1:]]
    raw_schema = StructType([StructField(id_col, VariantType()), *string_fields])
    envelope_schema = (
        StructType().add("objects", ArrayType(raw_schema)).add("error", StringType())
    )
    line = col("raw_line")

    # The parser stops after one value, so wrap the line in an array between two sentinels that it
    # cannot contain. They end up first and third only if the line is exactly one object.
    sentinel = xxhash64(line).cast("string")
    sentinel_json = concat(lit(f'{{"{id_col}":'), sentinel, lit("}"))
    # The parser would round decimals, so escape them as sentinel-delimited strings.
    replacement = concat(lit('$1"<'), sentinel, lit(":$2:"), sentinel, lit('>"'))
    escaped_line = regexp_replace(line, lit(_NEXT_DECIMAL_PATTERN), replacement)
    envelope = concat(
        lit('{"objects":['),
        concat_ws(",", sentinel_json, escaped_line, sentinel_json),
        lit("]}"),
    )

    def parse_field(raw_record: Column, field: StructField) -> Column:
        value = raw_record[field.name]
        for prefix, suffix in [('"<', ":"), (":", '>"'), ("<", ":"), (":", ">")]:
            value = replace(value, concat(lit(prefix), sentinel, lit(suffix)))
        if isinstance(field.dataType, AtomicType):
            return value.try_cast(field.dataType)
        return from_json(value, field.dataType)

    def build_record(parsed: Column) -> Column:
        leading, raw_record, trailing = (get(parsed.objects, i) for i in range(3))
        well_formed = (
            parsed.error.isNull()
            & (leading[id_col].try_cast("string") == sentinel)
            & (trailing[id_col].try_cast("string") == sentinel)
            & (schema_of_variant(raw_record[id_col]) == "BIGINT")
            & ~line.contains("\n")
            & ~line.contains("\r")
        )
        values = [parse_field(raw_record, field) for field in schema.fields[1:]]
        for value, field in zip(values, schema.fields[1:]):
            if field.dataType != StringType():
                well_formed &= value.isNotNull() | raw_record[field.name].isNull()
        return when(
            well_formed,
            _to_named_struct([raw_record[id_col].cast("long"), *values], schema),
        )

    return _flatten_records(
        lines,
        bind(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), build_record),
    )


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank, non-header ``raw_line`` as a CSV record. Empty fields become null."""
    line = col("raw_line")
    line_pattern = (
        rf'\A(?:[+-]?\d++|"[+-]?\d++")(?:,{_CSV_FIELD_PATTERN}){{{len(schema) - 1}}}\z'
    )

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unquoted).otherwise(field),
        )

    def build_record(fields: Column) -> Column:
        values = [
            get(fields, i).try_cast(column.dataType) for i, column in enumerate(schema)
        ]
        well_formed = line.rlike(line_pattern)
        for i, value in enumerate(values):
            well_formed &= value.isNotNull() | get(fields, i).isNull()
        return when(well_formed, _to_named_struct(values, schema))

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    data_lines = lines.where(line != ",".join(schema.names))
    return _flatten_records(data_lines, bind(transform(fields, unquote), build_record))


PARSERS: dict[str, Callable[[DataFrame, StructType], DataFrame]] = {
    "jsonl": parse_json_lines,
    "csv": parse_csv_lines,
}


def parse_mixed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``raw_line`` according to its ``fmt``. Unknown formats go to ``bad_record``."""
    unknown_format_lines = lines.where(~col("fmt").isin(*PARSERS).eqNullSafe(True))
    records = unknown_format_lines.withColumnRenamed("raw_line", "bad_record")
    for fmt, parse in PARSERS.items():
        parsed = parse(lines.where(col("fmt") == fmt), schema)
        records = parsed.unionByName(records, allowMissingColumns=True)
    return records.drop("fmt")


def read_records(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    with_file_name: bool = False,
) -> DataFrame:
    """Read and parse the ``jsonl`` or ``csv`` files at `path`."""
    lines = read_lines(spark, path)
    return PARSERS[fmt](lines if with_file_name else lines.drop("file_name"), schema)


def read_archived(archive: DataFrame, fmt: str, schema: StructType) -> DataFrame:
    """Restore archived lines (``fmt``, ``raw_line``) to files and read them as regular input."""
    spark = archive.sparkSession
    lines = archive.where(col("fmt") == fmt).select("raw_line")
    # Lines with a line break or a leading byte order mark do not round-trip through a text file.
    can_round_trip = ~col("raw_line").rlike(r"[\r\n]|\A\x{FEFF}")
    scratch_dir = new_scratch_dir(spark, fmt)
    lines.where(can_round_trip).write.text(scratch_dir.path)
    scratch_dir.remove_at_exit()
    restored = read_records(spark, scratch_dir.path, fmt, schema)
    return restored.union(PARSERS[fmt](lines.where(~can_round_trip), schema))


def _flatten_records(lines: DataFrame, record: Column) -> DataFrame:
    parsed = lines.where(trim("raw_line") != "").withColumn("record", record)
    bad_record = when(col("record").isNull(), col("raw_line"))
    passthrough_cols = lines.drop("raw_line").columns
    return parsed.select("record.*", bad_record.alias("bad_record"), *passthrough_cols)


def _to_named_struct(values: list[Column], schema: StructType) -> Column:
    return struct(*(value.alias(name) for value, name in zip(values, schema.names)))
