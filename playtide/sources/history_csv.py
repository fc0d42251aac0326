"""Read and write history records as CSV: five raw columns, plus ``date`` after cleaning.

External files are parsed line by line, so a malformed line cannot corrupt the next one
and large files can be split across tasks. Readers return *validated lines*: the record
columns plus ``file_name``, ``has_date``, the validation status in ``verdict`` (``good``,
``header``, ``blank`` or ``bad``) and, for bad lines, the original ``line_text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, from_csv, inline, lit, when
from pyspark.sql.types import StructField, StructType

from playtide.functions.months import parse_month_date
from playtide.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_infinite
from playtide.schemas import CLEANED_RECORD_SCHEMA, RAW_RECORD_SCHEMA
from playtide.sources import storage, versions

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HEADER_PREFIX = "appid,"
_EMPTY_RECORD = "," * (len(CLEANED_RECORD_SCHEMA) - 1)
_RECORDS_FOLDER = "records"
_SCHEMA_FILE = "_SCHEMA"

_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?'
_VALUE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _field_pattern(field: StructField) -> str:
    pattern = _VALUE_PATTERNS.get(field.dataType.simpleString())
    return f'(?:{pattern}|"(?:{pattern})?")?' if pattern else _TEXT_FIELD_PATTERN


def _matches_schema(line: Column, schema: StructType) -> Column:
    """Validate a line by regex, as the CSV parser accepts unclosed quotes and malformed numbers."""
    return line.rlike(rf"\A{','.join(map(_field_pattern, schema))}\z")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate ``(file_name, line_text)`` rows against the declared CSV schema."""
    line = col("line_text")
    is_raw = _matches_schema(line, RAW_RECORD_SCHEMA)
    normalized_line = (
        when(~col("has_date"), concat(line, lit(","))).when(
            _matches_schema(line, CLEANED_RECORD_SCHEMA), line
        )
        # Avoid null here: on null input, Spark 4.1's generated code re-parses the previous line.
        .otherwise(_EMPTY_RECORD)
    )
    record = from_csv(
        normalized_line,
        f"{CLEANED_RECORD_SCHEMA.toDDL()}, misfit string",
        {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    is_valid = (
        col("appid").isNotNull()
        & col("misfit").isNull()
        & ~is_infinite(col("avg_players"))
    )
    line_status = (
        when(is_valid, "good")
        .when(line == "", "blank")
        .when(line.startswith(_HEADER_PREFIX), "header")
        .otherwise("bad")
    )
    return (
        lines.select("file_name", line, (~is_raw).alias("has_date"))
        # A generator parses each line once; a projection would be duplicated by predicate pushdown.
        .select("*", inline(array(record))).select(
            "file_name",
            *CLEANED_RECORD_SCHEMA.names,
            "has_date",
            line_status.alias("verdict"),
            when(line_status == "bad", line).alias("line_text"),
        )
    )


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records with their file name, leaving ``date`` as parsed from the line."""
    return validated_df.filter(col("verdict") == "good").select(
        "file_name", *CLEANED_RECORD_SCHEMA.names
    )


def select_records_with_dates(validated_df: DataFrame) -> DataFrame:
    """Return the valid records, deriving ``date`` from ``month`` for lines with no date field."""
    date = when(col("has_date"), col("date")).otherwise(parse_month_date(col("month")))
    return select_valid_records(validated_df.withColumn("date", date)).drop("file_name")


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the file name and text of each line that is not a valid record, a header or blank."""
    return validated_df.filter(col("verdict") == "bad").select("file_name", "line_text")


def write_csv(records: DataFrame, folder: str) -> DataFrame:
    """Write CSV files with headers and a schema file to a job's output, then read them back."""
    spark = records.sparkSession
    records.write.options(**_CSV_OPTIONS).csv(
        records_path(folder), header=True, lineSep="\n", emptyValue=""
    )
    storage.write_text(spark, f"{folder}/{_SCHEMA_FILE}", records.schema.toDDL())
    return _read_csv_output(spark, folder)


def records_path(folder: str) -> str:
    """Return the path of the CSV files within a job's output folder."""
    return f"{folder}/{_RECORDS_FOLDER}"


def _read_csv_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).csv(
        storage.escape_glob(records_path(folder)),
        schema=storage.read_text(spark, f"{folder}/{_SCHEMA_FILE}"),
        header=True,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw or cleaned CSV file, or a job's current CSV output, as validated lines.

    Job output is known to be well-formed, so it is read in multiline mode, which also
    preserves line breaks inside names.
    """
    storage.require_path(spark, path, "CSV file")
    file_name = lit(path.rstrip("/").rpartition("/")[2]).alias("file_name")
    if not versions.is_versioned(spark, path):
        lines = spark.read.text(storage.escape_glob(path))
        return validate_lines(lines.select(file_name, col("value").alias("line_text")))

    records = _read_csv_output(spark, versions.get_current_version(spark, path))
    has_date = "date" in records.columns
    return records.select(
        file_name,
        *RAW_RECORD_SCHEMA.names,
        col("date") if has_date else lit(None).cast("date").alias("date"),
        lit(has_date).alias("has_date"),
        lit("good").alias("verdict"),
        lit(None).cast("string").alias("line_text"),
    )
