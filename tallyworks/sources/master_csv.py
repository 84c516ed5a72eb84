"""Read and write CSV exports of master data.

The dialect is UTF-8 with a quoted header and quotes escaped by doubling. An unquoted empty field is
null and a quoted one is an empty string. Fields may contain line breaks, so files are not splittable:
a large export should be delivered as multiple files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    lit,
    nullif,
    regexp_replace,
    replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tallyworks.operators.keys import row_index_in_partition

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Spark always reads unquoted empty fields as null. Setting nullValue to a sentinel stops it from
# also reading quoted empty strings as null.
_NULL_SENTINEL = "\x00null\x00"


def read_master_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export with an explicit schema. A header mismatch or malformed value fails the job.

    Lines may end in LF or CRLF. With CRLF as the separator, the parser would also rewrite line breaks in
    quoted fields, so lines are split on LF and a trailing CR is stripped from the last field before parsing it.
    """
    *leading_fields, last_field = StructType.fromDDL(schema)
    parse_options = {"mode": "FAILFAST", "timestampNTZFormat": TIME_FORMAT}
    dialect = {
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "nullValue": _NULL_SENTINEL,
    }
    reader = spark.read.options(
        header=True, enforceSchema=False, **dialect, **parse_options
    )
    df = reader.csv(
        path, StructType([*leading_fields, StructField(last_field.name, StringType())])
    )
    value = when(
        col(last_field.name) != "\r", regexp_replace(last_field.name, r"\r\z", "")
    )
    if not isinstance(last_field.dataType, StringType):
        value = from_csv(
            nullif(value, lit("")),
            f"value {last_field.dataType.simpleString()}",
            parse_options,
        )["value"]
    return df.withColumn(last_field.name, value)


def _format_csv_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    if isinstance(field.dataType, TimestampNTZType):
        return when(
            value.isNotNull(),
            to_csv(struct(value), {"timestampNTZFormat": TIME_FORMAT}),
        )
    return value.cast("string")


def write_master_csv(df: DataFrame, path: str, line_terminator: str = "\n") -> None:
    """Write one CSV file per partition, in the dialect that ``read_master_csv`` expects.

    Spark's CSV writer quotes the header only if it also quotes nulls, so lines are formatted manually.
    """
    header = ",".join(f'"{name}"' for name in df.columns) + line_terminator
    fields = [coalesce(_format_csv_field(field), lit("")) for field in df.schema]
    header_prefix = when(row_index_in_partition() == 0, header).otherwise("")
    lines_df = df.select(concat(header_prefix, concat_ws(",", *fields)))
    lines_df.write.options(maxRecordsPerFile=0, lineSep=line_terminator).text(path)
