"""Landing rows of delivered dataset files.

A delivery is a comma-separated file with a header, dropped into a landing folder
such as ``/landing/drop_00042/dataset7.csv``. Downstream code sees it as rows with
``source_file`` (the full path), ``landed_at`` (arrival time of the file) and the
ten data columns. Rows arrive either from a table of landing rows, already in
that shape, or straight from the CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

# Data columns of a delivered file, in file order, with their declared types.
DATA_SCHEMA = StructType(
    [
        StructField("Age", DoubleType()),
        StructField("Height", DoubleType()),
        StructField("Weight", DoubleType()),
        StructField("TotalMoney", DoubleType()),
        StructField("Edu", StringType()),
        StructField("Sex", StringType()),
        StructField("Avgbpm", DoubleType()),
        StructField("Person_ID", StringType()),
        StructField("date", StringType()),
        StructField("Y", DoubleType()),
    ]
)
DATA_COLUMNS = tuple(DATA_SCHEMA.fieldNames())
LANDING_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("landed_at", TimestampType()), *DATA_SCHEMA.fields]
)

# CSV settings that round-trip every value of a delivery: NULL as an empty field,
# an empty text as "", NaN as NaN, spaces at either end kept, commas, quotes and
# line breaks quoted.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
# When reading, an empty field is NULL anyway; a null marker that cannot occur keeps "" apart from it.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}


def read_landing_table(spark: SparkSession, path: str, with_row_key: bool = False) -> DataFrame:
    """Read a table of landing rows (source_file, landed_at and the data columns).

    With ``with_row_key`` a ``_row_key`` column identifies each row by its content
    and, among identical rows, by its number, so seeded draws are the same however
    the rows are stored.
    """
    df = spark.read.parquet(path)
    cols = ["source_file", "landed_at", *DATA_COLUMNS]
    if with_row_key:
        nulls = F.concat(*[F.col(c).isNull().cast("string") for c in cols])
        content = df.select(*cols, F.xxhash64(nulls, *cols).alias("_content"))
        number = F.row_number().over(Window.partitionBy("_content").orderBy("_content"))
        return content.select(*cols, F.xxhash64("_content", number).alias("_row_key"))
    return df.select(*cols)


def read_landing_csv(
    spark: SparkSession, paths: str | list[str], glob: str = "dataset*.csv", multiline: bool = True
) -> DataFrame:
    """Read delivered CSV files directly into landing rows, binding columns by header name.

    All files are read in one scan as raw text columns. Each file's header is
    the row whose values are exactly the declared column names, in any order;
    a file without such a header fails the read, naming the file. Values are
    then taken by name and cast to the declared types; a number that cannot be read
    fails the query and names its file. ``landed_at`` is the file's modification time. Only files named ``dataset<digits>.csv`` are kept.

    Texts may hold quoted line breaks, so each file is read by one task. For very
    large deliveries without them, ``multiline=False`` splits files across tasks;
    the header is recognised by its values wherever the split starts.
    """
    from refinery.functions.landing import is_dataset_file
    from refinery.operators.joins import join_per_group

    width = len(DATA_COLUMNS) + 1
    raw_schema = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    raw = (
        spark.read.format("csv")
        .options(**{**CSV_READ_OPTIONS, "header": "false", "multiLine": str(multiline).lower()})
        .option("pathGlobFilter", glob)
        .schema(raw_schema)
        .load(paths)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.array(*[F.col(f"c{i}") for i in range(width)]).alias("cells"),
        )
        .where(is_dataset_file(F.col("source_file")))
    )
    names = F.array(*[F.lit(c) for c in DATA_COLUMNS])
    head = F.slice("cells", 1, len(DATA_COLUMNS))
    is_header = (
        F.element_at("cells", width).isNull()
        & (F.size(F.array_intersect(head, names)) == len(DATA_COLUMNS))
    )
    headers = raw.where(is_header).groupBy("source_file").agg(F.first(head).alias("header"))
    files = raw.select("source_file").distinct()
    bad = files.join(headers, "source_file", "left_anti").limit(5).collect()
    if bad:
        listed = ", ".join(r["source_file"] for r in bad)
        raise ValueError(f"header does not match the declared columns in: {listed}")
    positions = headers.select(
        "source_file", *[F.array_position("header", c).cast("int").alias(f"_p_{c}") for c in DATA_COLUMNS]
    )
    rows = join_per_group(raw.where(~is_header), positions, "source_file")
    values = []
    for field in DATA_SCHEMA.fields:
        text = F.element_at("cells", F.col(f"_p_{field.name}"))
        if not isinstance(field.dataType, StringType):
            unreadable = F.raise_error(F.concat(F.lit(f"{field.name} is not a number in "), "source_file", F.lit(": "), text))
            number = F.when(F.trim(text) != "", text)
            text = F.when(number.isNotNull(), F.coalesce(number.try_cast(field.dataType), unreadable.cast(field.dataType)))
        values.append(text.alias(field.name))
    return rows.select("source_file", "landed_at", *values)


def write_dataset_csv(df: DataFrame, folder: str, by: str = "t") -> None:
    """Write rows as CSV with a header, one ``<by>=<n>/`` folder per dataset, replacing earlier output."""
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).options(**CSV_OPTIONS).csv(folder)


def read_dataset_csv(spark: SparkSession, folder: str, by: str = "t") -> DataFrame:
    """Read a folder written by :func:`write_dataset_csv` with the declared columns."""
    schema = StructType([*DATA_SCHEMA.fields, StructField(by, IntegerType())])
    return (
        spark.read.format("csv")
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .schema(schema)
        .load(folder)
        .select(*DATA_COLUMNS, by)
    )
