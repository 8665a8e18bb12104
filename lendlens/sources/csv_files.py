"""Write and read RFC 4180 CSV with a lossless round trip.

Null is written as an empty field and an empty string as ``""``. Spark's defaults would trim
whitespace, escape quotes with a backslash and read both kinds of empty field as null.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from lendlens.session import run_in_parallel, create_whole_file_session
from lendlens.sources.folders import Folder, publishing
from lendlens.sources.text_files import NULL_TOKEN

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit the file size: multiline CSV is not splittable, so a single task reads each file.
CSV_WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": "500000"}

# `monotonically_increasing_id` starts each partition at a multiple of this value.
_IDS_PER_TASK = 2**33


def write_csv(
    df: DataFrame, path: str, header: bool = False, replace: bool = False
) -> None:
    """Atomically publish a CSV directory. With ``header``, every file starts with a header row."""
    # With a single column, a null would be written as a blank line, which readers skip.
    null_value = NULL_TOKEN if len(df.columns) == 1 else ""
    writer = df.write.options(**CSV_WRITE_OPTIONS)
    with publishing(df.sparkSession, path, replace) as staging:
        writer.csv(staging, header=header, nullValue=null_value)


def copy_without_header(spark: SparkSession, source: str, path: str) -> None:
    """Publish a copy of `write_csv` output that has headers, dropping each file's first line.

    Copying lines is much cheaper than serializing the records again. Each task streams one whole
    file into one output file, so multiline records stay intact.
    """
    escaped_source = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", source)
    lines = create_whole_file_session(spark).read.text(
        escaped_source, lineSep=_DIALECT["lineSep"]
    )
    data_lines = lines.filter(monotonically_increasing_id() % _IDS_PER_TASK > 0)
    with publishing(spark, path) as staging:
        data_lines.write.option("maxRecordsPerFile", 0).text(
            staging, lineSep=_DIALECT["lineSep"]
        )
        _rename_to_csv(spark, staging)


def _rename_to_csv(spark: SparkSession, path: str) -> None:
    """Rename ``.txt`` files to ``.csv``. Spark's text writer has no file extension option."""
    folder = Folder(spark, path)

    def rename(name: str) -> None:
        folder.child(name).rename_to(folder.child(name.replace(".txt", ".csv")))

    run_in_parallel(spark, rename, [name for name in folder.names() if ".txt" in name])


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read `write_csv` output, failing on any record or header that doesn't match the schema."""
    # Empty fields are always null. A sentinel that matches no value preserves "" as an empty string.
    null_value = NULL_TOKEN if len(schema) == 1 else uuid.uuid4().hex
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, header=header, nullValue=null_value)
