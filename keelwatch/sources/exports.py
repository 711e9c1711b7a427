"""Lossless, atomically published file exports for users and downstream systems.

Each export is a separate :class:`FileStore` in ``<export_dir>/<name>``, whose latest commit points
to the current files. Republishing under the same name therefore replaces only that export.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelwatch.sources.file_store import FileStore
from keelwatch.sources.files import Folder

ExportFormat = Literal["csv", "parquet", "text"]

LABEL_FILE = "_label.json"

# Quotes are doubled, null is an empty field and an empty string is "". Spark's defaults would
# trim values, escape with backslashes and change the line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def publish(
    df: DataFrame,
    export_dir: str,
    name: str,
    file_format: ExportFormat = "csv",
    partition_by: Sequence[str] = (),
    metadata: Mapping[str, object] | None = None,
    pre_commit_hook: Callable[[str], None] | None = None,
) -> str:
    """Write an export and return its path. Sort order is preserved across the part files.

    ``pre_commit_hook`` receives the path and may add files before the export becomes visible.
    """
    spark = df.sparkSession
    with FileStore(spark, f"{export_dir}/{name}").transaction() as txn:
        path = txn.claim("files")
        options = _CSV_OPTIONS if file_format == "csv" else {}
        df.write.save(path, file_format, partitionBy=list(partition_by), **options)
        if pre_commit_hook:
            pre_commit_hook(path)
        if metadata:
            Folder(spark, path).create_text(
                LABEL_FILE, json.dumps(dict(metadata), indent=1)
            )
    return path


def find_export(spark: SparkSession, export_dir: str, name: str) -> str:
    """Return the path of the latest export published under ``name``."""
    return FileStore(spark, f"{export_dir}/{name}").path_of("files")


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: ExportFormat = "csv",
) -> DataFrame:
    """Read an export directory back with its values unchanged."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if file_format == "csv":
        # With a null marker that matches no value, only unquoted empty fields are read as null.
        reader = reader.options(**_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex)
    return reader.load(path, file_format)
