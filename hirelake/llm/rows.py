"""Keys for the rows of tables whose own ids may repeat or be missing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import written

# More rows than one file holds.
ROWS_OF_A_FILE = 2**40


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(row, document): each row with a key that it has again when the same files
    are read once more. Rows that do not come straight from files are written
    first."""
    file = F.xxhash64("_metadata.file_path").alias("file")
    row = F.struct(file, F.col("_metadata.row_index").alias("row_index")).alias("row")
    document = F.struct(*docs.columns).alias("document")
    try:
        return docs.select(row, document)
    except AnalysisException:
        return written(docs, "documents").select(row, document)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """(number, document): as keyed_rows, with one integer as the key."""
    keyed = keyed_rows(docs)
    # One row for each file, a list that Spark plans its scans with anyway.
    files = keyed.select("row.file").distinct()
    files = written(files.withColumn("place", F.row_number().over(Window.orderBy("file")).cast("long")), "files")
    number = F.col("place") * ROWS_OF_A_FILE + F.col("row.row_index")
    return keyed.join(files, F.col("row.file") == files["file"]).select(number.alias("number"), "document")
