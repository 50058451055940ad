"""Writing the report as one UTF-8 text file.

The report holds only aggregated rows (a few lines per group), so its lines are
gathered on the driver and written through the Hadoop file system of the
target path, which works the same for local, HDFS or object-store paths.
Lines are separated by one line feed, with no final line feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_report_text(spark: SparkSession, report: DataFrame, path: str) -> None:
    """Write ``report`` (``line_no, line``) in line order to the file ``path``, replacing it."""
    lines = [r["line"] for r in report.select("line_no", "line").orderBy("line_no").collect()]
    data = "\n".join(lines).encode("utf-8")
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """The text file at ``path`` as ``line_no, line`` (line feeds separate lines)."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")
