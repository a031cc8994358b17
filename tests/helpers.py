from pyspark.sql import DataFrame, SparkSession

from tests.golden import GOLDEN


def lines_frame(spark: SparkSession, lines: list[str], source_file: str = "f.log") -> DataFrame:
    """A log_lines-like frame: one file, lines numbered from 1 in the given order."""
    rows = [(source_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def golden_line(gid: str) -> str:
    return next(g[1] for g in GOLDEN if g[0] == gid)
