"""lakeload: load raw customer feeds into clean, queryable catalog tables with Spark.

Every operator takes and returns DataFrames on a caller-supplied SparkSession. Heavy work stays
inside Spark (JVM expressions, shuffles, windows); only schemas, catalog metadata and small
counts ever reach the driver.
"""

from lakeload.functions.conform import (
    TARGET_COLUMNS,
    TARGET_TYPES,
)

__all__ = ["TARGET_COLUMNS", "TARGET_TYPES"]
