"""The landing zone: where senders' customer files arrive, and the tables that describe them.

A landing zone is a directory holding these Parquet tables:

* ``landing_files``: one row per announced file (id, format name, path, drop day, arrival time,
  JSON layout flag, size, declared record count, sender);
* ``csv_lines`` and ``json_lines``: the physical lines of the text files, ``(file_id, line_no,
  line)``;
* ``customer_drops``: the records of the Parquet drops, with their ``file_id``;
* ``customer_snapshots``: full loads appended with ``load_id`` and ``load_ts``;
* ``sender_contacts``: one row per sending system.

Format names are matched case-insensitively (``CSV``, ``Json``), as the loaders always did.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


FORMATS = ("csv", "json", "parquet")


@dataclass
class LandingZone:
    """Typed access to the landing tables under ``root``."""

    spark: SparkSession
    root: str
    only_files: tuple[int, ...] | None = None
    listed: Column | DataFrame | None = None
    _frames: dict = field(default_factory=dict, repr=False)
    #: Schemas of the tables, shared by all views of a zone, so that only files are listed anew for each.
    _schemas: dict = field(default_factory=dict, repr=False)

    def restricted(self, file_ids) -> "LandingZone":
        """The same zone seen through a short list of file ids, pushed to every scan as IN."""
        return LandingZone(self.spark, self.root, tuple(file_ids), _schemas=self._schemas)

    def of_files(self, files: Column | DataFrame) -> "LandingZone":
        """The same zone seen through the files whose ``landing_files`` row meets a condition, or
        whose ``file_id`` is in a DataFrame."""
        return LandingZone(self.spark, self.root, listed=files, _schemas=self._schemas)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            known = self._schemas.get(name)
            reader = self.spark.read if known is None else self.spark.read.schema(known)
            df = reader.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
            self._schemas[name] = df.schema
            if self.only_files is not None and "file_id" in df.columns:
                df = df.where(F.col("file_id").isin(list(self.only_files)))
            if self.listed is not None and name == "landing_files":
                by_id = isinstance(self.listed, DataFrame)
                df = df.join(self.listed, "file_id", "left_semi") if by_id else df.where(self.listed)
            elif self.listed is not None and "file_id" in df.columns:
                df = df.join(self.table("landing_files").select("file_id"), "file_id", "left_semi").select(df.columns)
            self._frames[name] = df
        return self._frames[name]

    def files(self) -> DataFrame:
        """``landing_files`` with ``format``, the lower-cased format name."""
        return self.table("landing_files").withColumn("format", F.lower(F.col("source_system")))

    def files_of(self, fmt: str) -> DataFrame:
        return self.files().where(F.col("format") == F.lit(fmt.lower()))

    def file_columns(self, fmt: str, *cols: str) -> DataFrame:
        """The listed files of one format with the requested columns; Spark picks the join."""
        return self.files_of(fmt).select("file_id", *cols)

    def lines(self, fmt: str, *file_cols: str) -> DataFrame:
        """Physical lines of the landed ``csv`` or ``json`` files, with chosen file columns."""
        lines = self.table(f"{fmt}_lines").select("file_id", "line_no", "line")
        return lines.join(self.file_columns(fmt, *file_cols), "file_id", "inner")

    def drops(self, *file_cols: str) -> DataFrame:
        """Rows of the Parquet drops whose file is listed as Parquet, with chosen file columns."""
        return self.table("customer_drops").join(self.file_columns("parquet", *file_cols), "file_id", "inner")

    def snapshots(self) -> DataFrame:
        return self.table("customer_snapshots")

    def senders(self) -> DataFrame:
        return self.table("sender_contacts")
