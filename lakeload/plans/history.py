"""Table history over a snapshot table: full loads appended with ``load_id`` and ``load_ts``.

There is no transaction log: versions are just the rows of each load. A customer's *image* in
a load is the set of its distinct rows (the twelve customer columns), so reruns that repeat
rows do not count as changes. All comparisons are null-safe.

The diff between versions tags the rows of both sides, finds distinct rows with a group-by on
all columns, derives per-customer flags with partial aggregates and joins them back; no step
gathers one customer's rows into a single group, so a hot customer cannot stall a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload import workspace
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.sources.landing import LandingZone

VERSION_COLUMNS = ["load_id", "load_ts"]
STORED_COLUMNS = [*TARGET_COLUMNS, "load_dt"]
CHANGE_TYPES = ["insert", "delete", "update_preimage", "update_postimage"]


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return LandingZone(spark, source_dir).snapshots()


def as_of_version(snaps: DataFrame, version: int) -> DataFrame:
    """The rows of one load, as stored, without its version columns (pushed to the scan)."""
    return snaps.where(F.col("load_id") == F.lit(version)).select(*STORED_COLUMNS)


def version_at(snaps: DataFrame, ts: dt.datetime | str) -> DataFrame:
    """One-row frame: the greatest ``load_id`` with ``load_ts`` at or before ``ts``."""
    t = F.lit(ts).cast("timestamp")
    return snaps.where(F.col("load_ts") <= t).agg(F.max("load_id").alias("load_id"))


def as_of_time(snaps: DataFrame, ts: dt.datetime | str) -> DataFrame:
    """The load current at ``ts``; empty before the first load."""
    version = F.broadcast(version_at(snaps, ts))
    return snaps.join(version, "load_id", "left_semi").select(*STORED_COLUMNS)


def snapshot_as_of_version(spark: SparkSession, source_dir: str, version: int = 3) -> DataFrame:
    """The customer table as it was at load ``version``."""
    return as_of_version(snapshots(spark, source_dir), version)


def snapshot_as_of_time(spark: SparkSession, source_dir: str, ts: str = "2024-02-20 00:00:00") -> DataFrame:
    """The customer table as it was at time ``ts``."""
    return as_of_time(snapshots(spark, source_dir), ts)


SNAPSHOT_AS_OF_VERSION_SQL = """
SELECT customer_id, customer_name, email, phone, address, city, state, zip_code, country,
       registration_date, is_active, amount, load_dt
FROM customer_snapshots WHERE load_id = 3
"""

SNAPSHOT_AS_OF_TIME_SQL = """
SELECT customer_id, customer_name, email, phone, address, city, state, zip_code, country,
       registration_date, is_active, amount, load_dt
FROM customer_snapshots
WHERE load_id = (SELECT max(load_id) FROM customer_snapshots
                 WHERE load_ts <= TIMESTAMPTZ '2024-02-20 00:00:00+00')
"""


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each load with its time, date, row count and distinct customer count."""
    return snapshots(spark, source_dir).groupBy("load_id").agg(
        F.max("load_ts").alias("load_ts"),
        F.max("load_dt").alias("load_dt"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("customer_id").alias("customers"),
    )


LOAD_HISTORY_SQL = """
SELECT load_id, max(load_ts) AS load_ts, max(load_dt) AS load_dt, count(*) AS rows,
       count(DISTINCT customer_id) AS customers
FROM customer_snapshots GROUP BY load_id
"""


def find_rerun_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) that occur more than once."""
    snaps = snapshots(spark, source_dir)
    return (
        snaps.groupBy(*snaps.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("load_id", "customer_id", "copies")
    )


FIND_RERUN_DUPLICATES_SQL = """
SELECT load_id, customer_id, count(*) AS copies
FROM customer_snapshots
GROUP BY load_id, load_ts, customer_id, customer_name, email, phone, address, city, state,
         zip_code, country, registration_date, is_active, amount, load_dt
HAVING count(*) > 1
"""


# --- change sets ---------------------------------------------------------------------------


def _images(snaps: DataFrame) -> DataFrame:
    return snaps.where(F.col("customer_id").isNotNull()).select("load_id", *TARGET_COLUMNS)


def _tagged_pairs(snaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct image rows per ``(from_load, to_load)`` pair with ``sides``: 1 old, 2 new, 3 both.

    Each snapshot row is routed to the pairs it belongs to (as the old or the new side), so
    all pairs are handled in one pass. The group-by hashes on every column, so even a customer
    holding a large share of all rows is spread over many tasks.
    """
    pairs = pairs.select("from_load", "to_load")
    rows = _images(snaps)
    old = rows.join(pairs, rows.load_id == pairs.from_load).select("from_load", "to_load", *TARGET_COLUMNS, F.lit(1).alias("side"))
    new = rows.join(pairs, rows.load_id == pairs.to_load).select("from_load", "to_load", *TARGET_COLUMNS, F.lit(2).alias("side"))
    return old.unionByName(new).groupBy("from_load", "to_load", *TARGET_COLUMNS).agg(F.bit_or("side").alias("sides"))


def customer_flags(distinct_rows: DataFrame) -> DataFrame:
    """Per pair and customer: which sides it is present on and whether its images differ.

    Both are partial aggregates, so the shuffle carries one row per customer and map task.
    """
    return distinct_rows.groupBy("from_load", "to_load", "customer_id").agg(
        F.bit_or("sides").alias("present"),
        F.max((F.col("sides") != 3).cast("int")).alias("differs"),
    )


def changes_between(snaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Row-level changes for each ``(from_load, to_load)`` pair of ``pairs``.

    Returns ``from_load, to_load``, the twelve columns and ``change_type``. The per-customer
    flags are joined back to the distinct rows with a shuffle join, which adaptive execution
    splits if one customer's partition is skewed.
    """
    distinct_rows = _tagged_pairs(snaps, pairs)
    marked = distinct_rows.join(customer_flags(distinct_rows), ["from_load", "to_load", "customer_id"], "inner")
    only_old = F.col("present") == 1
    only_new = F.col("present") == 2
    changed = (F.col("present") == 3) & (F.col("differs") == 1)
    change = (
        F.when(only_old, F.array(F.lit("delete")))
        .when(only_new, F.array(F.lit("insert")))
        .when(
            changed,
            F.filter(
                F.array(
                    F.when(F.col("sides").bitwiseAND(1) == 1, F.lit("update_preimage")),
                    F.when(F.col("sides").bitwiseAND(2) == 2, F.lit("update_postimage")),
                ),
                lambda x: x.isNotNull(),
            ),
        )
    )
    out = marked.withColumn("change_type", F.explode(change))
    return out.select("from_load", "to_load", *TARGET_COLUMNS, "change_type")


def snapshot_changes_of(snaps: DataFrame, v1: int, v2: int) -> DataFrame:
    pairs = snaps.sparkSession.createDataFrame([(v1, v2)], "from_load bigint, to_load bigint")
    return changes_between(snaps.where(F.col("load_id").isin(v1, v2)), pairs).drop("from_load", "to_load")


def snapshot_changes(spark: SparkSession, source_dir: str, v1: int = 2, v2: int = 4) -> DataFrame:
    """Inserts, deletes and update before/after images between loads ``v1`` and ``v2``."""
    return snapshot_changes_of(snapshots(spark, source_dir), v1, v2)


_IMAGE_COLUMNS_SQL = (
    "customer_id, customer_name, email, phone, address, city, state, zip_code, country, "
    "registration_date, is_active, amount"
)

# Changes between loads 2 and 4 (the defaults of ``snapshot_changes``), stated with set operations.
SNAPSHOT_CHANGES_SQL = f"""
WITH a AS (SELECT DISTINCT {_IMAGE_COLUMNS_SQL} FROM customer_snapshots WHERE load_id = 2 AND customer_id IS NOT NULL),
     b AS (SELECT DISTINCT {_IMAGE_COLUMNS_SQL} FROM customer_snapshots WHERE load_id = 4 AND customer_id IS NOT NULL),
     changed AS (
       SELECT customer_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
       UNION SELECT customer_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT *, 'delete' AS change_type FROM a WHERE customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL SELECT *, 'insert' FROM b WHERE customer_id NOT IN (SELECT customer_id FROM a)
UNION ALL SELECT *, 'update_preimage' FROM a
  WHERE customer_id IN (SELECT customer_id FROM b) AND customer_id IN (SELECT customer_id FROM changed)
UNION ALL SELECT *, 'update_postimage' FROM b
  WHERE customer_id IN (SELECT customer_id FROM a) AND customer_id IN (SELECT customer_id FROM changed)
"""


def consecutive_loads(snaps: DataFrame) -> DataFrame:
    """``(from_load, to_load)`` for each load and the load right before it."""
    loads = snaps.select("load_id").distinct()
    w = Window.orderBy("load_id")
    return loads.select(F.lag("load_id").over(w).alias("from_load"), F.col("load_id").alias("to_load")).where(
        F.col("from_load").isNotNull()
    )


def change_summary_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers inserted, deleted and updated between each load and the one before it."""
    snaps = snapshots(spark, source_dir)
    pairs = consecutive_loads(snaps)
    changes = changes_between(snaps, pairs)
    counts = changes.groupBy("from_load", "to_load").agg(
        F.countDistinct(F.when(F.col("change_type") == "insert", F.col("customer_id"))).alias("inserted"),
        F.countDistinct(F.when(F.col("change_type") == "delete", F.col("customer_id"))).alias("deleted"),
        F.countDistinct(F.when(F.col("change_type").startswith("update"), F.col("customer_id"))).alias("updated"),
    )
    return pairs.join(counts, ["from_load", "to_load"], "left").select(
        "from_load", "to_load", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "deleted", "updated")]
    )


_IMG = _IMAGE_COLUMNS_SQL

# Customers inserted, deleted and updated between each load and the one before it.
CHANGE_SUMMARY_BY_LOAD_SQL = f"""
WITH loads AS (SELECT DISTINCT load_id FROM customer_snapshots),
pairs AS (SELECT lag(load_id) OVER (ORDER BY load_id) AS from_load, load_id AS to_load FROM loads),
img AS (SELECT DISTINCT load_id, {_IMG} FROM customer_snapshots WHERE customer_id IS NOT NULL),
a AS (SELECT p.from_load, p.to_load, {_IMG} FROM pairs p JOIN img ON img.load_id = p.from_load),
b AS (SELECT p.from_load, p.to_load, {_IMG} FROM pairs p JOIN img ON img.load_id = p.to_load),
ka AS (SELECT DISTINCT from_load, to_load, customer_id FROM a),
kb AS (SELECT DISTINCT from_load, to_load, customer_id FROM b),
changed AS (
  SELECT DISTINCT from_load, to_load, customer_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION SELECT DISTINCT from_load, to_load, customer_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
counts AS (
  SELECT p.from_load, p.to_load,
    (SELECT count(*) FROM kb WHERE kb.from_load = p.from_load AND kb.to_load = p.to_load
       AND NOT EXISTS (SELECT 1 FROM ka WHERE ka.from_load = kb.from_load AND ka.to_load = kb.to_load AND ka.customer_id = kb.customer_id)) AS inserted,
    (SELECT count(*) FROM ka WHERE ka.from_load = p.from_load AND ka.to_load = p.to_load
       AND NOT EXISTS (SELECT 1 FROM kb WHERE kb.from_load = ka.from_load AND kb.to_load = ka.to_load AND kb.customer_id = ka.customer_id)) AS deleted,
    (SELECT count(*) FROM changed c WHERE c.from_load = p.from_load AND c.to_load = p.to_load
       AND EXISTS (SELECT 1 FROM ka WHERE ka.from_load = c.from_load AND ka.to_load = c.to_load AND ka.customer_id = c.customer_id)
       AND EXISTS (SELECT 1 FROM kb WHERE kb.from_load = c.from_load AND kb.to_load = c.to_load AND kb.customer_id = c.customer_id)) AS updated
  FROM pairs p WHERE p.from_load IS NOT NULL)
SELECT from_load, to_load, CAST(inserted AS BIGINT) AS inserted, CAST(deleted AS BIGINT) AS deleted,
       CAST(updated AS BIGINT) AS updated
FROM counts
"""

# Runs of consecutive loads in which a customer kept the same image (set of distinct rows).
CUSTOMER_VALIDITY_INTERVALS_SQL = f"""
WITH loads AS (
  SELECT load_id, max(load_ts) AS load_ts, row_number() OVER (ORDER BY load_id) AS seq,
         lead(max(load_ts)) OVER (ORDER BY load_id) AS next_ts
  FROM customer_snapshots GROUP BY load_id),
img AS (SELECT DISTINCT load_id, {_IMG} FROM customer_snapshots WHERE customer_id IS NOT NULL),
sig AS (
  SELECT customer_id, load_id,
         list(row(customer_name, email, phone, address, city, state, zip_code, country, registration_date,
                  is_active, amount) ORDER BY customer_name, email, phone, address, city, state, zip_code, country,
                  registration_date, is_active, amount) AS image
  FROM img GROUP BY customer_id, load_id),
seqd AS (SELECT s.*, l.seq, l.load_ts, l.next_ts FROM sig s JOIN loads l USING (load_id)),
brk AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
                   OR lag(image) OVER w IS DISTINCT FROM image THEN 1 ELSE 0 END AS b
  FROM seqd WINDOW w AS (PARTITION BY customer_id ORDER BY seq)),
runs AS (SELECT *, sum(b) OVER (PARTITION BY customer_id ORDER BY seq) AS run FROM brk),
spans AS (
  SELECT customer_id, run, min(load_id) AS valid_from_load, max(load_id) AS valid_to_load,
         arg_min(load_ts, seq) AS valid_from_ts, arg_max_null(next_ts, seq) AS valid_to_ts
  FROM runs GROUP BY customer_id, run)
SELECT {_IMG}, s.valid_from_load, s.valid_to_load, s.valid_from_ts, s.valid_to_ts, s.valid_to_ts IS NULL AS is_current
FROM spans s JOIN img i USING (customer_id) WHERE i.load_id = s.valid_from_load
"""


def rebuild_snapshot_by_replay(spark: SparkSession, source_dir: str, version: int = 6) -> DataFrame:
    """Replay change sets from the first load up to ``version`` and check against the stored load.

    Each step is distributed; the state is checkpointed in the shared folder after every step
    so lineage stays short however many loads are replayed. Raises ``ValueError`` for a version that
    was never loaded, and ``RuntimeError`` if the result differs from the distinct rows stored for it.
    """
    snaps = snapshots(spark, source_dir)
    keyed = _images(snaps)
    loads = [r.load_id for r in snaps.where(F.col("load_id") <= version).select("load_id").distinct().orderBy("load_id").collect()]
    if version not in loads:
        raise ValueError(f"no load has version {version}")
    state = keyed.where(F.col("load_id") == loads[0]).drop("load_id").distinct()
    for prev, cur in zip(loads, loads[1:]):
        ch = snapshot_changes_of(snaps, prev, cur)
        removed = ch.where(F.col("change_type").isin("delete", "update_preimage")).drop("change_type")
        added = ch.where(F.col("change_type").isin("insert", "update_postimage")).drop("change_type")
        state = workspace.cut_lineage(state.exceptAll(removed.distinct()).unionByName(added).distinct())
    stored = keyed.where(F.col("load_id") == loads[-1]).drop("load_id").distinct()
    diff = state.exceptAll(stored).limit(1).count() + stored.exceptAll(state).limit(1).count()
    if diff:
        raise RuntimeError(f"replayed state differs from stored load {version}")
    return state


def customer_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each customer version, the run of consecutive loads (and times) during which it held.

    Image equality between a load and the one before it comes from the same tagged diff as the
    change sets (no image is ever collected into one row); a window over each customer's
    loads, at most one row per load, numbers the runs.
    """
    snaps = snapshots(spark, source_dir)
    order = Window.orderBy("load_id")
    loads = snaps.groupBy("load_id").agg(F.max("load_ts").alias("load_ts"))
    loads = loads.select("load_id", "load_ts", F.row_number().over(order).alias("seq"), F.lead("load_ts").over(order).alias("next_ts"))
    pairs = consecutive_loads(snaps)
    flags = customer_flags(_tagged_pairs(snaps, pairs))
    # A customer present in load v and in the load before it with the same image continues its run.
    continues = flags.where((F.col("present") == 3) & (F.col("differs") == 0)).select(
        "customer_id", F.col("to_load").alias("load_id"), F.lit(1).alias("cont")
    )
    present = _images(snaps).select("customer_id", "load_id").distinct().join(loads, "load_id", "inner")
    per_load = present.join(continues, ["customer_id", "load_id"], "left")
    w = Window.partitionBy("customer_id").orderBy("seq")
    runs = per_load.withColumn(
        "run", F.sum(F.when(F.col("cont").isNull(), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    spans = runs.groupBy("customer_id", "run").agg(
        F.min("load_id").alias("valid_from_load"),
        F.max("load_id").alias("valid_to_load"),
        F.min_by("load_ts", "seq").alias("valid_from_ts"),
        F.max_by("next_ts", "seq").alias("valid_to_ts"),
    )
    image_rows = _images(snaps).distinct().withColumnRenamed("load_id", "valid_from_load")
    out = spans.join(image_rows, ["customer_id", "valid_from_load"], "inner")
    return out.select(
        *TARGET_COLUMNS,
        "valid_from_load",
        "valid_to_load",
        "valid_from_ts",
        "valid_to_ts",
        F.col("valid_to_ts").isNull().alias("is_current"),
    )
