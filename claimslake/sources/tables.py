"""Layout of a lake on a shared file system, and its table writers.

Bronze tables are append-only Parquet folders written by stream sinks
(their commit log makes every micro-batch land exactly once).  Silver and
quarantine tables that are replaced are kept as numbered snapshots: a new
snapshot is written next to the current one and becomes current when
complete, because a Parquet folder cannot be overwritten while it is read.
Upserted silver tables are split into key-hash buckets, each versioned on
its own, so a batch rewrites only the buckets its keys fall in.
Per-batch quarantine rows go to one folder per batch id, which a replayed
batch overwrites instead of duplicating.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "ops")
_SNAPSHOT = "snapshot="
_VERSION = "v="
_BUCKETS = "_buckets="
_WHOLE = "_whole="  # marks a version that replaces all buckets
BUCKET = "bucket"
# Landing folder of each file feed, relative to the lake root.
LANDING_DIRS = {
    "claims_batch": "landing/claims/batch",
    "claims_stream": "landing/claims/stream",
    "providers": "landing/providers",
    "diagnosis_ref": "landing/reference",
}


@dataclass(frozen=True)
class Lake:
    """Paths of one lake below ``root`` (a shared, cluster-wide folder).

    File lineage (``_source_file``) is recorded relative to ``root``, so a
    file landed at ``<root>/landing/providers/p1.json`` is
    ``landing/providers/p1.json``.
    """

    root: str

    def landing(self, feed: str) -> str:
        return f"{self.root}/{LANDING_DIRS.get(feed, 'landing/' + feed)}"

    @property
    def landing_root(self) -> str:
        return self.root

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    def silver(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}_invalid"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    fs, p, jvm = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(_SNAPSHOT) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(_SNAPSHOT):]))
    return sorted(out)


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete snapshot of ``table``, or None."""
    snaps = _snapshots(spark, table)
    return f"{table}/{_SNAPSHOT}{snaps[-1]:08d}" if snaps else None


def read_snapshot(spark: SparkSession, table: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The current contents of ``table``, or None before the first write.

    For a bucketed table, ``buckets`` restricts the read to those buckets
    (None reads all of them).
    """
    versions = bucket_versions(spark, table)
    if versions:
        wanted = versions if buckets is None else {b: versions[b] for b in buckets if b in versions}
        if not wanted:
            return spark.read.parquet(next(iter(versions.values()))).limit(0)
        return spark.read.parquet(*wanted.values())
    path = current_snapshot(spark, table)
    return spark.read.parquet(path) if path else None


def bucket_of(key: Column, buckets: int) -> Column:
    """The key-hash bucket of a key, from 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Bucket number to the folder of its newest complete version."""
    fs, p, jvm = _fs(spark, table)
    if not fs.exists(p):
        return {}
    Path = jvm.org.apache.hadoop.fs.Path
    versions = [st.getPath() for st in fs.listStatus(p)
                if st.getPath().getName().startswith(_VERSION) and fs.exists(Path(st.getPath(), "_SUCCESS"))]
    current: dict[int, str] = {}
    for version in sorted(versions, key=lambda v: int(v.getName()[len(_VERSION):])):
        if fs.exists(Path(p, _WHOLE + version.getName()[len(_VERSION):])):
            current = {}
        for st in fs.listStatus(version):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{BUCKET}="):
                current[int(name[len(BUCKET) + 1:])] = st.getPath().toString()
    return current


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """The number of key-hash buckets ``table`` was created with, if any."""
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(_BUCKETS):
            return int(name[len(_BUCKETS):])
    return None


def publish_buckets(df: DataFrame, table: str, buckets: int, whole: bool = False, together: bool = False) -> str:
    """Write the rows of ``df`` (with a ``bucket`` column) as the next version
    of each bucket they fall in; other buckets keep their current version, or
    become empty if ``df`` is the ``whole`` table.  Rows of a bucket that are
    ``together`` already, in few partitions, are written where they are.

    The table records its bucket count on the first write, and a write with
    another count is refused, so a key never lives in two buckets.  A
    version becomes visible only when complete, so a failed write leaves
    every bucket as it was.
    """
    spark = df.sparkSession
    known = bucket_count(spark, table)
    if known is not None and known != buckets:
        raise ValueError(f"{table} has {known} buckets, not {buckets}")
    fs, p, jvm = _fs(spark, table)
    if known is None:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{table}/{_BUCKETS}{buckets}"))
    numbers = [int(st.getPath().getName()[len(_VERSION):]) for st in fs.listStatus(p)
               if st.getPath().getName().startswith(_VERSION)] if fs.exists(p) else []
    path = f"{table}/{_VERSION}{(max(numbers) + 1 if numbers else 1):08d}"
    if whole:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{table}/{_WHOLE}{path[-8:]}"))
    # Adaptive execution splits a large bucket over as many tasks as its size asks for.
    (df if together else df.hint("rebalance", BUCKET)).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    if (whole or not numbers) and not [st for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)) if st.isDirectory()]:
        # a table without rows: keep the shape so that readers find the columns
        df.drop(BUCKET).write.mode("overwrite").parquet(f"{path}/{BUCKET}=0")
    return path


def publish_snapshot(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its path.

    Readers keep seeing the previous snapshot until this one is complete.
    """
    spark = df.sparkSession
    snaps = _snapshots(spark, table)
    path = f"{table}/{_SNAPSHOT}{(snaps[-1] + 1 if snaps else 1):08d}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one stream batch's rows to its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id:010d}")


def batch_partition_exists(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether the folder of ``batch_id`` was completely written."""
    fs, p, jvm = _fs(spark, f"{table}/batch={batch_id:010d}/_SUCCESS")
    return bool(fs.exists(p))


def completed_batches(spark: SparkSession, table: str) -> list[int]:
    """The ids of the batches whose folders were completely written, ascending."""
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    ids = [int(name[len("batch="):]) for name in names if name.startswith("batch=")]
    return sorted(b for b in ids if batch_partition_exists(spark, table, b))


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All batch folders of a per-batch table, or None when there is none."""
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p) or not [s for s in fs.listStatus(p) if s.getPath().getName().startswith("batch=")]:
        return None
    return spark.read.parquet(table).drop("batch")


def read_bronze(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """A stream-written bronze table, or None before its first run.

    With ``schema`` a table that no file has reached yet reads as empty.
    """
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(table)


def create_namespaces(spark: SparkSession, lake: Lake) -> None:
    """Declare the lake's layers as databases of the session catalog."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{lake.root}/catalog/{layer}'")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def register_buckets(spark: SparkSession, name: str, table: str, schema: StructType) -> None:
    """Point partitioned catalog table ``name`` at the newest version of each bucket.

    A claim lives in one bucket, so a reader never meets two versions of it
    while the buckets move on one by one.  Buckets that ``table`` lacks, for
    instance those of another lake, leave the catalog.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_column_list(schema)}, {BUCKET} INT) USING parquet "
              f"PARTITIONED BY ({BUCKET}) LOCATION '{table}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{table}'")
    versions = bucket_versions(spark, table)
    known = {int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    gone = ", ".join(f"PARTITION ({BUCKET} = {b})" for b in sorted(known - versions.keys()))
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP {gone}")
    new = " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION '{path}'" for b, path in versions.items() if b not in known)
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {new}")
    for b in known & versions.keys():
        spark.sql(f"ALTER TABLE {name} PARTITION ({BUCKET} = {b}) SET LOCATION '{versions[b]}'")
    spark.sql(f"REFRESH TABLE {name}")


def _column_list(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table or view ``schema.name``: its column types in order, and its rows."""
    def described(name: str) -> DataFrame:
        df = spark.table(name)
        types = F.array(*[F.lit(f"{column} {kind}") for column, kind in df.dtypes])
        schema, short = name.split(".")
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(schema).alias("schema_name"), F.lit(short).alias("object_name"), types.alias("column_types"), "row_count")
    return reduce(DataFrame.unionByName, map(described, names))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table or view, for instance ``bronze.providers``."""
    return spark.table(name)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to an append-only Parquet table (a bronze snapshot)."""
    df.write.mode("append").parquet(path)


def write_quarantine(rejected: DataFrame, table: str, audit_ts: Column, batch_id: int | None = None) -> None:
    """Store rejected rows with their ``errors`` and the audit time.

    With ``batch_id`` the rows go to that batch's folder (a replay replaces
    them); without it they replace the whole quarantine as a new snapshot.
    """
    stamped = rejected.withColumn("audit_ts", audit_ts)
    if batch_id is None:
        publish_snapshot(stamped, table)
    else:
        write_batch_partition(stamped, table, batch_id)


def create_tables(spark: SparkSession, lake: Lake, schemas: dict[str, StructType]) -> None:
    """Idempotently declare the layers and typed Parquet tables, named ``layer.feed``.

    Each table is empty until its first refresh; declaring it again, also from
    a later session, changes nothing.
    """
    create_namespaces(spark, lake)
    for name, schema in schemas.items():
        layer, feed = name.split(".")
        place = lake.bronze(feed) if layer == "bronze" else f"{lake.root}/catalog/{layer}/{feed}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_column_list(schema)}) USING parquet LOCATION '{place}'")


def register_views(frames: dict[str, DataFrame]) -> None:
    """Name DataFrames (staging results, gold queries) for SQL users."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
