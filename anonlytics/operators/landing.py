"""Landing-table hygiene: exact copies, batch summaries, late rows, key conflicts, merges and history.

A landing table keeps every landed row, so the same person appears once per
extraction and a file landed twice appears twice. These operators describe and
settle that, keyed on the person ``id``:

* newest-wins merges use ``row_number() == 1`` per id; Spark plans the rank filter
  as a partial ``WindowGroupLimit`` before the shuffle, so even an id holding a
  large share of rows is cut to one row per input partition before it moves;
* per-batch figures join one aggregated row per batch back to rows, never a
  window over a whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import row_hash
from anonlytics.operators.joins import lookup_join

LANDING_META = ("batch_id", "loaded_ts", "source_file")

# Columns that settle a tie left by the winner order, so a merge is deterministic
# even when tied rows are not exact copies.
TIE_BREAK = ("phone", "firstname", "lastname", "birthday", "gender", "website", "image", "address", "batch_id")


def nulls_last(value: Column, dtype: T.DataType) -> list[Column]:
    """Ascending order of a column with NULL last at every depth; structs compare field by field."""
    if not isinstance(dtype, T.StructType):
        return [value.asc_nulls_last()]
    inner = [c for f in dtype.fields for c in nulls_last(value.getField(f.name), f.dataType)]
    return [value.isNull().asc(), *inner]


def newest_first(schema: T.StructType) -> list[Column]:
    """Winner order for one id: latest extraction, latest load, greatest file, smallest e-mail.

    Remaining ties go to the smallest of the ``TIE_BREAK`` columns that ``schema`` has, NULL last.
    """
    return [
        F.col("extracted_ts").desc(),
        F.col("loaded_ts").desc(),
        F.col("source_file").desc(),
        *[o for c in ("email", *TIE_BREAK) if c in schema.names for o in nulls_last(F.col(c), schema[c].dataType)],
    ]


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row: every column equal, NULL equal to NULL."""
    return df.dropDuplicates()


def merge_by_key(df: DataFrame, keys: tuple[str, ...] = ("id",), order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first row in ``order`` (newest extraction by default)."""
    w = Window.partitionBy(*keys).orderBy(*(order or newest_first(df.schema)))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def batch_runs(df: DataFrame) -> DataFrame:
    """Per batch, its run stamp: the greatest extraction time among its rows."""
    return df.groupBy("batch_id").agg(F.max("extracted_ts").alias("run_ts"))


def late_rows(df: DataFrame) -> DataFrame:
    """Rows extracted before their batch's run stamp, with the lag in whole seconds."""
    runs = batch_runs(df)
    joined = lookup_join(df, runs, "batch_id", how="inner")
    lag = F.floor((F.unix_micros("run_ts") - F.unix_micros("extracted_ts")) / 1_000_000).cast("bigint")
    return joined.where(F.col("extracted_ts") < F.col("run_ts")).select(
        "id", "batch_id", "source_file", "extracted_ts", "run_ts", "loaded_ts", lag.alias("lag_seconds")
    )


def load_latency(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch: rows, median and 95th-percentile seconds from extraction to landing, and the maximum.

    The percentiles are approximate (rank error at most rows / ``accuracy``), so
    each batch needs bounded memory however many rows it lands.
    """
    lag = (F.unix_micros("loaded_ts") - F.unix_micros("extracted_ts")) / 1_000_000
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("__q"), F.max(lag).alias("max_seconds")
    ).select("batch_id", "rows", F.col("__q")[0].alias("p50_seconds"), F.col("__q")[1].alias("p95_seconds"),
             "max_seconds")


def batch_summary(df: DataFrame) -> DataFrame:
    """Per batch: rows, distinct ids, files, repeated rows, run stamp, late rows, load time range.

    Exact copies are collapsed first, keyed by a hash of the whole row plus the
    few columns the figures need, so the shuffle carries small keys rather than
    whole rows; repeated rows are rows minus distinct rows, and every other
    figure is a weighted sum.
    """
    copies = df.groupBy(
        "batch_id", "id", "source_file", "extracted_ts", "loaded_ts", row_hash(df.columns).alias("__row")
    ).agg(F.count(F.lit(1)).alias("__copies"))
    runs = batch_runs(df)
    joined = lookup_join(copies, runs, "batch_id", how="inner")
    c = F.col("__copies")
    return joined.groupBy("batch_id").agg(
        F.sum(c).cast("bigint").alias("rows"),
        F.count_distinct("id").alias("persons"),
        F.count_distinct("source_file").alias("files"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.max("run_ts").alias("run_ts"),
        F.coalesce(F.sum(F.when(F.col("extracted_ts") < F.col("run_ts"), c)), F.lit(0)).cast("bigint").alias("late_rows"),
        F.min("loaded_ts").alias("first_loaded_ts"),
        F.max("loaded_ts").alias("last_loaded_ts"),
    )


def id_conflicts(df: DataFrame, meta: tuple[str, ...] = LANDING_META) -> DataFrame:
    """(id, extracted_ts) pairs carrying two or more distinct contents (all but landing columns).

    Contents are compared through a hash of their JSON form, so only the key, the
    extraction time and a 64-character digest are shuffled.
    """
    content = [c for c in df.columns if c not in meta]
    variants = df.groupBy("id", "extracted_ts", row_hash(content).alias("__content")).agg(
        F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy("id", "extracted_ts")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("__n").cast("bigint").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def _dense_numbers(df: DataFrame, order_col: str, out: str) -> DataFrame:
    """Consecutive 0-based numbers in ``order_col`` order for a table whose ``order_col`` came from
    ``monotonically_increasing_id`` (partition index in the upper bits, row index below).

    Only one count per partition reaches the driver; the offsets go back as a
    broadcast of that same bounded size.
    """
    spark = df.sparkSession
    part = F.shiftright(F.col(order_col), 33)
    counts = sorted((r["p"], r["n"]) for r in df.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], 0
    for p, n in counts:
        offsets.append((p, acc))
        acc += n
    table = spark.createDataFrame(offsets or [(0, 0)], "p long, offset long")
    local = F.col(order_col).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        df.withColumn("__p", part).join(F.broadcast(table), F.col("__p") == F.col("p"))
        .withColumn(out, F.col("offset") + local)
        .drop("__p", "p", "offset")
    )


def person_history(df: DataFrame, work_dir: str, tracked: tuple[str, ...] = ("email", "phone", "address"),
                   partitions: int | None = None) -> DataFrame:
    """Versions of each person's tracked content, with validity intervals.

    Rows of one id are ordered by extraction, load, file and e-mail (then the other
    tracked fields, so equal keys still give one order); identical rows count once.
    A new version starts wherever the tracked content differs from the previous
    row's. ``df`` needs id, extracted_ts, loaded_ts, source_file, email and the
    tracked columns.

    No step gathers all rows of one id: the rows are range-partitioned and sorted
    by the whole ordering key, numbered consecutively across partitions, and each
    row meets its predecessor (and each version its successor) through equi-joins
    on those unique numbers. An id holding a large share of all rows is spread
    over as many tasks as its rows fill. These joins carry a digest in place of the
    tracked columns, which are themselves shuffled twice only: to be ordered, and to join the versions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = ["email"] + [c for c in tracked if c != "email"]
    order = [
        F.col("id").asc(), F.col("extracted_ts").asc(), F.col("loaded_ts").asc(), F.col("source_file").asc(),
        *[o for c in ties for o in nulls_last(F.col(c), df.schema[c].dataType)],
    ]
    # Identical rows end up next to each other, so a repeat starts no version.
    (
        df.select("id", "extracted_ts", "loaded_ts", "source_file", *tracked)
        .repartitionByRange(n, *order).sortWithinPartitions(*order)
        .select("id", "extracted_ts", *tracked, F.monotonically_increasing_id().alias("__gid"),
                F.unhex(F.left(row_hash(list(tracked)), F.lit(32))).alias("__content"))
        .write.mode("overwrite").parquet(f"{work_dir}/ordered")
    )
    ordered = spark.read.parquet(f"{work_dir}/ordered")
    numbered = _dense_numbers(ordered.select("__gid", "id", "extracted_ts", "__content"), "__gid", "rn")
    prev = numbered.select((F.col("rn") + 1).alias("rn"), F.col("id").alias("__pid"), F.col("__content").alias("__pc"))
    new = F.col("__pid").isNull() | (F.col("__pid") != F.col("id")) | (F.col("__content") != F.col("__pc"))
    (
        numbered.join(prev, "rn", "left").where(new).select(F.col("__gid").alias("__row"), "id", "extracted_ts")
        .repartitionByRange(n, "__row").sortWithinPartitions("__row")
        .withColumn("__gid", F.monotonically_increasing_id())
        .write.mode("overwrite").parquet(f"{work_dir}/starts")
    )
    starts = _dense_numbers(spark.read.parquet(f"{work_dir}/starts"), "__gid", "k").drop("__gid")
    first = starts.groupBy("id").agg(F.min("k").alias("__k0"))
    nxt = starts.select((F.col("k") - 1).alias("k"), F.col("id").alias("__nid"), F.col("extracted_ts").alias("__nts"))
    valid_to = F.when(F.col("__nid") == F.col("id"), F.col("__nts"))
    versions = starts.join(first, "id").join(nxt, "k", "left").select(
        F.col("__row").alias("__gid"),
        "id",
        (F.col("k") - F.col("__k0") + 1).cast("int").alias("version"),
        F.col("extracted_ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
    return ordered.select("__gid", *tracked).join(versions, "__gid").select(
        "id", "version", *tracked, "valid_from", "valid_to", "is_current")
