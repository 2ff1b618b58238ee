"""Salting and repartitioning helpers for skewed keys and unevenly sized input files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

ROWS_PER_TASK = 100_000

# Caps the broadcast of skewed keys, at 16 bytes per key. Any key beyond the limit holds at most
# 1 / _MAX_SKEWED_KEYS of the rows and is joined without salting.
_MAX_SKEWED_KEYS = 10_000


def _get_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_hash(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition rows across all cores.

    Use for stages whose cost isn't proportional to input size (parsing, exploding, opening
    files), which adaptive query execution would coalesce into too few tasks.
    """
    return df.repartition(_get_parallelism(df.sparkSession), *cols)


def ensure_min_parallelism(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a batch scan only if it has too few partitions to keep the cluster busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, *cols)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of small files, for which Spark creates one task per few dozen files."""
    return df.coalesce(_get_parallelism(df.sparkSession))


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    counted_in: str | None = None,
) -> DataFrame:
    """Return the hash and required task count of each key with over ``rows_per_task`` rows.

    If ``df`` is already aggregated, ``counted_in`` names its row count column.
    """
    row_count = F.sum(counted_in) if counted_in else count("*")
    return (
        df.groupBy(xxhash64(*keys).alias("_hot_key"))
        .agg(ceil(row_count / rows_per_task).alias("_ways"))
        .filter(col("_ways") > 1)
        .orderBy(desc("_ways"), "_hot_key")
        .limit(_MAX_SKEWED_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys``, salting skewed keys to spread them across tasks.

    Only lookup rows with skewed keys are replicated. The salt is a hash of the row, so it is
    deterministic across task retries. ``hot`` defaults to :func:`find_skewed_keys` of ``df``, and
    ``hint`` is a join hint for the lookup side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join can't keep unmatched lookup rows: {how!r}")
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )
    hot = find_skewed_keys(df, keys) if hot is None else hot
    # More salts than this would replicate lookup rows without reducing skew any further.
    max_salts = 4 * _get_parallelism(df.sparkSession)
    hot = broadcast(hot.withColumn("_ways", least("_ways", lit(max_salts))))
    num_salts = col("_ways")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        annotated = side.withColumn("_hot_key", xxhash64(*keys)).join(
            hot, "_hot_key", "left"
        )
        return annotated.select(*side.columns, salt.alias("_salt"))

    row_salt = when(num_salts.isNull(), 0).otherwise(
        pmod(xxhash64(*df.columns), num_salts)
    )
    all_salts = explode(sequence(lit(0), coalesce(num_salts - 1, lit(0))))
    salted_lookup = add_salt(lookup, all_salts)
    salted_lookup = salted_lookup.hint(hint) if hint else salted_lookup
    return (
        add_salt(df, row_salt).join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
    )


def collect_rows_by_key(
    df: DataFrame, keys: Sequence[str], output_col: str, hot: DataFrame
) -> DataFrame:
    """Group by ``keys`` and collect the other columns into an array of structs in ``output_col``.

    Keys in ``hot``, from :func:`find_skewed_keys`, are salted into one row per required task.
    """
    hashed = df.withColumn("_hot_key", xxhash64(*keys))
    salt = pmod(xxhash64(*df.columns), "_ways").alias("_part")
    values = struct(*(column for column in df.columns if column not in keys))
    grouped = hashed.join(broadcast(hot), "_hot_key", "left").groupBy(*keys, salt)
    return grouped.agg(collect_list(values).alias(output_col)).drop("_part")


def replicate_rows(
    df: DataFrame, count_col: str, keys: Sequence[str], per_task: int = 500
) -> DataFrame:
    """Replicate each row the number of times given in ``count_col``, then drop that column.

    Rows are exploded after the shuffle, in chunks of ``per_task``, so a row with millions of
    copies is expanded across the whole cluster. ``keys`` must uniquely identify each row.
    """
    num_copies = col(count_col)
    offsets = sequence(lit(0), num_copies - 1, lit(per_task))
    chunks = repartition_by_hash(
        df.filter(num_copies > 0).withColumn("_start", explode(offsets)),
        *keys,
        "_start",
    )
    chunk_size = least(num_copies - col("_start"), lit(per_task))
    expanded = chunks.withColumn("_copy", explode(sequence(lit(1), chunk_size)))
    return expanded.drop(count_col, "_start", "_copy")
