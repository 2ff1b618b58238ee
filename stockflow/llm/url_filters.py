"""Apply URL allowlists and blocklists of any size using sort-merge range joins."""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from stockflow.llm.frames import (
    SortedBounds,
    store,
    get_shuffle_partitions,
    sanitize_text,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32

# Truncate partition boundaries to this length to limit their size. Matching uses full keys.
_MAX_BOUNDARY_CHARACTERS = 200


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column | str) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``, making parent domains key prefixes."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _assign_range_partitions(events: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each point to one ``range`` partition and each interval to all that it overlaps.

    Boundaries are quantiles of ``(key, salt)``, so a skewed key spans several partitions.
    """
    key = substring("key", 1, _MAX_BOUNDARY_CHARACTERS)
    salt = col("salt")
    sample_size = num_partitions * _SAMPLES_PER_RANGE
    sampled_events = events.filter(
        pmod(salt, lit(events.count() // sample_size + 1)) == 0
    )
    sample = sorted(
        sampled_events.select(key.alias("key"), salt).limit(2 * sample_size).collect()
    )
    boundaries = [
        sample[len(sample) * i // num_partitions].asDict()
        for i in range(1, num_partitions)
        if sample
    ]
    bounds = SortedBounds(boundaries, "key string, salt long")

    point_range = bounds.count_leading(
        lambda b: (b.key < key) | ((b.key == key) & (b.salt <= salt))
    )
    first_range = bounds.count_leading(lambda b: b.key < key)
    last_range = bounds.count_leading(lambda b: (b.key < key) | b.key.startswith(key))
    range_ids = when(col("is_point"), array(point_range)).otherwise(
        sequence(first_range, last_range)
    )
    return events.withColumn("range", explode(range_ids))


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each point's enclosing intervals by scanning sorted events with a stack of prefixes."""
    prefixes, values = [], []
    for batch in batches:
        enclosing = []
        columns = (batch[name].to_pylist() for name in ("key", "is_point", "value"))
        for key, is_point, value in zip(*columns):
            while prefixes and not key.startswith(prefixes[-1]):
                prefixes.pop()
                values.pop()
            if is_point:
                enclosing.append(values.copy())
            else:
                prefixes.append(key)
                values.append(value)
        points = batch["point"].filter(batch["is_point"])
        enclosing_array = pa.array(enclosing, pa.list_(batch["value"].type))
        yield pa.record_batch({"point": points, "enclosing": enclosing_array})


def prefix_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Replace each point's key with the values of its ``enclosing`` intervals, outermost first.

    ``intervals`` has a ``value`` and a unique string ``key`` that matches all keys with that
    prefix. ``points`` has a string ``key`` and other columns that uniquely identify its rows. The
    inputs are sorted together and scanned once; neither is broadcast or held in memory.
    """
    point = struct(*points.drop("key").columns).alias("point")
    events = (
        points.select("key", lit(True).alias("is_point"), point)
        .unionByName(
            intervals.withColumn("is_point", lit(False)), allowMissingColumns=True
        )
        .withColumn("salt", xxhash64("key", "point"))
    )
    num_partitions = get_shuffle_partitions(points)
    sorted_events = (
        _assign_range_partitions(events, num_partitions)
        .drop("salt")
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("key", "is_point")
    )
    schema = events.select("point", array("value").alias("enclosing")).schema
    return sorted_events.mapInArrow(_sweep_intervals, schema).select(
        "point.*", "enclosing"
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, adding a ``value`` struct that sorts by precedence."""
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    deduplicated = (
        rules.filter(col("host").isNotNull() & col("verdict").isin("allow", "block"))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    rule = concat("host", "path")
    value = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated.select(
        _reversed_host_key("host").alias("site"), "path", value.alias("value")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's. Precedence is longest host plus path, then
    longest host, then block over allow. Unmatched pages get a null rule and the ``default`` verdict.

    Reversing hosts maps a domain and its subdomains to one key range. The first prefix join finds
    each URL's domains that have rules, and the second matches path rules within those domains.

    A null URL, or one without ``://``, has an empty host and path. Ids may be null or duplicated;
    other columns are ignored. A null rule path is treated as empty, and rules without a host or a
    valid verdict are ignored. URLs and rules are compared in full. Empty input gives empty output.
    """
    if default not in ("allow", "block"):
        raise ValueError(f"the default verdict must be allow or block, got {default!r}")
    rules = store(_normalize_rules(rules))
    urls = pages.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        _ascii_lower(
            regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    sites = rules.select(
        col("site").alias("key"), col("site").alias("value")
    ).distinct()
    site_matches = prefix_join(
        store(urls).withColumn("key", _reversed_host_key("host")), sites
    )
    site_matches = store(
        site_matches.select(*urls.columns, explode_outer("enclosing").alias("site"))
    )

    key = coalesce(concat("site", lit("/"), "path"), lit("")).alias("key")
    matches = prefix_join(
        site_matches.select(*urls.columns, key), rules.select(key, "value")
    )
    best_matches = matches.groupBy(*urls.columns).agg(
        F.max(array_max("enclosing")).alias("best")
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best_matches.select(
        col("id").alias(id_col), "host", "path", "best.rule", verdict
    )
