"""Supported file formats, with reader and writer options for lossless round trips."""

from collections.abc import Mapping

BUILT_IN_FORMATS = ("csv", "json", "parquet")

# Avro needs the spark-avro package on the cluster.
FORMATS = (*BUILT_IN_FORMATS, "avro")

# CSV writer options that job parameters can override.
CSV_SETTINGS = (
    "header",
    "sep",
    "quote",
    "quoteAll",
    "escape",
    "nullValue",
    "emptyValue",
    "dateFormat",
    "timestampFormat",
    "timestampNTZFormat",
    "lineSep",
    "encoding",
    "compression",
)

# By default, Spark truncates timestamps to milliseconds, trims CSV fields and escapes with
# backslashes.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Intended for repetitive text, which compresses well even at the fastest gzip level.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def check_format(fmt: str) -> str:
    """Validate and return ``fmt``, so an unsupported format fails before anything is written."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; choose one of {', '.join(FORMATS)}")
    return fmt


def csv_options(params: Mapping[str, object], prefix: str = "csv") -> dict[str, str]:
    """Extract CSV options from job parameters named ``<prefix>.<setting>``.

    Empty and unrelated parameters are ignored.
    """
    provided = {setting: params.get(f"{prefix}.{setting}") for setting in CSV_SETTINGS}
    return {
        setting: str(value)
        for setting, value in provided.items()
        if value not in (None, "")
    }


def write_options(fmt: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return lossless writer defaults for ``fmt``, overridden by ``options``."""
    defaults = {
        "csv": {**_LOSSLESS_CSV_OPTIONS, **_TIMESTAMP_FORMAT_OPTIONS},
        "json": _TIMESTAMP_FORMAT_OPTIONS,
    }
    return {**defaults.get(fmt, {}), **(options or {})}


def read_options(fmt: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return the reader options for data written with ``options``."""
    # With a null marker that never occurs, an empty field reads as null and "" as an empty string.
    csv_defaults = {
        **_LOSSLESS_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\0null\0",
    }
    return {**(csv_defaults if fmt == "csv" else {}), **(options or {})}
