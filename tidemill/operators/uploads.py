"""Validation, responses and reports for file upload requests.

Requests are processed using file metadata. File contents are only shuffled or copied when an
object is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    octet_length,
    percentile_approx,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tidemill.functions.binding import let
from tidemill.functions.text import translate_term
from tidemill.functions.time import utc_date
from tidemill.operators import sessions
from tidemill.operators.joins import lookup_join
from tidemill.operators.sequences import with_running_columns

OBJECT_PREFIX = "uploads/"
MAX_NAME_BYTES = 255
WRITE_ORDER = ["logged_at", "event_id", "file_no"]

# Server response text: the outcome reported for each file status, and the two request-level errors.
OUTCOMES = {"success": "uploaded", "error": "upload failed", "open_error": "open error"}
NOT_CONNECTED = "WebSocket not connected"
INVALID_FORM = "Invalid form data"

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_PRECISION = 14


def file_list(with_checksums: bool = False) -> Column:
    """Return ``files`` with each content replaced by its ``size``, which is null if the file could not be opened."""
    checksum = ", unhex(sha2(file.content, 256)) AS checksum" if with_checksums else ""
    entry = (
        f"struct(file.file_name AS file_name, length(file.content) AS size{checksum})"
    )
    return expr(f"transform(files, file -> {entry}) AS files")


def get_file_contents(log: DataFrame) -> DataFrame:
    """Return each uploaded file's content by ``event_id`` and ``file_no``. Events are not deduplicated."""
    files = log.filter("kind = 'upload'").selectExpr(
        "event_id", "posexplode(files.content) AS (file_no, content)"
    )
    return files.filter("content IS NOT NULL")


def is_valid_filename(name: Column) -> Column:
    """Check that a name is a legal file name and does not allow path traversal out of the uploads folder."""
    return (
        octet_length(name).between(1, MAX_NAME_BYTES)
        & ~name.isin(".", "..")
        & ~name.rlike(r"[/\x00]")
    )


def with_statuses(requests: DataFrame) -> DataFrame:
    """Add a ``status`` to each :func:`file_list` entry, assuming that writes to the object store succeed."""

    def add_status(file: Column) -> Column:
        has_valid_name = is_valid_filename(file["file_name"])
        status = (
            when(file["size"].isNull(), "open_error")
            .when(has_valid_name, "success")
            .otherwise("error")
        )
        return file.withField("status", status)

    return requests.withColumn("files", transform("files", add_status))


def with_failures(requests: DataFrame, failed_keys: DataFrame) -> DataFrame:
    """Set the status to 'error' for files whose ``object_key`` could not be written to the object store."""
    if failed_keys.isEmpty():
        return requests
    # The collect_list is bounded, because all files of a request originally fit in one row.
    failed_uploads = lookup_join(
        get_upload_attempts(requests), failed_keys, ["object_key"], "left_semi"
    )
    failures_by_request = failed_uploads.groupBy("event_id").agg(
        collect_list("file_no").alias("_failed")
    )

    def mark_if_failed(file: Column, file_no: Column) -> Column:
        return when(
            array_contains("_failed", file_no), file.withField("status", lit("error"))
        ).otherwise(file)

    joined = requests.join(failures_by_request, "event_id", "left")
    return joined.withColumn("files", transform("files", mark_if_failed)).select(
        *requests.columns
    )


def get_upload_attempts(requests: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_statuses` to one row per file. Successful uploads get an ``object_key``."""
    files = requests.selectExpr(
        "event_id", "logged_at", "client_id", "posexplode(files) AS (file_no, _file)"
    )
    object_key = when(
        col("status") == "success", concat(lit(OBJECT_PREFIX), "file_name")
    )
    return (
        files.select("*", "_file.*").drop("_file").withColumn("object_key", object_key)
    )


def build_status_messages(requests: DataFrame) -> DataFrame:
    """Build the status message sent to the client for each file."""
    return get_upload_attempts(requests).select(
        "event_id", "file_no", "client_id", "file_name", "status", "object_key"
    )


def build_responses(requests: DataFrame) -> DataFrame:
    """Build each request's response: an error, or the last outcome per file name. Requires the ``admitted`` column."""

    def build_entry(file: Column, file_no: Column) -> Column:
        name = coalesce(file["file_name"], lit(""))
        outcome = translate_term(file["status"], OUTCOMES)
        return struct(
            name.alias("file_name"), file_no.alias("file_no"), outcome.alias("outcome")
        )

    def keep_last_per_name(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~entry["file_name"].eqNullSafe(
                get(entries, i + 1)["file_name"]
            ),
        )
        return transform(deduplicated, lambda entry: entry.dropFields("file_no"))

    error = when(~col("admitted"), NOT_CONNECTED).when(isnull("files"), INVALID_FORM)
    result = let(sort_array(transform("files", build_entry)), keep_last_per_name)
    return requests.select(
        "event_id",
        "client_id",
        when(error.isNull(), 200).otherwise(400).alias("http_status"),
        error.alias("error"),
        when(error.isNull(), result).alias("result"),
    )


def result_json() -> Column:
    """Serialise a response's ``result`` as a JSON object mapping file name to outcome."""
    return to_json(map_from_entries("result"))


def find_overwrites(log: DataFrame) -> DataFrame:
    """Find objects written more than once, and count how often a client overwrote another's file with different content."""
    admitted = with_statuses(
        sessions.with_admission_status(log, file_list(with_checksums=True)).filter(
            "admitted"
        )
    )
    writes = (
        get_upload_attempts(admitted)
        .filter("status = 'success'")
        .select("object_key", *WRITE_ORDER, "client_id", "checksum")
    )
    file_names = log.selectExpr(
        "logged_at", "event_id", "posexplode(files.file_name) AS (file_no, _name)"
    )
    writes_with_previous = with_running_columns(
        writes,
        ["object_key"],
        WRITE_ORDER,
        previous={"_old": struct("client_id", "checksum")},
        spread_like=file_names.withColumn(
            "object_key", concat(lit(OBJECT_PREFIX), "_name")
        ),
    )
    audit = writes_with_previous.groupBy("object_key").agg(
        count("*").alias("writes"),
        count_distinct("client_id").alias("clients"),
        expr(
            "count_if(_old.client_id != client_id AND _old.checksum != checksum) AS foreign_overwrites"
        ),
        max_by("client_id", struct(*WRITE_ORDER)).alias("last_client_id"),
    )
    return audit.filter("writes > 1")


def daily_traffic(log: DataFrame) -> DataFrame:
    """Aggregate files and bytes per day. Distinct counts and percentiles are estimated with fixed-size sketches."""
    requests = (
        log.filter("kind = 'upload'")
        .select("event_id", "logged_at", "client_id", file_list())
        .distinct()
    )
    files = requests.select("logged_at", "client_id", inline("files")).filter(
        "size IS NOT NULL"
    )

    def estimate_distinct_count(col_name: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        return hll_sketch_estimate(
            hll_sketch_agg(
                when(isnotnull(col_name), xxhash64(col_name)), SKETCH_PRECISION
            )
        )

    daily_stats = files.groupBy(utc_date("logged_at").alias("upload_date")).agg(
        count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"),
        estimate_distinct_count("client_id").alias("clients"),
        estimate_distinct_count("file_name").alias("file_names"),
        percentile_approx(col("size").cast("bigint"), [0.5, 0.99]).alias("_sizes"),
    )
    return daily_stats.withColumns(
        {"p50_bytes": col("_sizes")[0], "p99_bytes": col("_sizes")[1]}
    ).drop("_sizes")
