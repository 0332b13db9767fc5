"""Upload server log jobs: request admission, file storage, and session and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import sessions, uploads
from tidemill.sources import datasets, objects
from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.table import Table
from tidemill.sources.upload_store import UploadStore
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.state import registry_stream
from tidemill.streaming.uploads import file_status_stream
from tidemill.workspace import spooled, resolve_work_folder


def upload_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate upload requests, store accepted files, and record each file's status and each request's response.

    A request is rejected unless its client is connected and its form data is valid. A failure to open or
    store one file does not affect the others. Objects are written to ``bucket/uploads``, status messages
    to ``statuses``, and responses with their JSON to ``replies``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    requests = _store_admitted_uploads(spark, data_dir, work_dir)
    response_table = Table(spark, f"{work_dir}/replies")
    response_table.save(
        uploads.build_responses(requests).withColumn(
            "result_json", uploads.result_json()
        )
    )
    return response_table.read().drop("result_json")


def upload_result_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON map of file name to outcome for each accepted request. This is a dry run; nothing is stored."""
    responses = uploads.build_responses(
        _read_requests_with_statuses(spark, data_dir).filter("admitted")
    ).filter("error IS NULL")
    return responses.select(
        "event_id", "client_id", uploads.result_json().alias("result_json")
    )


def object_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the files of admitted uploads and list the objects with their sizes and checksums.

    All clients share one folder, so the latest upload of a file name overwrites earlier ones. Names that
    could allow path traversal are rejected.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    _store_admitted_uploads(spark, data_dir, work_dir)
    return (
        UploadStore(spark, work_dir)
        .inventory()
        .select("object_key", "size_bytes", "sha256", "event_id")
    )


def upload_folder(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Upload every file in a folder to ``bucket/uploads`` and record its status in ``folder_statuses``.

    Open and write failures are isolated per file. Sizes and checksums are computed from the stored objects.
    Each object is replaced in one move and the statuses in one commit, so an interrupted run is safe to retry.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    target_dir = f"{work_dir}/bucket/{uploads.OBJECT_PREFIX}"
    copy_results = spooled(
        objects.copy_objects(objects.list_objects(spark, folder), folder, target_dir)
    )
    stored_objects = objects.describe_objects(
        copy_results.filter("status = 'success'"), target_dir
    )
    report = stored_objects.unionByName(
        copy_results.filter("status != 'success'"), allowMissingColumns=True
    ).selectExpr(
        "object_key AS file_name",
        "if(error IS NULL, status, 'error') AS status",
        f"if(sha256 IS NULL, NULL, '{uploads.OBJECT_PREFIX}' || object_key) AS object_key",
        "size_bytes",
        "sha256",
    )
    status_table = Table(spark, f"{work_dir}/folder_statuses")
    return status_table.read(status_table.save(report))


def session_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the client was connected at the time of each upload.

    Uses the client's latest preceding connect or disconnect event. Connections are not reference-counted and
    never time out.
    """
    return sessions.with_admission_status(_log(spark, data_dir)).select(
        "event_id", "client_id", "admitted", "socket_event_id"
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log from each connect to the client's next socket event, with upload totals per session.

    Open sessions have a null end time. A second connect ends the current session and starts a new one.
    """
    return sessions.build_sessions(_log(spark, data_dir))


def upload_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects written more than once and how often one client overwrote another's file.

    Clients share a namespace, so a cross-client overwrite with different content indicates data loss.
    """
    return uploads.find_overwrites(_log(spark, data_dir))


def approx_upload_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic metrics for object store capacity planning.

    File and byte counts are exact. Distinct clients, distinct file names and the median and 99th percentile
    file sizes are approximate, so each day needs only a few small sketches regardless of data volume.
    """
    return uploads.daily_traffic(_log(spark, data_dir))


def stream_file_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store files from the upload log stream and return a status event for each file.

    Connection state is not checked. Redelivered requests do not produce duplicate statuses, and a
    late-arriving file never overwrites a newer object.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    log = datasets.read_stream(spark, data_dir, "upload_log")
    status_table = Table(spark, f"{work_dir}/statuses")
    file_status_stream(
        log,
        UploadStore(spark, work_dir),
        status_table,
        StreamConfig(f"{work_dir}/progress"),
    ).awaitTermination()
    return status_table.read()


def stream_session_registry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert socket events from the upload log stream into the client connection registry.

    The registry holds each client's latest socket event by event time, regardless of arrival order.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    log = datasets.read_stream(spark, data_dir, "upload_log")
    registry = KeyedTable(spark, f"{work_dir}/registry", ["client_id"], sessions.ORDER)
    registry_stream(
        log, registry, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return registry.read()


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "upload_log")


def _read_requests_with_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.with_statuses(
        sessions.with_admission_status(_log(spark, data_dir), uploads.file_list())
    )


def _store_admitted_uploads(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Store the files of admitted uploads, record each file's status, and return all requests with their statuses."""
    requests = spooled(_read_requests_with_statuses(spark, data_dir))
    contents = uploads.get_file_contents(
        datasets.read_repartitioned(spark, data_dir, "upload_log")
    )
    failed_uploads = UploadStore(spark, work_dir).put(
        uploads.get_upload_attempts(requests.filter("admitted")), contents
    )
    requests = uploads.with_failures(requests, failed_uploads)
    Table(spark, f"{work_dir}/statuses").save(
        uploads.build_status_messages(requests.filter("admitted"))
    )
    return requests
