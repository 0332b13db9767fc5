"""Authenticator vaults: unlocking, enrolment, key rotation and one-time codes.

No job stores or returns a key or a plaintext secret. Results that need to identify a secret use
its SHA-256 hash.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemill.functions import crypto
from tidemill.operators import codes, enrolments, vaults
from tidemill.sources import datasets
from tidemill.sources.commit_log import Step
from tidemill.sources.folder import escape_glob
from tidemill.sources.keyed_table import AggregateTable
from tidemill.sources.table import Table
from tidemill.sources.vault_store import VaultStore
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.codes import code_window_stream
from tidemill.workspace import spooled, resolve_work_folder

SECOND_RUN_START = datetime(2025, 3, 16, tzinfo=timezone.utc)


def vault_enrolment_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, run_no: int = 1
) -> DataFrame:
    """Append new accounts to their vaults, save the documents in one commit, and return the stored accounts.

    Accounts are added only to vaults that decrypt with their key or are still empty; a new vault gets a fresh
    salt. Existing accounts keep their position and ciphertext. Documents are written to ``vaults``, and
    rejected adds to ``refused_adds`` with a reason. Each ``run_no`` is applied once per work directory, so
    reruns are idempotent; increment it for each new batch of events.
    """
    files = _files(spark, data_dir)
    store = VaultStore(spark, resolve_work_folder(spark, work_dir))
    store.load_once(files)
    saved = store.enrol(files, _read_events(spark, data_dir), Step("enrolment", run_no))
    return store.accounts(files, saved).drop("salt", "encrypted_secret")


def enrol_vaults_incrementally(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    second_run_from: datetime = SECOND_RUN_START,
) -> DataFrame:
    """Enrol accounts in two incremental runs, split at ``second_run_from``, and return the accounts after each.

    The second run preserves every salt and encrypted secret written by the first.
    """
    files = _files(spark, data_dir)
    store = VaultStore(spark, resolve_work_folder(spark, work_dir))
    store.load_once(files)
    in_second_run = col("happened_at") >= second_run_from
    snapshots = []
    for run_no, run_filter in enumerate([~in_second_run, in_second_run], 1):
        saved = store.enrol(
            files,
            _read_events(spark, data_dir).filter(run_filter),
            Step("enrolment", run_no),
        )
        snapshots.append(
            store.accounts(files, saved).select(lit(run_no).alias("run_no"), "*")
        )
    return snapshots[0].union(snapshots[1])


def unlock_vaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's unlock status and the number of secrets that fail to decrypt.

    Vaults store no password verifier, so a key can only be validated by decrypting. A vault with any
    failure is 'locked', and an empty vault is 'unverified'. The other statuses are 'open', 'unreadable'
    and 'no_file'.
    """
    return vaults.unlock(_files(spark, data_dir)).select(
        "vault_id", "status", "account_count", "failed_count"
    )


def decrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decryption status of each stored secret, including the reason for any failure.

    This distinguishes a wrong key, where all of a vault's secrets fail, from a few corrupt secrets.
    """
    accounts = vaults.accounts(vaults.unlock(_files(spark, data_dir)))
    return accounts.select(
        "vault_id",
        "account_no",
        vaults.secret_status().alias("status"),
        _secret_sha256(),
    )


def rotate_keys(files: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Re-encrypt vault files from ``vault_key`` to ``new_key``, updating all documents in one commit."""
    table = Table(
        files.sparkSession,
        f"{resolve_work_folder(files.sparkSession, work_dir)}/vaults",
    )
    table.save(vaults.rotate(files, col("new_key")))
    return table.read()


def ingest_enrolments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse each enrolment URI into an account, and quarantine events with an invalid URI.

    The issuer comes from the URI parameter, falling back to the part of the name before a colon, then 'Unknown'.
    """
    parsed = enrolments.parse(_read_events(spark, data_dir)).withColumn(
        "account_key", enrolments.account_key()
    )
    columns = (
        "event_id",
        "vault_id",
        "status",
        "issuer",
        "account_name",
        "account_key",
        _secret_sha256(),
    )
    report = spooled(parsed.select(*columns))
    rejected = report.filter("status != 'accepted'").selectExpr(
        "event_id", "vault_id", "status AS reason"
    )
    Table(spark, f"{resolve_work_folder(spark, work_dir)}/rejected_enrolments").save(
        rejected
    )
    return report


def read_nested_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten vault documents to one row per encrypted account, and quarantine malformed documents.

    No key is required. Parsing is all-or-nothing per document, so a truncated document yields no
    accounts.
    """
    parsed = vaults.parse(_files(spark, data_dir).select("vault_id", "body"))
    malformed = parsed.filter("body IS NOT NULL AND accounts IS NULL").select(
        "vault_id", "body"
    )
    Table(spark, f"{resolve_work_folder(spark, work_dir)}/unreadable_vaults").save(
        malformed
    )
    columns = (
        "vault_id",
        "account_no",
        "issuer",
        "account_name",
        "salt",
        "encrypted_secret",
    )
    return vaults.accounts(parsed).select(*columns)


def export_vaults(accounts: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Export accounts as JSON Lines, one nested document per vault, then read the files back and summarise them."""
    spark = accounts.sparkSession
    documents = vaults.nest_accounts(accounts)
    export_path = f"{resolve_work_folder(spark, work_dir)}/export-{uuid.uuid4().hex}"
    documents.write.json(export_path)
    return spark.read.json(
        escape_glob(export_path), schema=documents.schema
    ).selectExpr(
        "vault_id",
        "salt",
        "array_size(accounts) AS account_count",
        "accounts.account_name AS account_names",
    )


def vault_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unlocked vault, count reused nonces and accounts that show no code or another account's code."""
    return codes.count_vault_defects(_files(spark, data_dir))


def bulk_time_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TOTP code of every stored account at each of its vault's view events.

    Codes have six digits and are valid for 30 seconds. A secret that is not valid base32 yields null,
    and a vault that cannot be unlocked yields no rows.
    """
    return codes.codes_at_views(
        codes.get_view_events(_read_events(spark, data_dir)), _files(spark, data_dir)
    )


def code_expiry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the authenticator screen at each view event, including accounts added up to that time.

    Each row has the code, its remaining seconds, an urgency level, and labels truncated to the display
    width. Accounts with the same issuer and name all show the code of the last one.
    """
    return codes.render_screens(_read_events(spark, data_dir), _files(spark, data_dir))


def stream_code_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream vault events and maintain one code per account for each time window in which its vault was viewed.

    Late views are counted in their event-time window, and duplicate views are counted once.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    events = datasets.read_stream(spark, data_dir, "vault_events")
    files = _files(spark, data_dir)
    windows = AggregateTable(spark, f"{work_dir}/code_windows", codes.add_up_periods)
    counted_views = Table(spark, f"{work_dir}/counted_views")
    code_window_stream(
        events, files, windows, counted_views, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return windows.read()


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read_repartitioned(spark, data_dir, "vault_files")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "vault_events")


def _secret_sha256() -> Column:
    return crypto.fingerprint(col("secret")).alias("secret_sha256")
