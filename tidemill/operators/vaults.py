"""Operators for vault documents, which hold a salt and a list of accounts with encrypted secrets.

Each vault is a single row, so parsing, unlocking and re-encrypting need no shuffle. The columns ``secret``,
``secrets`` and ``vault_key`` are for use within a job and must never be written to storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    forall,
    format_string,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    unbase64,
    when,
    zip_with,
)

from tidemill.functions import crypto
from tidemill.functions.binding import let, evaluate_once
from tidemill.functions.strict_json import parse_object
from tidemill.operators.enrolments import ORDER
from tidemill.operators.joins import lookup_join
from tidemill.operators.sequences import with_slice
from tidemill.workspace import spooled, get_task_count

# Schema of a vault document. The salt and the secrets are base64-encoded.
DOCUMENT_SCHEMA = "salt string, accounts array<struct<issuer: string, account_name: string, encrypted_secret: string>>"

_DOCUMENT_TEMPLATE = '{\n  "salt": %s,\n  "accounts": [\n    %s\n  ]\n}'
_ACCOUNT_SEPARATOR = ",\n    "

# Vaults with these statuses accept new accounts, provided that the key length is valid.
WRITABLE_STATUSES = ("open", "unverified", "no_file")

# A document is held in a single column value, so a larger one could not be read back.
MAX_DOCUMENT_BYTES = 1 << 30


def parse(files: DataFrame, needs_salt: bool = True) -> DataFrame:
    """Parse each ``body`` into ``salt``, ``salt_text`` and ``accounts``. All three are null if it is unreadable.

    The salt is only needed to derive the key. If ``needs_salt`` is false, an invalid salt just leaves ``salt`` null.
    """

    def decode_account(entry: Column) -> Column:
        return _account_struct(
            _or_empty(entry["issuer"]),
            _or_empty(entry["account_name"]),
            _decode_base64(entry["encrypted_secret"]),
        )

    def decode_document(document: Column) -> Column:
        account_array = coalesce(document["accounts"], array())
        salt = document["salt"]
        is_salt_valid = crypto.is_base64(_or_empty(document["salt"]))
        is_readable = forall(
            account_array["encrypted_secret"],
            lambda text: crypto.is_base64(_or_empty(text)),
        )
        is_readable &= document.isNotNull() & (is_salt_valid | lit(not needs_salt))
        content = struct(
            when(is_salt_valid, _decode_base64(salt)).alias("salt"),
            _or_empty(salt).alias("salt_text"),
            transform(account_array, decode_account).alias("accounts"),
        )
        return when(is_readable, content)

    content = evaluate_once(
        let(parse_object(col("body"), DOCUMENT_SCHEMA), decode_document)
    )
    return files.withColumn("_content", content).select(*files.columns, "_content.*")


def with_derived_keys(files: DataFrame) -> DataFrame:
    """Replace each vault's ``password`` with a ``vault_key`` derived from the password and the document's salt.

    A key is derived once per distinct (password, salt) pair, and is null if either is null. ``files`` is read twice.
    """
    join_keys = ["_password", "salt"]
    parsed = parse(files).withColumn("_password", col("password").cast("binary"))
    kdf_inputs = (
        parsed.select(*join_keys)
        .distinct()
        .repartition(get_task_count(files.sparkSession))
    )
    derived_keys = kdf_inputs.withColumn(
        "_key", crypto.derive_key(col("_password"), col("salt"))
    )
    return (
        lookup_join(parsed, derived_keys, join_keys)
        .select(*files.columns, col("_key").alias("vault_key"))
        .drop("password")
    )


def unlock(files: DataFrame, needs_salt: bool = True) -> DataFrame:
    """Parse each vault and decrypt its secrets with its ``vault_key``. Any failure marks the whole vault as locked.

    Adds ``secrets`` (null where decryption failed), ``account_count``, ``failed_count``, ``writable`` and a
    ``status``: 'no_file', 'unreadable', 'unverified' (no secrets to verify the key against), 'locked' or 'open'.
    """
    secrets = transform(
        "accounts",
        lambda account: crypto.unseal(account["encrypted_secret"], col("vault_key")),
    )
    with_counts = (
        parse(files, needs_salt)
        .withColumn("secrets", evaluate_once(secrets))
        .selectExpr(
            "*",
            "array_size(accounts) AS account_count",
            "array_size(filter(secrets, secret -> secret IS NULL)) AS failed_count",
        )
    )
    status_sql = """CASE WHEN body IS NULL THEN 'no_file'
                     WHEN accounts IS NULL THEN 'unreadable'
                     WHEN account_count = 0 THEN 'unverified'
                     WHEN failed_count > 0 THEN 'locked'
                     ELSE 'open' END"""
    is_writable = col("status").isin(*WRITABLE_STATUSES) & crypto.is_valid_key(
        col("vault_key")
    )
    return with_counts.withColumn("status", expr(status_sql)).withColumn(
        "writable", is_writable
    )


def accounts(vaults: DataFrame) -> DataFrame:
    """Explode vaults to one row per account, with a 0-based ``account_no`` and, for unlocked vaults, its ``secret``."""
    account_array = col("accounts")
    if "secrets" in vaults.columns:
        account_array = zip_with(
            account_array,
            "secrets",
            lambda account, secret: account.withField("secret", secret),
        )
    exploded = vaults.select(
        "*", posexplode(account_array).alias("account_no", "_account")
    )
    return exploded.select("*", "_account.*").drop(
        "_account", "accounts", "secrets", "body"
    )


def secret_status() -> Column:
    """Return the decryption status of a row from :func:`accounts`: 'ok' or the failure reason."""
    return (
        when(~crypto.is_valid_key(col("vault_key")), "bad_key")
        .when(~crypto.has_min_ciphertext_length(col("encrypted_secret")), "too_short")
        .when(isnull("secret"), "failed")
        .otherwise("ok")
    )


def nest_accounts(account_rows: DataFrame) -> DataFrame:
    """Invert :func:`accounts`, returning one row per vault with its ``salt`` and ordered ``accounts``."""
    entry = struct(
        "account_no",
        _account_struct(col("issuer"), col("account_name"), col("encrypted_secret")),
    )
    return account_rows.groupBy("vault_id", "salt").agg(
        _collect_sorted_accounts(entry).alias("accounts")
    )


def rotate(files: DataFrame, new_key: Column) -> DataFrame:
    """Re-encrypt every vault whose status is 'open' with ``new_key``. All other bodies are left unchanged."""

    def reencrypt(account: Column, secret: Column) -> Column:
        return account.withField("encrypted_secret", crypto.seal(secret, new_key))

    can_rotate = (col("status") == "open") & crypto.is_valid_key(new_key)
    new_body = _format_document(
        col("salt_text"), _to_json_lines(zip_with("accounts", "secrets", reencrypt))
    )
    return unlock(files, needs_salt=False).select(
        "vault_id",
        can_rotate.alias("rotated"),
        when(can_rotate, col("account_count")).alias("account_count"),
        when(can_rotate, new_body).otherwise(col("body")).alias("body"),
    )


def verify_accounts(files: DataFrame) -> DataFrame:
    """Return one row per account, with a ``secret_sha256`` that is null if decryption fails.

    Accounts are repartitioned before decryption, so a very large vault does not cause a straggler task.
    """
    account_rows = accounts(parse(files)).repartition(
        get_task_count(files.sparkSession), "vault_id", "account_no"
    )
    digest = crypto.fingerprint(
        crypto.unseal(col("encrypted_secret"), col("vault_key"))
    ).alias("secret_sha256")
    return account_rows.select(
        "vault_id",
        "account_no",
        "issuer",
        "account_name",
        "salt",
        "encrypted_secret",
        digest,
    )


def check_writable(files: DataFrame) -> DataFrame:
    """Compute the same ``writable`` flag per vault as :func:`unlock`, but using :func:`verify_accounts`."""
    is_valid = crypto.is_valid_key(col("vault_key")) & expr(
        "body IS NULL OR accounts IS NOT NULL"
    )
    decryption_checks = verify_accounts(files).selectExpr(
        "vault_id", "secret_sha256 IS NOT NULL"
    )
    checks = (
        parse(files)
        .select("vault_id", is_valid.alias("passed"))
        .union(decryption_checks)
    )
    return checks.groupBy("vault_id").agg(bool_and("passed").alias("writable"))


def validate_and_encrypt_enrolments(
    enrolments: DataFrame, vaults: DataFrame
) -> DataFrame:
    """Return each parsed enrolment with a rejection ``reason`` or an ``account`` whose secret is encrypted for its vault."""
    joined = lookup_join(
        enrolments, vaults.select("vault_id", "vault_key", "writable"), ["vault_id"]
    )
    reason_sql = """CASE WHEN status != 'accepted' THEN status
                     WHEN writable IS NULL THEN 'unknown_vault'
                     WHEN NOT writable THEN 'vault_not_writable' END"""
    account = _account_struct(
        col("issuer"), col("account_name"), crypto.seal(col("secret"), col("vault_key"))
    )
    return joined.withColumn("reason", expr(reason_sql)).select(
        *ORDER, "vault_id", "reason", when(isnull("reason"), account).alias("account")
    )


def enrol(files: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Build the new ``body`` of each writable vault that has accepted enrolments or no file. New files get a fresh salt.

    A vault's new accounts are sorted and serialised in slices, so large vaults are processed in parallel. Only the
    final concatenation runs in one task. Raises ``ValueError`` if a document would exceed ``MAX_DOCUMENT_BYTES``.
    """
    accepted = enrolments.filter("reason IS NULL")
    lines = array_join(
        _to_json_lines(_collect_sorted_accounts(struct(*ORDER, "account"))),
        _ACCOUNT_SEPARATOR,
    ).alias("lines")
    slices = spooled(
        with_slice(accepted, ["vault_id"], ORDER, accepted)
        .groupBy("vault_id", "_slice")
        .agg(lines)
    )
    sizes = slices.selectExpr("vault_id", "octet_length(lines) AS size")
    sizes = (
        sizes.union(files.selectExpr("vault_id", "octet_length(body)"))
        .groupBy("vault_id")
        .sum("size")
    )
    if oversized := sizes.filter(col("sum(size)") > MAX_DOCUMENT_BYTES).first():
        raise ValueError(
            f"Vault {oversized.vault_id} would not fit one document of {MAX_DOCUMENT_BYTES} bytes"
        )

    new_accounts = slices.groupBy("vault_id").agg(
        sort_array(collect_list(struct("_slice", "lines"))).alias("_new")
    )
    changed_vaults = parse(
        files.join(new_accounts, "vault_id", "left").filter(
            "body IS NULL OR _new IS NOT NULL"
        )
    )
    salt = when(
        isnull("body"), base64(crypto.generate_salt(col("vault_key")))
    ).otherwise(col("salt_text"))
    lines = concat(
        *[
            coalesce(part, array())
            for part in (_to_json_lines(col("accounts")), col("_new.lines"))
        ]
    )
    return changed_vaults.select(
        "vault_id", _format_document(salt, lines).alias("body")
    )


def _account_struct(
    issuer: Column, account_name: Column, encrypted_secret: Column
) -> Column:
    fields = (
        issuer.alias("issuer"),
        account_name.alias("account_name"),
        encrypted_secret.alias("encrypted_secret"),
    )
    return struct(*fields).alias("account")


def _collect_sorted_accounts(entry: Column) -> Column:
    """Collect the accounts of a document or slice into a sorted array."""
    return sort_array(collect_list(entry))["account"]


def _to_json_lines(account_array: Column) -> Column:
    return transform(account_array, lambda account: to_json(account))


def _format_document(salt_text: Column, lines: Column) -> Column:
    quoted_salt = regexp_extract(to_json(array(salt_text)), r'(?s)".*"', 0)
    return format_string(
        _DOCUMENT_TEMPLATE, quoted_salt, array_join(lines, _ACCOUNT_SEPARATOR)
    )


def _or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _decode_base64(encoded: Column) -> Column:
    return unbase64(_or_empty(encoded))
