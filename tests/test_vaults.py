"""Test the vault jobs against a pure Python reference implementation and published test vectors.

All keys and secrets in this file are dummy values or come from the public specifications.
"""

import hashlib
import json
from base64 import b64encode
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, udf

from tests.support.secrets import AesGcm, reference_totp
from tests.support.tables import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    read_dataset,
    collect_rows,
    write_dataset,
)
from tests.support.vaults import open_vault, open_vaults, parse_uri
from tidemill.functions import crypto, one_time_codes
from tidemill.operators import encryption, enrolments
from tidemill.operators.vaults import unlock, with_derived_keys
from tidemill.plans import employees, vaults
from tidemill.sources import datasets
from tidemill.sources.table import Table
from tidemill.workspace import SHARED_FOLDER_SETTING

KEY = bytes(range(100, 132))
NOW = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="session")
def gcm(spark):
    return AesGcm(spark)


@pytest.fixture(scope="session")
def opened(data_dir, gcm):
    return open_vaults(data_dir, gcm)


@pytest.fixture(scope="session")
def opened_by_key(data_dir, gcm):
    return open_vaults(data_dir, gcm, needs_salt=False)


@pytest.fixture(scope="session")
def events(data_dir):
    return sorted(
        read_dataset(data_dir, "vault_events"),
        key=lambda event: (event["happened_at"], event["event_id"]),
    )


def digest(secret):
    return None if secret is None else hashlib.sha256(secret).hexdigest()


def get_event_epoch_seconds(event):
    return int(event["happened_at"].timestamp())


def get_stored_accounts(vaults_by_id):
    return [
        (id_, i, vault, account)
        for id_, vault in vaults_by_id.items()
        for i, account in enumerate(vault.accounts)
    ]


def iter_viewed_accounts(vaults_by_id, events):
    for event in events:
        vault = vaults_by_id.get(event["vault_id"])
        if event["kind"] == "view" and vault and vault.status == "open":
            yield from ((event, i, account) for i, account in enumerate(vault.accounts))


def replay_events(vaults_by_id, events):
    """Return the final accounts of each writable vault and a snapshot of its accounts at each view event."""
    state = {
        id_: list(vault.accounts)
        for id_, vault in vaults_by_id.items()
        if vault.writable
    }
    views = []
    for event in events:
        accounts = state.get(event["vault_id"])
        if accounts is not None and event["kind"] == "view":
            views.append((event, list(accounts)))
        elif (
            accounts is not None
            and event["kind"] == "add"
            and (account := parse_uri(event["uri"])[1])
        ):
            accounts.append(account)
    return state, views


def test_unlock(spark, data_dir, opened):
    def count_accounts(vault):
        if vault.status in ("no_file", "unreadable"):
            return None, None
        return len(vault.accounts), sum(
            account.secret is None for account in vault.accounts
        )

    expected = [
        (id_, vault.status, *count_accounts(vault)) for id_, vault in opened.items()
    ]
    assert_rows_equal(vaults.unlock_vaults(spark, data_dir), expected)


def test_flattens_nested_json(spark, data_dir, opened, tmp_path):
    expected = [
        (id_, i, a.issuer, a.name, vault.salt, a.sealed)
        for id_, i, vault, a in get_stored_accounts(opened)
    ]
    assert_rows_equal(vaults.read_nested_json(spark, data_dir, tmp_path), expected)
    unreadable = [
        (id_, vault.body)
        for id_, vault in opened.items()
        if vault.status == "unreadable"
    ]
    assert_rows_equal(Table(spark, f"{tmp_path}/unreadable_vaults").read(), unreadable)


def test_export_round_trip(spark, opened):
    schema = "vault_id bigint, account_no int, issuer string, account_name string, salt binary, encrypted_secret binary"
    accounts = [
        (id_, i, a.issuer, a.name, vault.salt, a.sealed)
        for id_, i, vault, a in get_stored_accounts(opened)
    ]
    expected = [
        (id_, v.salt, len(v.accounts), [a.name for a in v.accounts])
        for id_, v in opened.items()
        if v.accounts
    ]
    assert_rows_equal(
        vaults.export_vaults(create_df(spark, accounts[::-1], schema)), expected
    )


def test_health_counts_accounts_with_missing_or_incorrect_codes(
    spark, data_dir, opened
):
    def get_codes(account):
        return [reference_totp(account.secret, ts) for ts in (0, 30)]

    expected = []
    for vault_id, vault in opened.items():
        if vault.status == "open":
            displayed_codes = {
                account.key: get_codes(account) for account in vault.accounts
            }
            unusable = sum(None in get_codes(account) for account in vault.accounts)
            shadowed = sum(
                get_codes(account) != displayed_codes[account.key]
                for account in vault.accounts
            )
            reused_nonces = len(vault.accounts) - len(
                {account.sealed[:12] for account in vault.accounts}
            )
            expected.append(
                (vault_id, len(vault.accounts), unusable, shadowed, reused_nonces)
            )
    assert_rows_equal(vaults.vault_health(spark, data_dir), expected)


def test_health_detects_nonce_reuse(spark, gcm, tmp_path):
    encrypted = {
        name: b64encode(gcm.seal(name.encode(), KEY, bytes(12))).decode()
        for name in ("MFRA", "MFRQ")
    }
    accounts = [
        {"account_name": name, "encrypted_secret": secret}
        for name, secret in encrypted.items()
    ]
    write_dataset(
        tmp_path, "vault_files", [(1, KEY, json.dumps({"accounts": accounts}))]
    )
    assert_rows_equal(vaults.vault_health(spark, tmp_path), [(1, 2, 0, 0, 1)])


def test_reports_decryption_status_per_secret(spark, data_dir, opened):
    def get_status(vault, account):
        if len(vault.key or b"") != 32:
            return "bad_key"
        return (
            "too_short"
            if len(account.sealed) < 28
            else "failed" if account.secret is None else "ok"
        )

    expected = [
        (id_, i, get_status(vault, a), digest(a.secret))
        for id_, i, vault, a in get_stored_accounts(opened)
    ]
    assert_rows_equal(vaults.decrypt_columns(spark, data_dir), expected)


def test_uri_ingest(spark, data_dir, events, tmp_path):
    expected = []
    for event in (event for event in events if event["kind"] == "add"):
        status, account = parse_uri(event["uri"])
        fields = (
            (account.issuer, account.name, account.key, digest(account.secret))
            if account
            else [None] * 4
        )
        expected.append((event["event_id"], event["vault_id"], status, *fields))
    assert_rows_equal(vaults.ingest_enrolments(spark, data_dir, tmp_path), expected)
    rejected = [row[:3] for row in expected if row[2] != "accepted"]
    assert_rows_equal(Table(spark, f"{tmp_path}/rejected_enrolments").read(), rejected)


def test_enrolment_is_idempotent(spark, data_dir, opened, events, gcm, tmp_path):
    state, _ = replay_events(opened, events)
    expected = [
        (id_, i, a.issuer, a.name, digest(a.secret))
        for id_ in state
        for i, a in enumerate(state[id_])
    ]
    vaults.vault_enrolment_run(spark, data_dir, tmp_path)
    assert_rows_equal(vaults.vault_enrolment_run(spark, data_dir, tmp_path), expected)

    random_values = []
    for vault_id, _, body in collect_rows(Table(spark, f"{tmp_path}/vaults").read()):
        before, after = opened[vault_id], open_vault(body, opened[vault_id].key, gcm)
        assert after.accounts[: len(before.accounts)] == before.accounts
        random_values += [
            account.sealed[:12] for account in after.accounts[len(before.accounts) :]
        ]
        if not before.writable:
            assert body == before.body
        elif before.body is None:
            assert len(after.salt) == 16
            random_values.append(after.salt)
        else:
            assert after.salt == before.salt
    assert len(set(random_values)) == len(random_values)
    rejected = Table(spark, f"{tmp_path}/refused_adds").read().count()
    assert rejected + sum(len(value) == 12 for value in random_values) == sum(
        event["kind"] == "add" for event in events
    )


def test_incremental_enrolment_preserves_existing_records(
    spark, data_dir, opened, events, tmp_path
):
    rows = collect_rows(vaults.enrol_vaults_incrementally(spark, data_dir, tmp_path))
    first_run_events = [
        event for event in events if event["happened_at"] < vaults.SECOND_RUN_START
    ]
    for run_no, (state, _) in enumerate(
        [replay_events(opened, first_run_events), replay_events(opened, events)], 1
    ):
        expected = [
            (id_, i, a.issuer, a.name, digest(a.secret))
            for id_ in state
            for i, a in enumerate(state[id_])
        ]
        assert sorted(
            (*row[1:5], row[7]) for row in rows if row[0] == run_no
        ) == sorted(expected)
    assert {row[1:] for row in rows if row[0] == 1} <= {
        row[1:] for row in rows if row[0] == 2
    }
    assert_rows_equal(
        vaults.enrol_vaults_incrementally(spark, data_dir, tmp_path), rows
    )


def test_vault_exceeding_max_document_size_raises(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("tidemill.operators.vaults.MAX_DOCUMENT_BYTES", 1000)
    with pytest.raises(ValueError, match="would not fit"):
        vaults.vault_enrolment_run(spark, awkward_dir)


def test_bulk_enrolment_writes_single_document_with_salt(spark, tmp_path):
    names = [str(number) for number in range(250_002)]
    write_dataset(tmp_path, "vault_files", [(1, KEY, None)])
    write_dataset(
        tmp_path,
        "vault_events",
        [(int(n), NOW, 1, "add", f"otpauth://totp/{n}?secret=MFRA") for n in names],
    )
    assert vaults.vault_enrolment_run(
        spark, tmp_path, tmp_path / "work"
    ).count() == len(names)
    (document,) = (
        json.loads(body)
        for *_, body in collect_rows(Table(spark, f"{tmp_path}/work/vaults").read())
    )
    assert len(document["salt"]) == 24
    assert [account["account_name"] for account in document["accounts"]] == names


def test_corrupt_salt_blocks_unlock_but_not_totp_or_key_rotation(spark, tmp_path):
    encrypted = spark.range(1).select(crypto.seal(lit("MFRA"), lit(KEY))).first()[0]
    body = json.dumps(
        {
            "salt": 'not "base64"',
            "accounts": [{"encrypted_secret": b64encode(encrypted).decode()}],
        }
    )
    write_dataset(tmp_path, "vault_files", [(1, KEY, body)])
    write_dataset(tmp_path, "vault_events", [(1, NOW, 1, "view", None)])
    assert_rows_equal(
        vaults.unlock_vaults(spark, tmp_path), [(1, "unreadable", None, None)]
    )
    assert_rows_equal(
        vaults.bulk_time_codes(spark, tmp_path),
        [(1, 0, 1, reference_totp(b"MFRA", int(NOW.timestamp())))],
    )
    rotated_df = vaults.rotate_keys(
        datasets.read(spark, tmp_path, "vault_files").withColumn(
            "new_key", lit(KEY[::-1])
        )
    )
    assert [
        (row.rotated, json.loads(row.body)["salt"]) for row in rotated_df.collect()
    ] == [(True, 'not "base64"')]


def test_totp_per_view_event(spark, data_dir, opened_by_key, events):
    expected = [
        (
            event["event_id"],
            i,
            event["vault_id"],
            reference_totp(account.secret, get_event_epoch_seconds(event)),
        )
        for event, i, account in iter_viewed_accounts(opened_by_key, events)
    ]
    assert_rows_equal(vaults.bulk_time_codes(spark, data_dir), expected)


def test_totp_per_time_window(spark, data_dir, opened_by_key, events):
    views_by_window = Counter(
        (
            event["vault_id"],
            i,
            get_event_epoch_seconds(event) // 30 * 30,
            account.secret,
        )
        for event, i, account in iter_viewed_accounts(opened_by_key, events)
    )
    expected = [
        (
            vault_id,
            i,
            datetime.fromtimestamp(start, timezone.utc),
            view_count,
            reference_totp(secret, start),
        )
        for (vault_id, i, start, secret), view_count in views_by_window.items()
    ]
    assert_rows_equal(vaults.stream_code_windows(spark, data_dir), expected)


def test_code_expiry_report(spark, data_dir, opened, events):
    def truncate(text, width):
        return text if len(text) <= width else text[: width - 3] + "..."

    expected = []
    for event, accounts in replay_events(opened, events)[1]:
        codes = {
            account.key: reference_totp(account.secret, get_event_epoch_seconds(event))
            for account in accounts
        }
        seconds_left = 30 - get_event_epoch_seconds(event) % 30
        severity = (
            "critical"
            if seconds_left <= 5
            else "warning" if seconds_left <= 10 else "normal"
        )
        for i, account in enumerate(accounts):
            labels = truncate(account.issuer, 19), truncate(account.name, 25)
            expected.append(
                (
                    event["event_id"],
                    i,
                    event["vault_id"],
                    *labels,
                    codes[account.key],
                    seconds_left,
                    severity,
                )
            )
    assert_rows_equal(vaults.code_expiry_report(spark, data_dir), expected)


def test_key_rotation(spark, data_dir, opened_by_key, gcm):
    rows = collect_rows(
        vaults.rotate_keys(
            datasets.read(spark, data_dir, "vault_files").withColumn(
                "new_key", lit(KEY)
            )
        )
    )
    assert sorted(row[0] for row in rows) == sorted(opened_by_key)
    nonces = []
    for vault_id, rotated, count, body in rows:
        before = opened_by_key[vault_id]
        if before.status != "open":
            assert (rotated, count, body) == (False, None, before.body)
            continue
        after = open_vault(body, KEY, gcm, needs_salt=False)
        assert (rotated, count, after.salt) == (True, len(before.accounts), before.salt)
        for old, new in zip(before.accounts, after.accounts, strict=True):
            assert (new.issuer, new.name, new.secret) == (
                old.issuer,
                old.name,
                old.secret,
            )
            nonces.append(new.sealed[:12])
    assert len(set(nonces)) == len(nonces)


def test_encrypts_contact_details(spark, data_dir, gcm):
    writes = {
        write["write_id"]: write for write in read_dataset(data_dir, "employee_writes")
    }
    rows = collect_rows(
        employees.encrypt_contact_details(
            datasets.read(spark, data_dir, "employee_writes"), KEY
        )
    )
    assert sorted(row[0] for row in rows) == sorted(writes)
    nonces = []
    for write_id, email, phone, email_size, phone_size in rows:
        for column, encrypted, size in (
            ("emp_email", email, email_size),
            ("emp_phone", phone, phone_size),
        ):
            if (plaintext := writes[write_id][column]) is None:
                assert encrypted is None and size is None
            else:
                assert (gcm.unseal(encrypted, KEY), size) == (
                    plaintext.encode(),
                    len(plaintext.encode()) + 28,
                )
                nonces.append(encrypted[:12])
    assert len(set(nonces)) == len(nonces)


def test_column_encryption_round_trips_without_leaking_key_in_query_plan(spark):
    rows = [(1, "é😀"), (2, ""), (3, None)]
    column_map = {"text": "sealed"}
    encrypted_df = encryption.encrypt_columns(
        create_df(spark, rows, "id int, text string"), column_map, KEY
    )
    assert_rows_equal(encryption.decrypt_columns(encrypted_df, column_map, KEY), rows)
    assert_rows_equal(
        encryption.decrypt_columns(encrypted_df, column_map, bytes(32)),
        [(1, None), (2, None), (3, None)],
    )
    assert (
        KEY.hex()
        not in (
            get_executed_plan(encrypted_df)
            + encrypted_df._jdf.queryExecution().toString()
        ).lower()
    )
    with pytest.raises(ValueError, match="32 bytes"):
        encryption.encrypt_columns(encrypted_df, column_map, KEY[:16])


def test_jobs_do_not_write_keys_or_plaintext_secrets(spark, awkward_dir, awkward_rows):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(shared_dir.rglob("*"))
    for job in (
        vaults.vault_enrolment_run,
        vaults.ingest_enrolments,
        vaults.code_expiry_report,
    ):
        job(spark, awkward_dir).count()
    new_paths = [path for path in set(shared_dir.rglob("part-*")) - existing_paths]
    assert new_paths and all(path.suffix == ".parquet" for path in new_paths)
    contents = "".join(
        str(pq.ParquetFile(path).read().to_pylist()) for path in new_paths
    )
    assert not any(
        secret in contents
        for secret in ("JBSWY3DP", "GEZDGNBV", str(awkward_rows["vault_files"][0][1]))
    )


def test_unlock_requires_correct_password(spark, gcm):
    salt = bytes(range(16))
    key = hashlib.scrypt(
        "pässword".encode(), salt=salt, n=32768, r=8, p=1, dklen=32, maxmem=2**26
    )
    account = {
        "encrypted_secret": b64encode(gcm.seal(b"MFRA", key, bytes(12))).decode()
    }
    body = json.dumps({"salt": b64encode(salt).decode(), "accounts": [account]})
    rows = [
        (1, body, "pässword"),
        (2, body, "password"),
        (3, body, None),
        (4, None, "pässword"),
    ]
    files_df = with_derived_keys(
        create_df(spark, rows, "vault_id bigint, body string, password string")
    )
    assert_rows_equal(
        unlock(files_df).select("vault_id", "status"),
        [(1, "open"), (2, "locked"), (3, "locked"), (4, "no_file")],
    )


def test_derives_key_once_per_password_and_salt(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def fake_derive_key(password, salt):
        call_count.add(1)
        return bytes(password) + bytes(salt)

    derive_udf = udf(fake_derive_key, "binary")
    monkeypatch.setattr(
        crypto,
        "derive_key",
        lambda password, salt: derive_udf(password.cast("binary"), salt),
    )
    # These passwords and salts are dummy test values.
    logins = list(
        enumerate(
            25
            * [
                (password, salt * 16)
                for password in ("one", "One")
                for salt in (b"a", b"b")
            ]
        )
    )
    rows = [
        (i, json.dumps({"salt": b64encode(salt).decode()}), password)
        for i, (password, salt) in logins
    ]
    files_df = with_derived_keys(
        create_df(spark, 2 * rows, "vault_id bigint, body string, password string")
    )
    assert files_df.columns == ["vault_id", "body", "vault_key"]
    keys = [(row.vault_id, bytes(row.vault_key)) for row in files_df.collect()]
    assert sorted(keys) == sorted(
        2 * [(i, password.encode() + salt) for i, (password, salt) in logins]
    )
    assert call_count.value == 4


def test_published_gcm_vector(spark, gcm):
    """Verify test case 14 of the GCM specification (McGrew and Viega)."""
    encrypted = bytes(12) + bytes.fromhex(
        "cea7403d4d606b6e074ec5d3baf39d18d0d1c8a799996bf0265b98b5d48ab919"
    )
    assert gcm.seal(bytes(16), bytes(32), bytes(12)) == encrypted
    df = create_df(
        spark,
        [(encrypted,), (encrypted[:-1] + b"\0",), (encrypted[:5],)],
        "sealed binary",
    )
    assert_rows_equal(
        df.select(crypto.unseal(col("sealed"), lit(bytes(32)))),
        [(bytes(16),), (None,), (None,)],
    )


def test_published_totp_vectors(spark):
    """Verify the test vectors in RFC 6238, appendix B, truncated to six digits."""
    expected = [
        (59, "287082", 1),
        (1111111109, "081804", 1),
        (1111111111, "050471", 29),
    ]
    expected += [
        (1234567890, "005924", 30),
        (2000000000, "279037", 10),
        (20000000000, "353130", 10),
    ]
    key = one_time_codes.derive_signing_key(lit("GEZDGNBVGY3TQOJQGEZDGNBVGY3TQOJQ"))
    ts = timestamp_seconds("at")
    codes_df = create_df(spark, [row[:1] for row in expected], "at bigint").select(
        "at",
        one_time_codes.generate_totp(key, one_time_codes.get_time_step(ts)),
        one_time_codes.get_seconds_remaining(ts),
    )
    assert_rows_equal(codes_df, expected)


def test_parses_issuer_and_account_name(spark):
    cases = {
        "otpauth://totp/Acme:u1?secret=AAAA&issuer=Other": (
            "accepted",
            "Other",
            "Acme:u1",
        ),
        "otpauth://totp/Acme:u1?secret=AAAA": ("accepted", "Acme", "Acme:u1"),
        "otpauth://hotp/u1?secret=AAAA": ("accepted", "Unknown", "u1"),
        "otpauth:///totp/u1?secret=AAAA": ("accepted", "Unknown", "u1"),
        "otpauth://totp/A%20B:x+y?secret=AAAA": ("accepted", "A B", "A B:x+y"),
        "otpauth://totp/u1": ("no_secret", None, None),
        "https://example.com/u1?secret=AAAA": ("invalid_uri", None, None),
    }
    add_events_df = create_df(
        spark, [(i, NOW, 1, "add", uri) for i, uri in enumerate(cases)], "vault_events"
    )
    parsed_df = enrolments.parse(add_events_df).select(
        "event_id", "status", "issuer", "account_name"
    )
    assert_rows_equal(
        parsed_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )
