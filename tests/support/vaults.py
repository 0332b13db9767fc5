"""Row-by-row Python reference implementations of vault decryption and otpauth URI parsing."""

import base64
import json
import re
from dataclasses import dataclass, field
from urllib.parse import unquote, unquote_plus

from tests.support.tables import read_dataset

INVALID_ESCAPE_PATTERN = re.compile("%(?![0-9a-fA-F]{2})")


@dataclass
class Account:
    issuer: str
    name: str
    secret: bytes | None
    sealed: bytes = b""

    @property
    def key(self):
        return f"{self.issuer}:{self.name}"


@dataclass
class Vault:
    key: bytes | None
    body: str | None
    status: str
    salt: bytes = b""
    accounts: list[Account] = field(default_factory=list)

    @property
    def writable(self):
        return len(self.key or b"") == 32 and self.status in (
            "open",
            "unverified",
            "no_file",
        )


def open_vaults(data_dir, gcm, needs_salt=True):
    files = read_dataset(data_dir, "vault_files")
    return {
        row["vault_id"]: open_vault(row["body"], row["vault_key"], gcm, needs_salt)
        for row in files
    }


def open_vault(body, key, gcm, needs_salt=True):
    if body is None:
        return Vault(key, body, "no_file")
    try:
        document = json.loads(body, parse_constant=int)
        salt = (
            _decode_base64(document.get("salt"))
            if needs_salt
            else _require_type(document.get("salt"), str)
        )
        accounts = []
        for entry in _require_type(document.get("accounts"), list):
            entry = _require_type(entry, dict)
            encrypted_secret = _decode_base64(entry.get("encrypted_secret"))
            names = _require_type(entry.get("issuer"), str), _require_type(
                entry.get("account_name"), str
            )
            accounts.append(
                Account(*names, gcm.unseal(encrypted_secret, key), encrypted_secret)
            )
    except (ValueError, AttributeError):
        return Vault(key, body, "unreadable")
    locked = any(account.secret is None for account in accounts)
    return Vault(
        key,
        body,
        "locked" if locked else "open" if accounts else "unverified",
        salt,
        accounts,
    )


def parse_uri(uri):
    """Parse an otpauth URI into (status, account). The account is None if the URI is rejected."""
    if (
        uri is None
        or uri[:10].lower() != "otpauth://"
        or re.search("[\x00-\x1f\x7f]", uri)
    ):
        return "invalid_uri", None
    host_and_path, _, query = uri[10:].partition("#")[0].partition("?")
    path = "".join(host_and_path.partition("/")[1:])
    if INVALID_ESCAPE_PATTERN.search(path):
        return "invalid_uri", None
    pairs = [
        pair.partition("=")
        for pair in query.split("&")
        if not INVALID_ESCAPE_PATTERN.search(pair)
    ]
    params = {
        unquote_plus(name): unquote_plus(value) for name, _, value in reversed(pairs)
    }
    if not params.get("secret"):
        return "no_secret", None
    name = unquote(path).removeprefix("/totp/").removeprefix("/")
    issuer = params.get("issuer") or (name.split(":")[0] if ":" in name else "Unknown")
    return "accepted", Account(issuer, name, params["secret"].encode())


def _require_type(value, expected_type):
    if value is not None and not isinstance(value, expected_type):
        raise ValueError(value)
    return value or expected_type()


def _decode_base64(value):
    return base64.b64decode(_require_type(value, str), validate=True)
