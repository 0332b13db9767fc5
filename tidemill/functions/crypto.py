"""AES-256-GCM column encryption. An encrypted value consists of a random nonce, the ciphertext and the tag."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    arrow_udf,
    coalesce,
    length,
    lit,
    sha2,
    substring,
    try_aes_decrypt,
    when,
)

# Sizes in bytes.
KEY_SIZE = 32
SALT_SIZE = 16
NONCE_SIZE = 12
TAG_SIZE = 16

# The scrypt cost parameters for vault key derivation.
SCRYPT_PARAMS = {"n": 32768, "r": 8, "p": 1}


def derive_key(password: Column, salt: Column) -> Column:
    """Derive a vault key from a password and salt. This is slow by design, so repartition across all cores first."""

    def scrypt(secret: bytes | None, salt_bytes: bytes | None) -> bytes | None:
        if secret is None or salt_bytes is None:
            return None
        return hashlib.scrypt(
            secret, salt=salt_bytes, dklen=KEY_SIZE, maxmem=1 << 26, **SCRYPT_PARAMS
        )

    def derive(passwords: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(scrypt, passwords.to_pylist(), salts.to_pylist())), pa.binary()
        )

    return arrow_udf(derive, "binary")(password.cast("binary"), salt)


def is_valid_key(key: Column) -> Column:
    return length(key).eqNullSafe(KEY_SIZE)


def has_min_ciphertext_length(encrypted: Column) -> Column:
    return coalesce(length(encrypted), lit(0)) >= NONCE_SIZE + TAG_SIZE


def seal(plain: Column, key: Column) -> Column:
    """Encrypt with a random nonce. The result is nondeterministic, so materialize it before reusing it."""
    return aes_encrypt(plain, key, lit("GCM"))


def unseal(encrypted: Column, key: Column) -> Column:
    """Decrypt to plaintext bytes. Return null if the key is wrong or the value was truncated or tampered with."""
    return when(
        is_valid_key(key) & has_min_ciphertext_length(encrypted),
        try_aes_decrypt(encrypted, key, lit("GCM")),
    )


def generate_salt(key: Column) -> Column:
    """Generate a cryptographically secure random salt for each row.

    ``rand`` and ``uuid`` are predictable from their seed. The initialisation vector prepended to a
    CBC ciphertext comes from the JVM's secure random generator and reveals nothing about the key.
    """
    return substring(aes_encrypt(lit(""), key, lit("CBC")), 1, SALT_SIZE)


def fingerprint(secret: Column) -> Column:
    """Return a SHA-256 digest to use in place of the secret in outputs."""
    return sha2(secret, 256)


def is_base64(text: Column) -> Column:
    """Check for padded base64 in the standard alphabet. Spark's decoder would silently skip invalid characters."""
    return text.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (length(text) % 4 == 0)
