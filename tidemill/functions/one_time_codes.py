"""Time-based one-time passwords (TOTP, RFC 6238) using Spark built-ins, so secrets never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    encode,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    transform,
    translate,
    unhex,
    unix_seconds,
    when,
)

from tidemill.functions.binding import let
from tidemill.functions.time import periods_since_epoch

PERIOD_SECONDS = 30
DIGITS = 6

# The base32 alphabet of RFC 4648, and the digits that `conv` uses for the same values.
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# HMAC (RFC 2104) with SHA-1: the block size in bytes, and the two pad bytes.
HMAC_BLOCK_SIZE = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def get_time_step(timestamp: Column | str) -> Column:
    return periods_since_epoch(timestamp, PERIOD_SECONDS)


def get_seconds_remaining(timestamp: Column | str) -> Column:
    """Return the seconds until the current code expires, from 30 down to 1."""
    return (PERIOD_SECONDS - pmod(unix_seconds(timestamp), PERIOD_SECONDS)).cast("int")


def decode_base32(text: Column) -> Column:
    """Decode base32, ignoring case, surrounding whitespace and padding. Return null for empty or invalid input."""

    def to_hex(digits: Column) -> Column:
        return lpad(conv(rpad(digits, 8, "0"), 32, 16), 10, "0")

    def decode(encoded: Column) -> Column:
        digits = translate(
            encoded, BASE32_ALPHABET + BASE32_ALPHABET.lower(), 2 * BASE32HEX_ALPHABET
        )
        groups = regexp_extract_all(digits, lit(".{1,8}"), 0)
        padded = unhex(array_join(transform(groups, to_hex), ""))
        length = F.length(encoded)
        is_valid_length = (length > 0) & ~(length % 8).isin(1, 3, 6)
        return when(is_valid_length, substring(padded, 1, (length * 5 / 8).cast("int")))

    return let(regexp_extract(text, r"(?U)\A\s*+([A-Za-z2-7]*+)=*+\s*+\z", 1), decode)


def derive_signing_key(secret: Column) -> Column:
    """Derive the inner and outer padded HMAC keys from a base32 secret. Compute once per account, before any join."""

    def hash_if_too_long(key: Column) -> Column:
        return when(F.length(key) > HMAC_BLOCK_SIZE, unhex(sha1(key))).otherwise(key)

    def build_padded_keys(key: Column) -> Column:
        return struct(
            _xor_with_pad(key, INNER_PAD).alias("inner"),
            _xor_with_pad(key, OUTER_PAD).alias("outer"),
        )

    return let(
        let(decode_base32(secret.cast("string")), hash_if_too_long), build_padded_keys
    )


def generate_totp(key: Column, time_step: Column) -> Column:
    """Generate a time step's zero-padded TOTP from a :func:`derive_signing_key` key, or null for an invalid secret."""
    message = unhex(lpad(F.hex(time_step), 16, "0"))
    digest = sha1(concat(key["outer"], unhex(sha1(concat(key["inner"], message)))))
    offset = _from_hex(substring(digest, -1, 1)).cast("int")
    truncated_hash = _from_hex(substring(digest, 2 * offset + 1, 8)).bitwiseAND(
        0x7FFFFFFF
    )
    return lpad((truncated_hash % 10**DIGITS).cast("string"), DIGITS, "0")


def _from_hex(digits: Column) -> Column:
    return conv(digits, 16, 10).cast("bigint")


def _xor_with_pad(key: Column, pad: int) -> Column:
    """XOR the key with a block of pad bytes.

    Spark has no XOR on binary values, but XOR with a constant is a substitution of Latin-1 characters.
    ``translate`` deletes characters mapped to NUL, so a temporary placeholder is used for NUL.
    """
    all_bytes = "".join(map(chr, range(256)))
    placeholder = chr(256)
    masked_bytes = "".join(chr(byte ^ pad) for byte in range(256)).replace(
        "\0", placeholder
    )
    masked = replace(
        translate(F.decode(key, "ISO-8859-1"), all_bytes, masked_bytes),
        lit(placeholder),
        lit("\0"),
    )
    return rpad(encode(masked, "ISO-8859-1"), HMAC_BLOCK_SIZE, lit(bytes([pad])))
