"""Reference implementations of AES-GCM and TOTP for verifying the column expressions."""

import base64
import hmac
import re
from functools import cache

NONCE_SIZE, TAG_SIZE = 12, 16
ENCRYPT_MODE = 1


class AesGcm:
    """AES-GCM as specified in NIST SP 800-38D. Only the AES block cipher is delegated to the JVM."""

    def __init__(self, spark):
        self._cipher = spark._jvm.javax.crypto.Cipher.getInstance("AES/ECB/NoPadding")
        self._key_of = spark._jvm.javax.crypto.spec.SecretKeySpec

    def seal(self, plaintext, key, nonce):
        subkey, tag_mask, keystream = self._blocks(key, nonce, len(plaintext))
        ciphertext = _xor(plaintext, keystream)
        return nonce + ciphertext + _xor(_ghash(subkey, ciphertext), tag_mask)

    def unseal(self, encrypted, key):
        """Return the plaintext, or None if the key or input length is invalid or authentication fails."""
        if len(key or b"") != 32 or len(encrypted) < NONCE_SIZE + TAG_SIZE:
            return None
        nonce = encrypted[:NONCE_SIZE]
        ciphertext = encrypted[NONCE_SIZE:-TAG_SIZE]
        tag = encrypted[-TAG_SIZE:]
        subkey, tag_mask, keystream = self._blocks(key, nonce, len(ciphertext))
        return (
            _xor(ciphertext, keystream)
            if _xor(_ghash(subkey, ciphertext), tag_mask) == tag
            else None
        )

    def _blocks(self, key, nonce, length):
        self._cipher.init(ENCRYPT_MODE, self._key_of(key, "AES"))
        counters = b"".join(
            nonce + count.to_bytes(4) for count in range(1, length // 16 + 3)
        )
        output = bytes(self._cipher.doFinal(bytes(16) + counters))
        return int.from_bytes(output[:16]), output[16:32], output[32:]


def _xor(left, right):
    return bytes(a ^ b for a, b in zip(left, right))


def _ghash(subkey, data):
    padded = data + bytes(-len(data) % 16) + (8 * len(data)).to_bytes(16)
    acc = 0
    for start in range(0, len(padded), 16):
        factor = acc ^ int.from_bytes(padded[start : start + 16])
        shifted = subkey
        acc = 0
        for bit in f"{factor:0128b}":
            if bit == "1":
                acc ^= shifted
            shifted = (shifted >> 1) ^ (0xE1 << 120 if shifted & 1 else 0)
    return acc.to_bytes(16)


@cache
def decode_secret(secret):
    encoded = secret.decode(errors="replace").strip().rstrip("=")
    if not re.fullmatch("[A-Za-z2-7]+", encoded) or len(encoded) % 8 in (1, 3, 6):
        return None
    return base64.b32decode(encoded.upper() + "=" * (-len(encoded) % 8))


def reference_totp(secret, unix_seconds):
    key = decode_secret(secret)
    if key is None:
        return None
    digest = hmac.digest(key, (unix_seconds // 30).to_bytes(8, signed=True), "sha1")
    offset = digest[-1] & 15
    return f"{(int.from_bytes(digest[offset : offset + 4]) & 0x7FFFFFFF) % 10**6:06}"
