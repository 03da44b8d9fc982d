"""Fingerprints, keyed tokens and name-based UUIDs as built-in Column expressions."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 name-space identifiers (Appendix C)
NAMESPACE_DNS = "6ba7b810-9dad-11d1-80b4-00c04fd430c8"
NAMESPACE_URL = "6ba7b811-9dad-11d1-80b4-00c04fd430c8"
NAMESPACE_OID = "6ba7b812-9dad-11d1-80b4-00c04fd430c8"
NAMESPACE_X500 = "6ba7b814-9dad-11d1-80b4-00c04fd430c8"

_BLOCK = 64  # SHA-256 and SHA-1 block size in bytes


def hmac_sha256_hex(message: Column, key: str | bytes) -> Column:
    """Lower-case hex HMAC-SHA256 (RFC 2104) of the UTF-8 bytes of ``message``.

    The key pads are computed once on the driver; the two hash passes run as
    built-in ``sha2`` calls on the executors.
    """
    k = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(k) > _BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in k)
    opad = bytes(b ^ 0x5C for b in k)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def _set_hex_digit(h: Column, pos: int, digit: Column) -> Column:
    return F.concat(F.substring(h, 1, pos - 1), digit, F.substring(h, pos + 1, 64))


def _uuid_from_hash(hex32: Column, version: int) -> Column:
    h = _set_hex_digit(hex32, 13, F.lit(format(version, "x")))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
                            .bitwiseAND(F.lit(3)).bitwiseOR(F.lit(8))))
    h = _set_hex_digit(h, 17, variant)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def uuid_v5(name: Column, namespace: str = NAMESPACE_DNS) -> Column:
    """RFC 4122 version 5 (SHA-1) UUID of the UTF-8 bytes of ``name`` in ``namespace``."""
    ns = bytearray(uuid.UUID(namespace).bytes)
    digest = F.sha1(F.concat(F.lit(ns), F.encode(name, "UTF-8")))
    return _uuid_from_hash(F.substring(digest, 1, 32), 5)


def uuid_v3(name: Column, namespace: str = NAMESPACE_DNS) -> Column:
    """RFC 4122 version 3 (MD5) UUID of the UTF-8 bytes of ``name`` in ``namespace``."""
    ns = bytearray(uuid.UUID(namespace).bytes)
    return _uuid_from_hash(F.md5(F.concat(F.lit(ns), F.encode(name, "UTF-8"))), 3)


def canonical_row_text(cols: list[Column], null_text: str = "\\N", sep: str = "\t") -> Column:
    """Tab-joined text of values with NULL written as ``\\N``, for fingerprints."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])
