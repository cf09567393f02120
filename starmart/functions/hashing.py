"""Hash-based column functions: repeatable pseudo-random integers and bcrypt.

``seeded_int`` draws a repeatable integer per row from the MD5 of
``'<seed>:<column>:<id>'``, so generated rows do not depend on how the work is
split (``rand(seed)`` does).

``bcrypt_hash`` replaces passwords with salted bcrypt hashes.  Spark has no
bcrypt, so a vectorized pandas UDF calls the system's crypt library (libcrypt,
present on every Linux executor) through ``ctypes``, once per value of an Arrow
batch, with the re-entrant ``crypt_r`` and a fresh salt from ``os.urandom``.
The UDF is marked non-deterministic: a job must write its output once and never
recompute it, or the salts change.
"""

from __future__ import annotations

import ctypes
import ctypes.util
import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# bcrypt uses only the first 72 bytes of a password.
BCRYPT_MAX_BYTES = 72
# The bcrypt variant and cost that the account table stores ('$2a$', cost 6).
BCRYPT_PREFIX = b"$2a$"
BCRYPT_DEFAULT_COST = 6


def seeded_int(seed: int, column: str, ident: Column) -> Column:
    """Integer read from the first 8 hex digits of md5('<seed>:<column>:<id>')."""
    text = F.concat(F.lit(f"{seed}:{column}:"), ident.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, column: str, ident: Column, low: int, count: int) -> Column:
    """``low + h mod count``: a repeatable draw from ``count`` consecutive integers."""
    return F.lit(low) + F.pmod(seeded_int(seed, column, ident), F.lit(count))


class _Crypt:
    """Thin access to the system crypt library (loaded once per Python worker)."""

    _lib = None

    @classmethod
    def lib(cls):
        if cls._lib is None:
            name = ctypes.util.find_library("crypt") or "libcrypt.so.1"
            lib = ctypes.CDLL(name)
            lib.crypt_gensalt_rn.restype = ctypes.c_char_p
            lib.crypt_gensalt_rn.argtypes = [ctypes.c_char_p, ctypes.c_ulong, ctypes.c_char_p,
                                             ctypes.c_int, ctypes.c_char_p, ctypes.c_int]
            lib.crypt_r.restype = ctypes.c_char_p
            lib.crypt_r.argtypes = [ctypes.c_char_p, ctypes.c_char_p, ctypes.c_void_p]
            cls._lib = lib
        return cls._lib


def _password_bytes(password: str) -> bytes:
    return password.encode("utf-8")[:BCRYPT_MAX_BYTES]


def bcrypt(password: str, cost: int = BCRYPT_DEFAULT_COST, setting: bytes | None = None) -> str:
    """bcrypt hash of one password with a new random salt (or the given setting)."""
    lib = _Crypt.lib()
    if setting is None:
        out = ctypes.create_string_buffer(64)
        setting = lib.crypt_gensalt_rn(BCRYPT_PREFIX, cost, os.urandom(16), 16, out, 64)
        if not setting:
            raise ValueError("could not generate a bcrypt salt")
    work = ctypes.create_string_buffer(32768)
    hashed = lib.crypt_r(_password_bytes(password), setting, work)
    if not hashed or hashed.startswith(b"*"):
        raise ValueError("bcrypt failed")
    return hashed.decode("ascii")


def bcrypt_verify(password: str, hashed: str) -> bool:
    """Whether ``hashed`` is the bcrypt hash of ``password``."""
    return bcrypt(password, setting=hashed.encode("ascii")) == hashed


def bcrypt_hash(password: Column, cost: int = BCRYPT_DEFAULT_COST) -> Column:
    """Column of salted bcrypt hashes; NULL passwords stay NULL.

    The UDF body is self-contained (it loads the crypt library itself), so
    executors need nothing but the system library.
    """
    prefix, max_bytes = BCRYPT_PREFIX, BCRYPT_MAX_BYTES

    @F.pandas_udf(T.StringType())
    def _hash(values: pd.Series) -> pd.Series:
        import ctypes as c
        import ctypes.util as cu
        import os as o

        lib = c.CDLL(cu.find_library("crypt") or "libcrypt.so.1")
        lib.crypt_gensalt_rn.restype = c.c_char_p
        lib.crypt_gensalt_rn.argtypes = [c.c_char_p, c.c_ulong, c.c_char_p, c.c_int, c.c_char_p, c.c_int]
        lib.crypt_r.restype = c.c_char_p
        lib.crypt_r.argtypes = [c.c_char_p, c.c_char_p, c.c_void_p]
        salt, work = c.create_string_buffer(64), c.create_string_buffer(32768)

        def one(p):
            if p is None or p is pd.NA:
                return None
            setting = lib.crypt_gensalt_rn(prefix, cost, o.urandom(16), 16, salt, 64)
            hashed = lib.crypt_r(p.encode("utf-8")[:max_bytes], setting, work)
            if not hashed or hashed.startswith(b"*"):
                raise ValueError("bcrypt failed")
            return hashed.decode("ascii")

        return values.map(one)

    return _hash.asNondeterministic()(password)
