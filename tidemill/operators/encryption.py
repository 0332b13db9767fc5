"""Column-level encryption and decryption with a single key."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemill.functions import crypto


def encrypt_columns(
    df: DataFrame, encrypted_names: Mapping[str, str], key: bytes
) -> DataFrame:
    """Encrypt each column in ``encrypted_names`` and rename it to its mapped name. Nulls are preserved."""
    key_col = _hidden(df.sparkSession, key)
    encrypted_df = df.withColumns(
        {name: crypto.seal(col(name), key_col) for name in encrypted_names}
    )
    return encrypted_df.withColumnsRenamed(dict(encrypted_names))


def decrypt_columns(
    df: DataFrame, encrypted_names: Mapping[str, str], key: bytes
) -> DataFrame:
    """Reverse :func:`encrypt_columns` for string columns. Values that fail authentication become null."""
    key_col = _hidden(df.sparkSession, key)
    renamed = df.withColumnsRenamed(
        {encrypted: plain for plain, encrypted in encrypted_names.items()}
    )
    return renamed.withColumns(
        {
            name: crypto.unseal(col(name), key_col).cast("string")
            for name in encrypted_names
        }
    )


def _hidden(spark: SparkSession, key: bytes) -> Column:
    """Return the key as a scalar subquery. A literal would leak into query plans, event logs and error messages."""
    if len(key) != crypto.KEY_SIZE:
        raise ValueError(f"The key must have {crypto.KEY_SIZE} bytes")
    return spark.createDataFrame(pa.table({"key": [key]})).scalar()
