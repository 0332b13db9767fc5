"""Parse user-submitted enrolment URIs into accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from tidemill.functions import uris
from tidemill.functions.binding import evaluate_once

ORDER = ["happened_at", "event_id"]

# The URI scheme for authenticator enrolments, and the default issuer when none is specified.
SCHEME = "otpauth"
UNKNOWN_ISSUER = "Unknown"


def account_key() -> Column:
    return concat("issuer", lit(":"), "account_name")


def parse(events: DataFrame) -> DataFrame:
    """Deduplicate and parse 'add' events, setting ``status`` to 'accepted', 'invalid_uri' or 'no_secret'.

    Accepted events have an ``issuer``, an ``account_name`` and a plaintext ``secret``, which must not be
    persisted. The account name keeps any 'Issuer:' prefix.
    """
    uri = col("uri")
    add_events = (
        events.filter("kind = 'add'").select(*ORDER, "vault_id", "uri").distinct()
    )
    parts = struct(uris.path(uri).alias("path"), uris.parameters(uri).alias("query"))
    query = col("_parts.query")
    parsed_df = add_events.withColumn(
        "_parts", evaluate_once(when(uris.has_scheme(uri, SCHEME), parts))
    ).withColumns(
        {
            "account_name": regexp_replace("_parts.path", r"\A(/totp/)?/?", ""),
            "issuer": uris.get_first_parameter(query, "issuer"),
            "secret": uris.get_first_parameter(query, "secret"),
        }
    )
    status = "CASE WHEN account_name IS NULL THEN 'invalid_uri' WHEN secret = '' THEN 'no_secret' ELSE 'accepted' END"
    issuer = (
        when(col("issuer") != "", col("issuer"))
        .when(
            col("account_name").contains(":"), substring_index("account_name", ":", 1)
        )
        .otherwise(UNKNOWN_ISSUER)
    )
    account_cols = {
        "issuer": issuer,
        "account_name": col("account_name"),
        "secret": col("secret").cast("binary"),
    }
    return parsed_df.withColumn("status", expr(status)).select(
        *ORDER,
        "vault_id",
        "status",
        *[
            when(col("status") == "accepted", value).alias(name)
            for name, value in account_cols.items()
        ],
    )
