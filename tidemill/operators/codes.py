"""Compute the one-time codes (TOTP) displayed for vault view events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    inline,
    isnull,
    length,
    lit,
    struct,
    substring,
    timestamp_seconds,
    when,
)

from tidemill.functions import crypto
from tidemill.functions import one_time_codes as otp
from tidemill.functions.binding import evaluate_once
from tidemill.operators import enrolments, vaults
from tidemill.operators.enrolments import ORDER
from tidemill.operators.joins import fan_out_join, lookup_join, with_group_totals
from tidemill.operators.sequences import with_running_columns
from tidemill.workspace import spooled

# Display settings: label column widths, and the remaining seconds at which the countdown changes colour.
ISSUER_WIDTH = 19
NAME_WIDTH = 25
ELLIPSIS = "..."
CRITICAL_SECONDS = 5
WARNING_SECONDS = 10

# Views are joined to accounts by page, so an early view is never paired with the many accounts added after it.
ACCOUNTS_PER_PAGE = 64
# Views in the same period share their codes, so they are batched into one row per range of this many event ids.
IDS_PER_BURST = 1 << 16


def get_view_events(events: DataFrame) -> DataFrame:
    return events.filter("kind = 'view'").select(*ORDER, "vault_id")


def codes_at_views(view_events: DataFrame, vault_files: DataFrame) -> DataFrame:
    """Return each stored account's code for each distinct view of its vault, skipping vaults that fail to unlock."""
    batch_key = struct(
        otp.get_time_step("happened_at").alias("period"),
        expr(f"event_id div {IDS_PER_BURST} AS ids"),
    )
    view_batches = view_events.groupBy("vault_id", batch_key.alias("_burst")).agg(
        collect_set(struct("event_id")).alias("_views")
    )
    joined = fan_out_join(
        view_batches, _get_signing_keys(vault_files), ["vault_id"], "_burst"
    )
    codes = joined.withColumn(
        "code", otp.generate_totp(col("signing_key"), col("_burst.period"))
    )
    return codes.select(inline("_views"), "account_no", "vault_id", "code")


def codes_per_period(view_events: DataFrame, vault_files: DataFrame) -> DataFrame:
    """Return one code per stored account and period in which its vault was viewed, with the view count.

    Only the viewed vaults are unlocked.
    """
    period = otp.get_time_step("happened_at").alias("_period")
    view_counts = view_events.groupBy("vault_id", period).agg(
        count("*").alias("view_count")
    )
    viewed_files = vault_files.join(
        view_events.select("vault_id").distinct(), "vault_id", "left_semi"
    )
    joined = fan_out_join(
        view_counts, _get_signing_keys(viewed_files), ["vault_id"], "_period"
    )
    window_start = timestamp_seconds(col("_period") * otp.PERIOD_SECONDS)
    code = otp.generate_totp(col("signing_key"), col("_period"))
    return joined.select(
        "vault_id",
        "account_no",
        window_start.alias("window_start"),
        "view_count",
        code.alias("code"),
    )


def add_up_periods(periods: DataFrame) -> DataFrame:
    """Merge :func:`codes_per_period` results from multiple batches, summing their view counts."""
    aggregations = F.sum("view_count").alias("view_count"), F.max("code").alias("code")
    return periods.groupBy("vault_id", "account_no", "window_start").agg(*aggregations)


def render_screens(events: DataFrame, vault_files: DataFrame) -> DataFrame:
    """Return one row per view and account in the vault at that time, with its code, countdown and labels.

    Accounts with a duplicate key all show the code of the last account with that key. Only their rows are
    shuffled after views are joined to accounts.
    """
    writable_vaults = vaults.unlock(vault_files).filter("writable")
    add_events = enrolments.parse(events).filter("status = 'accepted'")
    timeline = spooled(_build_timeline(events, add_events, writable_vaults))

    account_cols = ["vault_id", "account_no", "issuer", "account_name", "secret"]
    added_accounts = add_events.join(
        timeline.filter("is_add").selectExpr("event_id", "last_no AS account_no"),
        "event_id",
    )
    all_accounts = (
        vaults.accounts(writable_vaults)
        .select(*account_cols)
        .union(added_accounts.select(*account_cols))
    )
    keyed_accounts = all_accounts.withColumn("_key", enrolments.account_key())
    account_rows = with_group_totals(
        keyed_accounts, ["vault_id", "_key"], "account_no", _namesakes=count("*")
    ).select(
        "vault_id",
        "account_no",
        expr(f"account_no div {ACCOUNTS_PER_PAGE} AS _page"),
        when(col("_namesakes") > 1, col("_key")).alias("_shared_key"),
        _truncate_label("issuer", ISSUER_WIDTH).alias("issuer_label"),
        _truncate_label("account_name", NAME_WIDTH).alias("name_label"),
        otp.derive_signing_key(col("secret")).alias("signing_key"),
    )
    view_pages = timeline.filter("NOT is_add AND last_no >= 0").selectExpr(
        "*", f"explode(sequence(0, last_no div {ACCOUNTS_PER_PAGE})) AS _page"
    )
    screen_rows = fan_out_join(
        view_pages, account_rows, ["vault_id", "_page"], "event_id"
    ).filter("account_no <= last_no")
    # Prevent the filters below from being pushed down through the join, so both branches reuse the same shuffles.
    screen_rows = screen_rows.withColumn(
        "_shared_key", evaluate_once(col("_shared_key"))
    )
    screen_rows = screen_rows.withColumn(
        "code", otp.generate_totp(col("signing_key"), otp.get_time_step("happened_at"))
    )
    key_window = Window.partitionBy("event_id", "_shared_key").orderBy(
        desc("account_no")
    )
    duplicate_key_rows = screen_rows.filter("_shared_key IS NOT NULL").withColumn(
        "code", first("code").over(key_window)
    )
    screen_rows = screen_rows.filter("_shared_key IS NULL").union(duplicate_key_rows)

    seconds_left = otp.get_seconds_remaining("happened_at")
    band = (
        when(seconds_left <= CRITICAL_SECONDS, "critical")
        .when(seconds_left <= WARNING_SECONDS, "warning")
        .otherwise("normal")
    )
    return screen_rows.select(
        "event_id",
        "account_no",
        "vault_id",
        "issuer_label",
        "name_label",
        "code",
        seconds_left.alias("seconds_left"),
        band.alias("band"),
    )


def count_vault_defects(vault_files: DataFrame) -> DataFrame:
    """Count the accounts with each type of defect, for every vault that can be unlocked.

    ``unusable`` accounts have a secret that cannot generate a code. ``shadowed`` accounts share their key with a
    later account that has a different secret, and show its code. ``reused_nonces`` counts secrets encrypted with
    the same nonce as another, which compromises the encryption of both.
    """
    accounts = vaults.accounts(
        vaults.unlock(vault_files).filter("status = 'open'")
    ).select(
        "vault_id",
        "account_no",
        enrolments.account_key().alias("_key"),
        crypto.fingerprint(otp.decode_base32(col("secret").cast("string"))).alias(
            "_secret"
        ),
        substring("encrypted_secret", 1, crypto.NONCE_SIZE).alias("_nonce"),
    )
    # All of a vault's accounts come from a single input row, so they fit in one task.
    key_window = Window.partitionBy("vault_id", "_key").orderBy(desc("account_no"))
    resolved_accounts = accounts.repartition("vault_id").withColumn(
        "_shown", first("_secret").over(key_window)
    )
    return resolved_accounts.groupBy("vault_id").agg(
        count("*").alias("accounts"),
        count_if(isnull("_secret")).alias("unusable"),
        count_if(~col("_secret").eqNullSafe(col("_shown"))).alias("shadowed"),
        (count("*") - count_distinct("_nonce")).alias("reused_nonces"),
    )


def _build_timeline(
    events: DataFrame, add_events: DataFrame, writable_vaults: DataFrame
) -> DataFrame:
    """Return view and accepted add events with ``last_no``, the vault's highest account number after each event."""
    timeline_events = (
        get_view_events(events).distinct().withColumn("is_add", lit(False))
    )
    timeline_events = timeline_events.union(
        add_events.select(*ORDER, "vault_id", lit(True))
    )
    running_counts = with_running_columns(
        timeline_events,
        ["vault_id"],
        ORDER,
        totals={"_adds": col("is_add").cast("int")},
        spread_like=events,
    )
    return lookup_join(
        running_counts,
        writable_vaults.select("vault_id", "account_count"),
        ["vault_id"],
        "inner",
    ).selectExpr(
        *ORDER,
        "vault_id",
        "is_add",
        "int(coalesce(account_count, 0) + _adds - 1) AS last_no",
    )


def _get_signing_keys(vault_files: DataFrame) -> DataFrame:
    accounts = vaults.accounts(
        vaults.unlock(vault_files, needs_salt=False).filter("status = 'open'")
    )
    return accounts.select(
        "vault_id",
        "account_no",
        otp.derive_signing_key(col("secret")).alias("signing_key"),
    )


def _truncate_label(col_name: str, width: int) -> Column:
    truncated = concat(substring(col_name, 1, width - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(col_name) > width, truncated).otherwise(col(col_name))
