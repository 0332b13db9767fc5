"""Storage for vault documents, one per vault. Encryption keys are passed to each call and never persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemill.operators import enrolments, vaults
from tidemill.operators.joins import lookup_join
from tidemill.sources.commit_log import Step
from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.table import Table
from tidemill.workspace import spooled


class VaultStore:
    """A versioned vault store. Each enrolment run is a single commit containing only the changed documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.documents = KeyedTable(spark, f"{path}/vaults", ["vault_id"], ["revision"])
        self.refused = Table(spark, f"{path}/refused_adds")

    def load_once(self, files: DataFrame) -> None:
        """Load the initial documents unless the table already exists."""
        if not self.documents.exists():
            self.documents.save(
                files.select("vault_id", lit(0).alias("revision"), "body")
            )

    def enrol(self, keys: DataFrame, events: DataFrame, step: Step) -> int:
        """Enrol the accounts in ``events`` unless ``step`` was already applied, and return the version it committed."""
        if not self.documents.has_applied(step):
            files = self._files(keys)
            files = files.join(spooled(vaults.check_writable(files)), "vault_id")
            validated_df = spooled(
                vaults.validate_and_encrypt_enrolments(enrolments.parse(events), files)
            )
            updated_df = vaults.enrol(files.filter("writable"), validated_df)
            self.refused.append(
                validated_df.select("event_id", "vault_id", "reason").dropna(), step
            )
            self.documents.append(
                updated_df.withColumn("revision", lit(self.documents.head().number)),
                step,
            )
        return self.documents.version_after(step)

    def accounts(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the accounts of vaults that can be decrypted, each with the digest of its secret."""
        accounts_df = spooled(vaults.verify_accounts(self._files(keys, version)))
        undecryptable_vaults = (
            accounts_df.filter("secret_sha256 IS NULL").select("vault_id").distinct()
        )
        return lookup_join(accounts_df, undecryptable_vaults, ["vault_id"], "left_anti")

    def _files(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        return self.documents.read(version).join(
            keys.select("vault_id", "vault_key"), "vault_id", "left"
        )
