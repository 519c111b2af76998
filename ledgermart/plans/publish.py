"""Write-audit-publish: audit each new customer table version before exposing it to readers."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgermart.storage.versions import VersionedTable


class AuditResult(NamedTuple):
    """A candidate version's audit outcome and the number of current users missing from it."""

    version: str
    published: bool
    lost_users: int


def write_audit_publish(
    table: VersionedTable,
    candidate_df: DataFrame,
    label: str = "run",
    allowed_lost_users: int = 0,
) -> AuditResult:
    """Write a candidate version and publish it unless it is empty or drops too many users.

    The audit runs on the written data. Its result is stored with the candidate version, whether
    or not that version is published.
    """
    version = table.propose(candidate_df, label)
    written_df, lost_users = table.read(version), 0
    if table.current():
        current_users = table.read().select("user_id").dropna().distinct()
        lost_users = current_users.join(written_df, "user_id", "left_anti").count()
    audit = AuditResult(
        version,
        lost_users <= allowed_lost_users and not written_df.isEmpty(),
        lost_users,
    )
    table.note(version, audit._asdict())
    if audit.published:
        table.publish(version)
    return audit
