"""Graph analysis of accounts linked by shared identifiers or trade credit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.fields import FieldSpec
from ledgermart.operators.graphs import connected_components, page_rank
from ledgermart.operators.joins import skew_safe_join
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

_CONTACT_FIELDS = (
    FieldSpec("phone", ("business_card", "mobile_no")),
    FieldSpec("other_phone", ("business_card", "alternate_mobile_no")),
    FieldSpec("push_token", ("fcm_token",)),
)


def linked_accounts(raw_users: DataFrame, raw_analytics: DataFrame) -> DataFrame:
    """Group users connected by shared phone numbers, push tokens or devices.

    Users sharing an identifier are linked only to the smallest user ID among them, so the edge
    count is linear rather than quadratic. Each group's ID is its smallest user ID.
    """
    identifiers = materialize(_extract_identifiers(raw_users, raw_analytics))
    valid_identifiers = identifiers.where("identifier != ''")
    shared_identifiers = (
        valid_identifiers.groupBy("kind", "identifier")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = skew_safe_join(
        valid_identifiers, shared_identifiers, ["kind", "identifier"]
    ).selectExpr("user_id AS source", "target")
    users = identifiers.selectExpr("user_id AS node").distinct()
    components = materialize(connected_components(users, edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    user_groups = skew_safe_join(components, groups, ["component"])
    return user_groups.selectExpr("node AS user_id", "group_id", "group_size")


def trade_credit_rank(
    raw_transactions: DataFrame, raw_users: DataFrame, iterations: int
) -> DataFrame:
    """Compute each shop's PageRank and creditor count in the shop-to-shop credit graph."""
    profiles = records.documents(raw_users, schemas.PROFILE_ID)
    shops = materialize(profiles.selectExpr("id AS node").dropna().distinct())
    fields = (
        schemas.USER_ID,
        schemas.CUSTOMER_ID,
        schemas.TRANSACTION_TYPE,
        schemas.EXACT_AMOUNT,
    )
    credit_totals = (
        records.get_live_documents(raw_transactions, *fields)
        .where("transaction_type = 'credit' AND amount > 0 AND user_id != customer_id")
        .groupBy(F.col("user_id").alias("source"), F.col("customer_id").alias("target"))
        .agg(F.sum("amount").alias("weight"))
    )
    for endpoint in ("target", "source"):
        credit_totals = skew_safe_join(
            credit_totals, shops.toDF(endpoint), [endpoint], "left_semi"
        )
    edges = materialize(credit_totals)
    creditor_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("creditors")
    )
    ranked = page_rank(shops, edges, iterations).join(creditor_counts, "node", "left")
    return ranked.selectExpr(
        "node AS user_id", "score", "zeroifnull(creditors) AS creditors"
    )


def _extract_identifiers(raw_users: DataFrame, raw_analytics: DataFrame) -> DataFrame:
    """Return all distinct identifiers ever seen for each user, including null and empty values."""

    def normalize_phone(name: str) -> Column:
        return F.when(F.col(name).rlike("[1-9]"), F.regexp_replace(name, "[^0-9]", ""))

    contacts = (
        records.documents(raw_users, schemas.PROFILE_USER_ID, *_CONTACT_FIELDS)
        .withColumns({name: normalize_phone(name) for name in ("phone", "other_phone")})
        .selectExpr(
            "user_id",
            "stack(3, 'phone', phone, 'phone', other_phone, 'push', push_token)",
        )
        .toDF("user_id", "kind", "identifier")
    )
    devices = records.app_events(raw_analytics).selectExpr(
        "user_id", "'device'", "device_id"
    )
    return contacts.union(devices).where("user_id IS NOT NULL").distinct()
