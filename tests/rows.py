"""Row factories for the raw tables, with defaults for any fields a test omits."""

import json
from datetime import datetime

from ledgermart.functions.times import epoch_seconds

DEFAULT_TIMESTAMP = "2021-03-01 12:00:00"


def make_timestamp(iso_timestamp: str) -> dict[str, int]:
    """Convert an ISO timestamp to the epoch-seconds format used in the app's documents."""
    return {"_seconds": epoch_seconds(datetime.fromisoformat(iso_timestamp))}


def make_ledger_entry(
    event_id,
    user,
    kind="credit",
    amount=1,
    at=DEFAULT_TIMESTAMP,
    operation="CREATE",
    of=None,
    **fields,
) -> tuple:
    """Build a ledger changelog row for document ID `of` (derived from `event_id` by default)."""
    document = {"user_id": user, "transaction_type": kind, "amount": amount, **fields}
    data = None if operation == "DELETE" else json.dumps(document)
    return event_id, at, f"users/{user}/entries", of or f"d{event_id}", operation, data


def make_profile_snapshot(
    event_id, user, at=DEFAULT_TIMESTAMP, operation="UPDATE", **fields
) -> tuple:
    """Build a profile changelog row."""
    data = None if operation == "DELETE" else json.dumps({"id": user, **fields})
    return event_id, at, user, operation, data


def make_app_event(
    row_id,
    user,
    event_name="screen_view",
    at=DEFAULT_TIMESTAMP,
    device=None,
    city="Port",
) -> tuple:
    """Build an app usage event row."""
    return row_id, at, event_name, user, device, "en-us", city, "1.0.0", "A3"
