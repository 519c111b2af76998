"""Transform: build and stage the customer table from the three typed input stages."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgermart.plans.customers import customer_table, with_stored_names
from ledgermart.sources.schemas import ANALYTICS, TRANSACTIONS, USERS
from ledgermart.storage.stages import StageStore

INPUT_STAGES = (USERS.name, ANALYTICS.name, TRANSACTIONS.name)
CUSTOMERS_STAGE = "customers"


def transform(
    stages: StageStore, run_time: datetime | None = None, keep_inputs: bool = False
) -> DataFrame:
    """Build and stage the customer table at `run_time` (default: now), and return the staged data.

    The input stages are removed after a successful write, unless `keep_inputs` is set.
    """
    users, analytics, transactions = map(stages.read, INPUT_STAGES)
    customers = customer_table(users, analytics, transactions, run_time)
    staged_df = stages.write(CUSTOMERS_STAGE, with_stored_names(customers))
    if not keep_inputs:
        stages.remove(*INPUT_STAGES)
    return staged_df
