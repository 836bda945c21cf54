"""Maintain the transactions table incrementally from receipt and invoice streams.

A backdated posting changes the impact of every later posting on the same line, so a line's state
is its full history. That is too large for a single state store key, so it is kept in tables of
postings and monthly balances instead. Each micro-batch recomputes a line's transactions only from
the earliest affected month onward.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import ledger, postings
from spendloom.plans.books import (
    LedgerSpec,
    post_batch,
    revalue_ledger,
    get_effective_terms,
)
from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.schemas import PREPARED_SCHEMAS
from spendloom.sources.store import TableStore, Transaction
from spendloom.streaming.runner import write_stream_to_store

TRANSACTIONS_TABLE = "live_transactions"

# Postings are append-only, so a recomputed month retains all of its previous transaction IDs.
_LIVE_LEDGER = LedgerSpec(
    TRANSACTIONS_TABLE,
    lambda df: ledger.transactions(df).select(
        PREPARED_SCHEMAS["po_transactions"].names
    ),
    ("transaction_id",),
)


def track_transactions(
    receipts_df: DataFrame,
    invoices_df: DataFrame,
    lines_df: DataFrame,
    store: TableStore,
    rules: BusinessRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``TRANSACTIONS_TABLE`` equal to the batch job's output for all postings so far.

    ``lines_df`` is read once, at startup. On restart, any changed lines are revalued first.
    """
    terms_df = get_effective_terms(
        store, postings.line_terms(lines_df, rules), _LIVE_LEDGER
    )
    revalue_ledger(store, terms_df, _LIVE_LEDGER)

    def process_batch(tx: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        post_batch(tx, batch_df, terms_df, _LIVE_LEDGER)

    postings_df = postings.union_postings(receipts_df, invoices_df)
    return write_stream_to_store(
        postings_df, store, TRANSACTIONS_TABLE, process_batch, every=every
    )
