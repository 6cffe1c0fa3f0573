"""Reusable DataFrame operators."""

from civicmart.operators.audit import AUDIT_COLUMNS, with_audit_columns
from civicmart.operators.dedupe import first_row_per_group
from civicmart.operators.lookup import lookup_key
from civicmart.operators.sampling import hash_sample
from civicmart.operators.sequential_ids import with_sequential_ids

__all__ = [
    "AUDIT_COLUMNS",
    "first_row_per_group",
    "hash_sample",
    "lookup_key",
    "with_audit_columns",
    "with_sequential_ids",
]
