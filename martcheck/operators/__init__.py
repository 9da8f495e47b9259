"""Reusable DataFrame operators: reconciliation checks, positional numbering and joins."""

from martcheck.operators.compare import (
    check_constants,
    check_counts,
    check_rows,
    check_schema,
    diff_rows,
    typed_expected_rows,
)
from martcheck.operators.joins import left_join_split
from martcheck.operators.ordering import with_positions
from martcheck.operators.verdict import VERDICT_COLUMNS, error_code, error_verdict

__all__ = [
    "check_constants",
    "check_counts",
    "check_rows",
    "diff_rows",
    "typed_expected_rows",
    "left_join_split",
    "with_positions",
    "VERDICT_COLUMNS",
    "error_code",
    "error_verdict",
]
