"""Column expressions and small DataFrame helpers shared by the operators."""

from ledgerlink.functions.text import (
    fold_case,
    message,
    norm,
    search_words,
    term_form,
    term_key,
)
from ledgerlink.functions.ranking import allocate_ids, ordered_collect, rank_within

__all__ = [
    "allocate_ids",
    "fold_case",
    "message",
    "norm",
    "ordered_collect",
    "rank_within",
    "search_words",
    "term_form",
    "term_key",
]
