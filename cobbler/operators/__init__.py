"""DataFrame-to-DataFrame operators over the model: lazy, no side effects."""

from cobbler.operators.audit import audit, length_summary, null_summary, rules_of, type_summary
from cobbler.operators.keys import (
    blocked_changes,
    duplicate_keys,
    orphans,
    parent_keys,
    referenced_keys,
    taken_keys,
)
from cobbler.operators.rules import (
    check_violations,
    length_violations,
    null_violations,
    type_violations,
)
from cobbler.operators.validate import judge, validate, validate_lookups

__all__ = [
    "audit",
    "blocked_changes",
    "check_violations",
    "duplicate_keys",
    "judge",
    "length_summary",
    "length_violations",
    "null_summary",
    "null_violations",
    "orphans",
    "parent_keys",
    "referenced_keys",
    "rules_of",
    "taken_keys",
    "type_summary",
    "type_violations",
    "validate",
    "validate_lookups",
]
