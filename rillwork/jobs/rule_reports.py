"""Report the invalid rules that a job has skipped."""

import logging

from rillwork.operators.rules import RuleSet
from rillwork.sinks.store import Store, Table
from rillwork.sources.bounded import from_records

INVALID_RULES = Table(
    "invalid_rules", "rule_id bigint, rule_text string, problem string"
)

_log = logging.getLogger(__name__)


def report_invalid_rules(
    rule_set: RuleSet, store: Store, table: str = INVALID_RULES.name
) -> None:
    """Log any invalid rules and overwrite `table` with them and their validation errors."""
    if rule_set.invalid:
        _log.warning(
            "skipping invalid rules %s", [rule.rule_id for rule in rule_set.invalid]
        )
    invalid_rules = from_records(store.spark, rule_set.invalid, INVALID_RULES.columns)
    store.commit([INVALID_RULES.named(table).replace(invalid_rules)])
