"""Pattern matching over event sequences."""

from rillwork.operators.patterns.definition import Compare, Pattern
from rillwork.operators.patterns.matcher import Matcher
from rillwork.operators.patterns.paths import Outcome

__all__ = ["Compare", "Matcher", "Outcome", "Pattern"]
