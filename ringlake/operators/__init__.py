"""Domain-agnostic DataFrame operators for rules, change data capture, joins and graphs."""
