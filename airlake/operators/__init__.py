"""DataFrame operators: rollups, joins, reports, quality rules, ordering, regression."""
