"""DataFrame operators of the calibration jobs: filters, cleaning, rules, keys,
merges, reshaping, joins, aggregates and orderings."""
