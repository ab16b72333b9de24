"""DataFrame transformations: conformance, joins, newest row per key, aggregates, maintenance."""
