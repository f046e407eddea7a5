"""The shop's standard reports: listings, filters, aggregations and joins."""
