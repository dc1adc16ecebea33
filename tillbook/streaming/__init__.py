"""Tables that are updated incrementally as new exports arrive."""
