"""DataFrame operators of the equity pipeline, grouped by subject."""
