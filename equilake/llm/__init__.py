"""Preparation of language-model training data: formatting, counting, scoring, joins, sharding, mixing, search, scans."""
