"""Spark operators of the funnel: decode, conform, features, scoring, serving and reporting."""
