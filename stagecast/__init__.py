"""Purchase-funnel analytics on Spark.

Turns web-analytics report pages into keyed landing tables, decodes them into
typed visitor, session, hit and product tables, keeps the complete sessions
and visitors, builds scaled and ordered model features, scores visitors with
a two-level recurrent model and serves the scores as lookups, daily
statistics and targeting audiences.
"""

__version__ = "0.1.0"
