"""Drug-safety case analytics on Spark: from raw report extracts to severity triage."""

__version__ = "0.1.0"
