"""galecast: county severe-weather risk analytics on Apache Spark.

The package turns decades of storm-event records and recent hail, tornado and
wind spot reports into county risk profiles, rule-based scores and alerts,
prompts and batch model inference, embeddings and similar-county searches.
Every job is a DataFrame-to-DataFrame function, so Catalyst plans it and the
work is spread over the cluster.
"""

from galecast.config import DEFAULT_AS_OF, KEY

__all__ = ["DEFAULT_AS_OF", "KEY"]
