"""adshelf: daily product recommendations for advertisers, on Spark.

Turns product-view and ad-interaction logs into daily top-k product lists per
active advertiser (by click-through rate and by views), keeps them in a dated
store with upsert semantics, and answers lookup, history, statistics and
reporting queries over the store, the logs and the service's request log.
"""

__version__ = "0.1.0"
