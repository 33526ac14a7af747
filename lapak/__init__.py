"""lapak: a PySpark catalog engine for second-hand phone listings.

It turns stored web pages and delimited listing files into a deduplicated,
time-ordered catalog: link canonicalization, listing extraction, source-table
upserts, phone-model recognition, condition rating, incremental catalog
maintenance, search and export. Every step is a DataFrame operator.
"""

import sys

try:
    # Executors then receive this package's functions with the job, so
    # Python workers need not have it installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass

CATALOG_COLUMNS = [
    "link",
    "title",
    "price",
    "description",
    "timestamp",
    "source",
    "phone_type",
    "condition_rating",
    "condition_reason",
]
SOURCE_COLUMNS = ["link", "title", "price", "description", "timestamp"]
RATINGS = ["Excellent", "Good", "Fair", "Poor", "Unknown"]
MARKETPLACES = ["market_a", "pasar_b"]
