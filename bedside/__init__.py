"""bedside: Spark jobs over nested intensive-care patient records.

The package turns nested patient documents into flat tables, scores them with
seven respiratory-distress flags, selects and enriches cohorts from a bed
roster, and keeps a versioned heart-rate / respiratory-rate history that grows
from repeated census captures, in batch or with Structured Streaming.

Everything is expressed with DataFrame operations and built-in column
functions, so Catalyst plans the scans, joins and aggregations.
"""

from bedside.session import configure, work_dir

__all__ = ["configure", "work_dir"]
