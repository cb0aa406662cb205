"""gmpflow: Spark jobs that turn landed IPO report feeds into a clean master table,
a grey-market-premium change log and listing-price forecasts.

Every public function takes and returns Spark DataFrames; nothing collects table rows
to the driver except model fitting and the small counts a job reports.
"""

__version__ = "0.1.0"
