"""pricelake: a PySpark engine for grocery catalogues and price history.

Landed retailer responses become uniform items, items are cleaned and loaded
into a nine-table catalogue (dimensions, current offers, change history), and
search, comparison and price-history questions are answered as DataFrame jobs
over Parquet.
"""

from pricelake.catalog import Catalog, TABLES

__all__ = ["Catalog", "TABLES"]
