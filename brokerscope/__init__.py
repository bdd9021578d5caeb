"""brokerscope: real-estate listing analytics on Apache Spark.

The package turns a raw crawl feed of nested JSON listings into a flat listing
store, curates the target city's brokered listings (prices in millions, price
and area bands) and publishes distinct-broker reports by district, purpose,
property type, price segment, area band and day.

Everything is a plain function from DataFrames or Columns to DataFrames or
Columns.  Importing the package starts nothing; the caller owns the session.
"""

__all__ = ["schemas"]
