"""Spark-native analytics for a national company registry export.

The registry arrives as three headerless ``;``-separated tables (companies,
establishments, partners), a status-change feed and raw export lines.  This
package types them, checks their quality, joins, aggregates and ranks them,
publishes them in several file layouts and follows the status feed as a
stream.  Everything is expressed with Spark DataFrames and Spark SQL so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
