"""marquee: a Spark-native bronze/silver/gold model for title catalogs.

Delivered catalog records (films and series) are merged into current rows,
cleaned and deduplicated into one row per title, split into director,
country, genre and performer bridge tables, and published as reporting
views and analytical answers. Everything is expressed with DataFrame
operations so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
