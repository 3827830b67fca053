"""Book-catalogue analytics on Spark.

Turns stored listing pages or raw CSV exports into a deduplicated, typed book
table, reports on the quality of that table, and computes category statistics,
rating distributions, publication-year trends and rankings of books and
authors.  Every operator is a ``DataFrame -> DataFrame`` transform built from
Spark's own expressions, so Catalyst plans, prunes and distributes the work.

Sub-packages:

* ``functions``  column expressions (NA tokens, Unicode strip, number parsing)
  and the two small per-row helpers Spark has no built-in for (HTML items,
  CSV records);
* ``sources``    table readers, CSV files and CSV export bodies;
* ``operators``  cleaning, reports, profiles, crawl selection and audits;
* ``plans``      named queries of ``(spark, root)`` over a folder of tables;
* ``streaming``  Structured Streaming versions of the collection and cleaning.
"""

__version__ = "0.1.0"
