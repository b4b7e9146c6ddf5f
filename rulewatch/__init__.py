"""rulewatch: Spark jobs for monitoring a feed of published rules, proposed rules and notices.

The package is a set of pure ``DataFrame -> DataFrame`` functions plus a few jobs that
write tables or run streams:

* ``sources``    read landed API pages, stored PDF files and the company tables.
* ``functions``  column expressions shared by the operators (JSON fields, text rules).
* ``operators``  the document layers, enrichment, company linkage, metrics, reports,
                 search and question handling.
* ``plans``      batch jobs that read a folder of tables and run one named job each.
* ``streaming``  incremental versions of the landing, silver, gold and document-view jobs.
"""

__version__ = "0.1.0"
