"""starmart: a dimensional sales warehouse built as Spark DataFrame jobs.

The package loads operational source tables into typed staging tables, builds
star-schema dimensions, facts and data marts, checks their integrity, keeps a
type 2 employee history, manages month-partitioned sales tables with rolling
retention, reads and changes remote tables over JDBC, hashes password columns
in bulk and answers the sales, supplier, customer, inventory and statement-log
reports of the warehouse.

Layout:

* ``sources``   -- reading source tables, the versioned table store, JDBC.
* ``functions`` -- column expressions (dates, money, hashing).
* ``operators`` -- reusable DataFrame operators (surrogate keys, quality
  checks, row changes, type 2 history, hierarchies).
* ``plans``     -- the warehouse, mart, report and maintenance plans as
  DataFrame-to-DataFrame functions.
* ``streaming`` -- Structured Streaming versions of the incremental loads.
* ``jobs``      -- one function per runnable job, taking a Spark session and
  the folder holding the source tables.
"""

__version__ = "0.1.0"
