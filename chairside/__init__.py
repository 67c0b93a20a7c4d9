"""chairside: dental-clinic records, billing and reporting as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared table schemas, typed reads, CSV/JDBC readers, sinks, the bills store
* ``functions`` -- column expressions: folded text labels, exact rounding, names and ages
* ``operators`` -- the jobs' logic as pure functions of a ``ClinicTables`` bundle
* ``plans``     -- ``job(spark, path)`` entry points that read tables, run and publish
* ``streaming`` -- the streaming biller
"""
