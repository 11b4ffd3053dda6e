"""profilesmith: daily audience and interest profiling on Spark.

Two families of jobs:

* **Audience profiles** link each business entity (``bpin``) to user accounts
  through devices on one snapshot day and summarise the linked audience as a
  ``value:count`` histogram for each of 16 user attributes.
* **Interest profiles** sum each user's daily ``tag:weight`` lists in seven
  dimensions over three trailing horizons (31, 91 and 366 days) and rank the
  tags by weight.

Everything is expressed with DataFrame and Spark SQL built-ins so Catalyst
prunes columns, pushes ``dt`` filters into the scan and plans partial
aggregation. The package layout:

``functions``  column expressions (first values, token parsing, dates)
``sources``    readers for the snapshot tables and the raw interest log
``operators``  DataFrame -> DataFrame building blocks
``sinks``      partitioned-table publishing, retention and exports
``plans``      end-to-end jobs with their parameters resolved
``streaming``  Structured Streaming variants of the log jobs
"""

__all__ = ["config"]
