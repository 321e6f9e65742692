"""barforge: daily price and monthly macro features on Spark.

The library turns landed market-data fetches and macroeconomic service
responses into long-format feature tables.  Every operator is a
``DataFrame -> DataFrame`` function that runs over all series at once;
nothing loops over symbols on the driver.

Packages:

* ``barforge.functions``  column expressions and table schemas
* ``barforge.sources``    readers, bar ingest, symbol universe, macro payloads
* ``barforge.operators``  window primitives, indicators, macro operators, reports
* ``barforge.sinks``      all-or-nothing table publishing
* ``barforge.plans``      end-to-end jobs over a folder of tables
* ``barforge.streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
