"""riskframe: order planning and trade-risk analytics on Spark.

The package turns tables and streams of trade ideas, accounts, option
contracts, broker acknowledgements and order lifecycle events into sized
plans, order requests, risk records and book reports. It only reads and
writes tables; it never contacts a broker.

Layout:

* ``functions``  - column expressions shared by the operators (rounding,
  broker text numbers, ticket tokens, order sides).
* ``sources``    - declared schemas, typed scans and idempotent sinks.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - the named queries and end-to-end jobs built from them.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
