"""Customer affinity scoring and campaign audience selection on Spark.

The package turns broadcast-driven sales into per-customer affinity scores
(how much more a customer buys from a presenter, show brand, brand or
department than the whole population does) and turns published scores,
lifetime values and contacts into prioritised, de-duplicated contact lists.

Subpackages:

* ``functions`` – column expressions shared by every job (text
  normalisation, ISO-week arithmetic, decimal rounding, repeatable sampling).
* ``sources`` – declared schemas, readers and writers.
* ``operators`` – DataFrame-to-DataFrame building blocks.
* ``plans`` – whole jobs composed from the operators.
* ``streaming`` – Structured Streaming versions of the scoring feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
