"""Relational building blocks that Spark does not give as one call.

* ``relational`` - bounded size probes and size-checked broadcast hints,
  positional unions, NULL-aware group counts, sorted string lists;
* ``ranking``    - competition ranks and top-k with ties from value histograms;
* ``approx``     - distinct-count and percentile sketches, Bernoulli samples,
  heavy hitters;
* ``graph``      - connected components of a membership graph by label
  propagation.
"""
