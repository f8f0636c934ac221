"""lakestar: a Spark-native arrivals data lake.

Raw monthly admission records and a handful of messy lookup sources are turned
into a checked, incrementally loaded star schema (one fact, three dimensions),
with profiling, sampling, fuzzy port-to-airport matching, clustering and the
analytic reports that sit on top of the star.

Layout:

* ``functions``  -- Column expressions: text repair, bands, dates, hashed keys.
* ``operators``  -- DataFrame -> DataFrame building blocks (joins with checked
  broadcasts, top-k, quality checks, profiling, sampling, token matching,
  k-means labelling, code-list parsing, sketches, alias closure).
* ``sources``    -- table readers and the lake's datasets (stage, check, publish).
* ``plans``      -- the domain jobs composed from the operators.
* ``streaming``  -- Structured Streaming versions of the arrival jobs.
"""

__version__ = "0.1.0"
