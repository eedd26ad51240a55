"""cumulus: warehouse modeling and product analytics as Spark DataFrame jobs.

Operators (``cumulus.operators``) are pure ``DataFrame -> DataFrame`` building
blocks: cumulative snapshots, type 2 history, property graphs, activity date
lists and bitmaps, reduced monthly facts, growth accounting, funnels,
grouping-set reports, rolling windows, experiment readouts and table layout.
Jobs (``cumulus.plans``) wire the stored tables through those operators and
write the resulting tables; ``cumulus.streaming`` holds the Structured
Streaming jobs over the raw hit topic.
"""

__version__ = "0.1.0"
