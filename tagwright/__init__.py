"""tagwright: question tagging at scale on Spark.

Selects recent, answered, well-scored questions, strips their markup, normalises
their text, learns one logistic regression per frequent tag over TF-IDF
features, and tags new text in batch or as a Structured Streaming job.

Layout:

* ``functions``  Column -> Column building blocks (text, tags, hashing).
* ``operators``  DataFrame -> DataFrame steps (selection, tags, features, model).
* ``sources``    readers and writers with explicit schemas (questions, requests,
                 lexicons, snapshots, model bundles).
* ``plans``      end-to-end jobs and reports built from the operators.
* ``streaming``  Structured Streaming jobs over the same operators.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
