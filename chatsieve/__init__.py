"""chatsieve: Spark jobs for scoring chat messages for propaganda and for
preparing, profiling and training on the text corpora behind the scorer.

Sub-packages:

* ``functions``  - ``Column -> Column`` text expressions (cleaners, tokenizers).
* ``sources``    - reading and writing topics, archives and line corpora.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``streaming``  - the live message stages and their exactly-once sinks.
* ``plans``      - the named jobs, each a function of ``(spark, data_dir)``.

No Spark session is created at import time; every job takes one.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
