"""textlens: analyse, vectorise and classify labelled text corpora on Apache Spark.

The package is organised by the kind of work a piece of code does:

* ``textlens.sources``   readers and writers for tables and text file formats
* ``textlens.functions`` Column expressions (tokenising, padding, labels, ...)
* ``textlens.operators`` DataFrame-to-DataFrame operators (term statistics,
  dictionaries, features, models, metrics, scoring)
* ``textlens.plans``     complete jobs that read a data folder and return a result
* ``textlens.streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
