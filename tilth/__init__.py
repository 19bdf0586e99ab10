"""tilth: DataFrame-in, DataFrame-out operators that take raw worker exports,
flower measurements, point files, prediction files, training logs and digit
images through cleaning, grouped statistics, feature preparation, training,
scoring and evaluation on Spark.

Subpackages:

* ``tilth.sources``   readers and writers (text lines, JSON arrays, CSV, points,
  training logs, image records)
* ``tilth.functions`` column expressions (number parsing, arrays, hashing,
  formatting, pixel scaling)
* ``tilth.operators`` DataFrame operators (cleaning, aggregation, features,
  classifiers, clustering, metrics, network training)
* ``tilth.plans``     end-to-end jobs over the raw tables, one function per job
* ``tilth.streaming`` incremental versions of the jobs over landing folders
"""

__version__ = "0.1.0"
