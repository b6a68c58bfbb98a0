"""sporecast: categorical Naive Bayes classification of specimen tables on Apache Spark.

The package loads raw specimen uploads and web pages, cleans and imputes
tables, makes reproducible stratified or time-based hold-out splits, trains
categorical Naive Bayes models as DataFrame aggregations, evaluates and gates
them, and validates and scores prediction requests in batch or with
Structured Streaming.

Sub-packages:

* ``functions`` - column expressions shared by every job (name quoting,
  NaN handling, UTC calendar fields, null tokens).
* ``sources`` - readers for project tables, delimited text, HTML tables and
  raw uploaded files.
* ``operators`` - the reusable building blocks: cleaning, splitting,
  training, scoring, evaluation, request validation and sketches.
* ``plans`` - the jobs a data team runs on the specimen tables, composed
  from the operators.
* ``streaming`` - Structured Streaming versions of the serving and
  ingestion jobs.
"""

__version__ = "0.1.0"
