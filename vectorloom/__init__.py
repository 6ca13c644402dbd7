"""vectorloom: feature engineering and multiclass classification on Spark.

Event-level tables (click logs, receipt lines) are rolled up into one feature
vector per entity with DataFrame expressions and stock ``pyspark.ml`` stages,
then fed to random-forest and logistic classifiers and scored with log loss,
accuracy and tuning curves.

Sub-packages:

* ``functions`` - column expressions and aggregates (word bags, signed tokens).
* ``sources``   - readers and writers (CSV, Parquet, raw delimited text).
* ``operators`` - table operators: relational steps, text and vector
  features, sampling, models, metrics and approximate statistics.
* ``plans``     - end-to-end jobs that read the input tables and compose the
  operators; each takes ``(spark, data_dir)``.
* ``streaming`` - incremental versions of the roll-up and the raw-text ingest.
"""

__version__ = "0.1.0"
