"""podium: a Spark-native engine for tabular binary classification of race results.

The library turns motor-racing result feeds into a race-winner classifier and keeps
every step distributed: reading typed source tables, de-duplicating re-delivered rows,
joining dimensions, encoding categories, exact stratified splits, class-weighted
MLlib training, exact evaluation (confusion cells, metrics, ROC curves and AUC), run
records, prediction tables, data-quality checks and Structured Streaming upserts.

Sub-packages:

- ``podium.sources``   declared schemas, source readers and the table store
- ``podium.functions`` column expressions (strict dates, ratios, text normal forms)
- ``podium.operators`` reusable DataFrame operators (dedup, codes, split, evaluation, models)
- ``podium.plans``     the racing jobs built from those operators
- ``podium.streaming`` streaming versions of the results-feed jobs
"""

__version__ = "0.1.0"
