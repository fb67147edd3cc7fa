"""Reusable DataFrame operators: nothing here knows about racing columns.

- ``dedup``     latest version per key and repeated rows, as map-side-combined aggregations
- ``joins``     dimension joins with renamed columns and row-count-checked broadcasts
- ``running``   running totals within (group, bucket) windows plus per-bucket offsets;
                quantile, hash-prefix and text-prefix buckets
- ``codes``     category dictionaries: distinct values ranked by code point, -1 for unknown
- ``split``     exact stratified split by seeded hash order, approximate split, class weights
- ``evaluate``  confusion cells, exact and bounded-approximate metrics, AUC and ROC curves,
                model comparison
- ``models``    class-weighted logistic regression and random forest pipelines, scoring
"""
