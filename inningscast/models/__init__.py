"""Regressors for the final innings total.

* ``linear``    least squares from per-team-pair sufficient statistics
* ``boosting``  AdaBoost.R2 over weighted least-squares members
* ``trees``     decision tree and random forest from ``pyspark.ml``
* ``evaluate``  error metrics as one aggregate
"""
