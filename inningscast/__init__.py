"""Forecasting a cricket innings' final total from the state of play, on Spark.

The package loads and cleans a ball-by-ball archive, profiles it, encodes
teams, splits by season, fits and compares regressors, scores requested match
states with a predicted total and range, and follows a live ball feed with
Structured Streaming.

Layout:

* ``sources``    reading the tables and binding columns by name
* ``functions``  column expressions shared by every job
* ``operators``  DataFrame -> DataFrame building blocks
* ``models``     least squares, boosting and tree regressors
* ``plans``      whole jobs that take a SparkSession and a data folder
* ``streaming``  incremental jobs over the live feed and forecast requests
"""

__version__ = "0.1.0"
