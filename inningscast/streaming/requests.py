"""Streaming answers to forecast requests.

The saved linear model is loaded once when the stream starts; each request
is scored by a native column expression (no Python per row) and appended to
the forecasts table by Spark's file sink, which commits each micro-batch
exactly once against the stream's checkpoint. A restarted stream skips the
requests it has already answered.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from inningscast.models.linear import LinearScoreModel
from inningscast.sources.tables import MATCH_STATES_SCHEMA, stream_table


def answer_requests(spark: SparkSession, source: str, model_path: str, root: str,
                    max_files_per_trigger: int | None = None) -> str:
    """Score every available request and return the answers table's path."""
    from inningscast.plans.modeling import score_states
    model = LinearScoreModel.load(spark, model_path)
    answers = posixpath.join(root, "answers")
    requests = stream_table(spark, source, MATCH_STATES_SCHEMA, max_files_per_trigger)
    query = (score_states(requests, model).writeStream.format("parquet")
             .option("path", answers)
             .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return answers
