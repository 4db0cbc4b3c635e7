"""Scoring requests as they arrive, with the published bundle loaded once.

Parsing, validation and scoring are stateless per row; a retried request is
dropped by streaming de-duplication on request_id (its key state lives in the
checkpoint). Each micro-batch writes scored rows and the quarantine to its own
batch folder, so a replayed batch never duplicates output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanlens.operators import quality as Q
from loanlens.operators.training import ScoringBundle
from loanlens.sources import requests as RQ
from loanlens.streaming.sinks import read_batches, table_stream, write_batch

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("estimated_pd", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("dataset", T.StringType()),
    ]
)


def run_score_stream(spark: SparkSession, requests_stream: DataFrame, bundle: ScoringBundle, root: str) -> DataFrame:
    """Score everything available into ``root``; returns the scored table.
    Re-running with the same root resumes from its checkpoint."""
    unique = requests_stream.dropDuplicates(["request_id"])
    checked = Q.validate_requests(RQ.parse_requests(unique))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, quarantine = Q.split_valid(batch)
        write_batch(bundle.score(valid, "request_id"), f"{root}/scored", batch_id)
        write_batch(quarantine, f"{root}/quarantine", batch_id)
        batch.unpersist()

    query = (
        checked.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_batches(spark, f"{root}/scored", SCORED_SCHEMA)


def run_score_application_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loanlens.plans.modelling import publish
    from loanlens.session import new_output_path

    _, _, bundle_root = publish(spark, tables_dir)
    bundle = ScoringBundle.load(spark, bundle_root)
    stream = table_stream(spark, tables_dir, "score_requests", REQUEST_SCHEMA)
    return run_score_stream(spark, stream, bundle, new_output_path(spark, "score_stream"))
