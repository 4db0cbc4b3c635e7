"""Streams equal their batch jobs, across a stop and restart from the checkpoint."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F

from loanlens.operators import identity as I
from loanlens.operators import quality as Q
from loanlens.operators import training as TR
from loanlens.plans import modelling as MO
from loanlens.sources import requests as RQ
from loanlens.sources.tables import Tables
from loanlens.streaming import score_stream as SS


def _write_parts(df, folder: str, name: str, parts: list[tuple[int, int]]):
    """Write row ranges of ``df`` (by its row order) as separate files named like the table."""
    indexed = df.withColumn("_pos", F.monotonically_increasing_id()).toPandas().sort_values("_pos").drop(columns="_pos")
    paths = []
    for k, (lo, hi) in enumerate(parts):
        path = f"{folder}/part{k}"
        df.sparkSession.createDataFrame(indexed.iloc[lo:hi], df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_of(spark, path, name, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_score_stream_equals_batch_after_restart(spark, medium_dir):
    t = Tables(spark, medium_dir)
    book = MO.prepare_book(spark, medium_dir)
    bundle = TR.ScoringBundle.fit(book.rows.filter("split = 'train'"), book.prep)
    requests = t.score_requests
    n = requests.count()
    inbox = tempfile.mkdtemp(prefix="req-inbox-")
    root = tempfile.mkdtemp(prefix="req-stream-")
    first, second = _write_parts(requests, inbox, "score_requests", [(0, n // 2), (n // 2, n)])
    src = f"{inbox}/live"
    spark.read.parquet(first).write.parquet(f"{src}/a")
    SS.run_score_stream(spark, _stream_of(spark, f"{src}/*", "", SS.REQUEST_SCHEMA), bundle, root)
    spark.read.parquet(second).write.parquet(f"{src}/b")
    got = SS.run_score_stream(spark, _stream_of(spark, f"{src}/*", "", SS.REQUEST_SCHEMA), bundle, root)
    valid, _ = Q.split_valid(Q.validate_requests(RQ.parse_requests(requests)))
    want = sorted(tuple(r) for r in bundle.score(valid, "request_id").collect())
    rows = sorted(tuple(r) for r in got.collect())
    assert len({r[0] for r in rows}) == len(rows)
    assert rows == want
