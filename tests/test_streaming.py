"""Streaming jobs: exactly-once ingest and running counts across stop and restart."""

import os

from pyspark.sql import functions as F

from aeroframe.operators.blocks import extract_marked_blocks
from aeroframe.plans import network
from aeroframe.sources.normalize import normalize_routes
from aeroframe.sources.schemas import ROUTE_RAW_SCHEMA
from aeroframe.streaming import dumps as dump_streams
from aeroframe.streaming import routes as route_streams
from fixtures import ROUTES


def test_ingest_is_exactly_once_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    rows = spark.createDataFrame(ROUTES * 3, ROUTE_RAW_SCHEMA)
    rows.limit(9).write.parquet(os.path.join(src, "p0"))
    route_streams.start_route_ingest(spark, f"{src}/*", out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    route_streams.start_route_ingest(spark, f"{src}/*", out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == first == 9
    rows.write.parquet(os.path.join(src, "p1"))
    route_streams.start_route_ingest(spark, f"{src}/*", out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = normalize_routes(rows.limit(9).unionAll(rows))
    assert got.count() == 9 + 24
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_counts_keep_state_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    log = os.path.join(scratch_dir, "log")
    ckpt = os.path.join(scratch_dir, "ckpt")
    rows = spark.createDataFrame(ROUTES * 3, ROUTE_RAW_SCHEMA)
    for i in range(3):
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == i).write.parquet(os.path.join(src, f"p{i}"))
        route_streams.start_airport_movements(spark, f"{src}/*", log, ckpt).awaitTermination()
    got = {r["code"]: r["movements"] for r in route_streams.airport_movements_table(spark, log).collect()}
    want = {r["code"]: r["movements"] for r in network.airport_movements(normalize_routes(rows)).collect()}
    assert got == want


def test_frequent_departures_stream_reports_groups_above_three(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    log = os.path.join(scratch_dir, "log")
    ckpt = os.path.join(scratch_dir, "ckpt")
    rows = spark.createDataFrame(ROUTES * 3, ROUTE_RAW_SCHEMA)
    rows.limit(12).write.parquet(os.path.join(src, "p0"))
    route_streams.start_frequent_departures(spark, f"{src}/*", log, ckpt).awaitTermination()
    rows.write.parquet(os.path.join(src, "p1"))
    route_streams.start_frequent_departures(spark, f"{src}/*", log, ckpt).awaitTermination()
    got = sorted((tuple(r) for r in route_streams.frequent_departures_table(spark, log).collect()), key=repr)
    both = normalize_routes(rows.limit(12).unionAll(rows))
    want = sorted((tuple(r) for r in network.frequent_departures_by_id(both).select("airline_id", "src_airport", "departures").collect()), key=repr)
    assert got == want and got


def test_marked_blocks_stream_processes_each_file_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    # Made-up export files, two of them with the same name in different folders.
    texts = {"1/a +%é.txt": "x\ndata\nA,B\n#--------------------\n", "2/a +%é.txt": "data 1\r\nC\r\n", "c.txt": "no block\n"}
    index = spark.createDataFrame([(i, name) for i, name in enumerate(texts)], "dump_id long, path string")
    for name in list(texts)[:2]:
        os.makedirs(os.path.dirname(os.path.join(src, name)))
        with open(os.path.join(src, name), "w", newline="") as fh:
            fh.write(texts[name])
    dump_streams.start_marked_blocks(spark, src, index, out, ckpt).awaitTermination()
    with open(os.path.join(src, "c.txt"), "w", newline="") as fh:
        fh.write(texts["c.txt"])
    dump_streams.start_marked_blocks(spark, src, index, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    docs = spark.createDataFrame([(i, texts[n]) for i, n in enumerate(texts)], "dump_id long, text string")
    want = sorted(tuple(r) for r in extract_marked_blocks(docs, "dump_id", "text").collect())
    assert got == want == [(0, 2, "data"), (0, 3, "A,B"), (1, 1, "data 1"), (1, 2, "C")]


def test_update_log_reads_empty_before_the_first_batch(spark, scratch_dir):
    import os

    empty = route_streams.airport_movements_table(spark, os.path.join(scratch_dir, "never-written"))
    assert empty.count() == 0 and empty.columns == ["code", "movements"]


def test_update_log_snapshots_keep_reads_bounded(spark, scratch_dir):
    import os

    from aeroframe.streaming.sinks import BatchLog

    log = BatchLog(os.path.join(scratch_dir, "log"), ["code"], ["n"], compact_every=2)
    updates = [[("A", 1), ("B", 1)], [("A", 2)], [("C", 5)], [("B", 3)], [("A", 4)]]
    for batch_id, rows in enumerate(updates):
        log(spark.createDataFrame(rows, "code string, n bigint"), batch_id)
    # Replaying a batch rewrites the same folders.
    log(spark.createDataFrame(updates[3], "code string, n bigint"), 3)
    assert sorted(tuple(r) for r in log.latest(spark).collect()) == [("A", 4), ("B", 3), ("C", 5)]
    snapshots = spark.read.parquet(os.path.join(scratch_dir, "log", "snapshots"))
    assert sorted(r[0] for r in snapshots.select("snapshot_id").distinct().collect()) == [1, 3]
    assert sorted(tuple(r) for r in snapshots.where("snapshot_id = 1").select("code", "n").collect()) == [("A", 2), ("B", 1)]
