import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from firescope.plans import incidents
from firescope.sources.tables import SCHEMAS, read_table
from firescope.streaming import incident_ingest
from firescope.streaming.versioned import VersionedTables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_equals_batch_after_a_failure_and_restart(spark, small_dir, scratch, monkeypatch):
    exports = pq.read_table(os.path.join(small_dir, "incident_exports.parquet"))
    order = np.random.default_rng(4).permutation(exports.num_rows)
    source, table, checkpoint = (os.path.join(scratch, x) for x in ("in", "table", "checkpoint"))
    os.makedirs(source)

    def deliver(numbers):
        for i in numbers:
            pq.write_table(exports.take(np.array_split(order, 5)[i]), os.path.join(source, f"export_{i}.parquet"))

    deliver(range(3))
    incident_ingest.start(spark, source, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    before = incident_ingest.clean_table(spark, table)
    count = before.count()
    assert count > 0
    deliver(range(3, 5))
    # The next batch stops after writing its rows, before they become visible.
    with monkeypatch.context() as patched:
        def stop(*_):
            raise OSError("stopped for the test")
        patched.setattr(VersionedTables, "commit", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            incident_ingest.start(spark, source, table, checkpoint).awaitTermination()
    assert before.count() == incident_ingest.clean_table(spark, table).count() == count
    incident_ingest.start(spark, source, table, checkpoint).awaitTermination()
    raw = read_table(spark, small_dir, "incident_exports")
    for _ in range(2):
        assert same(incident_ingest.clean_table(spark, table), incidents.clean_incidents(raw))
        assert same(incident_ingest.quarantined(spark, table), incidents.quarantine(raw).distinct())
        incident_ingest.write_batch(spark.read.schema(SCHEMAS["incident_exports"]).parquet(f"{source}/export_0.parquet"), table)


def test_batches_touch_only_their_years(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "incident_exports")
    incident_ingest.write_batch(raw, scratch)
    tables = VersionedTables(spark, scratch)
    first = tables.state()[1]
    incident_ingest.write_batch(raw.where("creation_date_time like '2012-%'"), scratch)
    number, second = tables.state()
    changed = {(name, part) for name in first for part in first[name] if first[name][part] != second[name][part]}
    assert number == 2 and changed == {("kept", "2012"), ("clean", "2012")}
    assert incident_ingest.clean_table(spark, scratch + "/none").collect() == []


def test_tables_of_one_file_and_of_several(spark, small_dir, scratch):
    want = incidents.clean_incidents(read_table(spark, small_dir, "incident_exports"))
    one, several = os.path.join(scratch, "one"), os.path.join(scratch, "several")
    os.makedirs(one)
    for name in ("incident_exports.parquet", "fire_stations.parquet"):
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(one, name))
    read_table(spark, small_dir, "incident_exports").repartition(3).write.parquet(f"{several}/incident_exports.parquet")
    for folder in (one, several):
        assert same(incidents.run_incident_stream_ingest(spark, folder), want)
