"""Launcher decisions and landed data files on made-up notifications."""

from datetime import datetime

from enrichkit.plans.uploads import launch_on_upload, new_data_files

SCHEMA = ("event_id long, received_at timestamp, records array<struct<event_name: string, "
          "bucket: string, object_key: string, object_size: long, event_time: timestamp>>")
T0, T1, T2 = datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 11), datetime(2026, 1, 1, 12)


def rec(name, bucket, key, size, when):
    return (name, bucket, key, size, when)


def events(spark):
    # notifications made up for the test
    rows = [
        (1, T0, [rec("ObjectCreated:Put", "b", "dir/app.jar", 10, T0), rec("ObjectCreated:Put", "b", "src/a.parquet", 5, T0)]),
        (1, T0, [rec("ObjectCreated:Put", "b", "dir/app.jar", 10, T0), rec("ObjectCreated:Put", "b", "src/a.parquet", 5, T0)]),
        (2, T1, None),
        (3, T1, []),
        (4, T1, [rec("ObjectCreated:Put", "b", "Dir/x", 1, T1)]),
        (5, T1, [rec("ObjectCreated:Put", "b", "/dir/x", 1, T1)]),
        (6, T1, [rec("ObjectCreated:Put", "b", "dir%2Fx", 1, T1)]),
        (7, T2, [rec("ObjectCreated:Copy", "b", "src/a.parquet", 7, T2), rec("ObjectCreated:Put", "b", "src/a.parquet", 9, T2)]),
        (8, T2, [rec("ObjectRemoved:Delete", "b", "src/a.parquet", None, T2), rec("ObjectCreated:Put", None, "src/z", 1, T2)]),
        (9, T2, [None, rec("ObjectCreated:Put", "b", "dir/y", 1, T2)]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_launch_decisions(spark):
    got = {r["event_id"]: (r["status"], r["triggered"], r["object_key"])
           for r in launch_on_upload(events(spark)).collect()}
    assert got == {1: (200, True, "dir/app.jar"), 2: (400, False, None), 3: (400, False, None),
                   4: (200, False, "Dir/x"), 5: (200, False, "/dir/x"), 6: (200, False, "dir%2Fx"),
                   7: (200, False, "src/a.parquet"), 8: (200, False, "src/a.parquet"),
                   9: (200, False, None)}


def test_new_data_files(spark):
    got = [tuple(r) for r in new_data_files(events(spark)).collect()]
    # created only (not removed), under src/, bucket known; size from the latest record, ties to the largest
    assert got == [("b", "src/a.parquet", T0, T2, 9, 2)]
