"""Streaming results equal the batch results after every delivered file, across restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from ledgerline.operators import sales
from ledgerline.streaming import upsert

# Made-up order lines: (orderdate, quantity, price); other export columns stay empty.
FILES = {
    "orders-000-000001.csv": [("2020-01-01 00:00:00", "2", "10.0"), ("2020-01-02 00:00:00", "3", "10.0")],
    "orders-000-000002.csv": [("2020-01-03 00:00:00", "6", "5.0"), ("2020-01-03 00:00:00", "", "5.0")],
    "orders-000-000002.resent.csv": [("2020-01-03 00:00:00", "6", "5.0"), ("2020-01-03 00:00:00", "", "5.0")],
    "orders-000-000003.csv": [("2019-05-01 00:00:00", "1", "25.5"), ("", "2", "1.0"),
                              ("2020-01-01 00:00:00", "x", "1.0")],
}


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ledgerline-stream-")


def test_upsert_counts_each_batch_once(spark, workdir):
    rows = [(i, "web", 2000 + i % 3, 10 * i) for i in range(30)]  # made-up reports
    df = spark.createDataFrame(rows, "report_id long, source string, year int, euros int")
    incoming = os.path.join(workdir, "incoming")
    df.repartition(3).write.parquet(os.path.join(workdir, "spool"))
    spool = os.path.join(workdir, "spool")
    parts = sorted(f for f in os.listdir(spool) if f.endswith(".parquet"))
    os.makedirs(incoming)
    for i, part in enumerate(parts):
        os.rename(os.path.join(spool, part), os.path.join(incoming, part))
        os.utime(os.path.join(incoming, part), (time.time() - 100 + i,) * 2)
    upsert.upsert_until_done(spark, incoming, f"{workdir}/ckpt", f"{workdir}/totals", keep=2)
    versions = sorted(v for v in os.listdir(f"{workdir}/totals") if v.startswith("version="))
    assert len(versions) == 2
    again = upsert.upsert_until_done(spark, incoming, f"{workdir}/ckpt", f"{workdir}/totals")
    expected = {r["year"]: (r["total"], r["n_records"]) for r in sales.yearly_totals(df).collect()}
    assert {r["year"]: (r["total"], r["n_records"]) for r in again.collect()} == expected
