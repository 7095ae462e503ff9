"""Naming keys on awkward descriptions and paths (all made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions import names as N


def test_names_on_awkward_descriptions(spark):
    rows = [
        (1, '/*sqlq8_ab-cd*/ select "x"\tfrom t'),
        (2, None),
        (3, ""),
        (4, "  SELECT (a) * b / c : d | tail"),
        (5, "--TAG_Q9x|rest"),
        (6, "données\nmulti ligne"),
    ]
    df = spark.createDataFrame(rows, "id bigint, d string").select(
        "id",
        N.execution_name("id", "d").alias("name"),
        N.tagged_execution_name("id", "d").alias("tagged"),
        N.query_tag("d").alias("tag"),
        N.tag_label(N.query_tag("d"), "--tag_").alias("label"),
    )
    got = {r.id: (r.name, r.tagged, r.tag, r.label) for r in df.collect()}
    assert got[1] == ("execId1-sqlq8_ab-cdselectxfr", "execId1-sqlabcd*/", "/*sqlq8_ab-cd*/", None)
    assert got[2] == ("execId2-", "execId2-sql", "", None)
    assert got[3] == ("execId3-", "execId3-sql", "", None)
    assert got[4][0] == "execId4-SELECTabcd|tail"
    assert got[4][2] == ""
    assert got[5][2] == "--TAG_Q9x" and got[5][3] == "Q9x"
    assert got[6][0] == "execId6-donnéesmultiligne"


def test_labels_from_paths(spark):
    df = spark.createDataFrame(
        [("/r/run/execId12-sqlq8/stage1/part-0.csv",), ("/r/run/execId3-/elapse1/part-0.csv",),
         ("/s/x/single_event0_execId7-q1_a.b.txt",)],
        "p string",
    ).select(N.label_or_key("p").alias("label"), N.slice_label("p").alias("slice"),
             N.slice_execution_id("p").alias("xid"), N.file_stem("p").alias("stem"))
    got = [tuple(r) for r in df.collect()]
    assert got[0][0] == "sqlq8"
    assert got[1][0] == "execId3"
    assert got[2][1] == "execId7-q1" and got[2][2] == 7 and got[2][3] == "single_event0_execId7-q1_a.b"
