"""Hand-worked cases of the replication topology."""

from pyspark.sql import functions as F

from fleetlens.operators import replication as ops


def test_schedule_frequency(spark):
    df = spark.createDataFrame([(4, 4, 5), (2, 4, 5), (None, None, None), (2, 4, None), (2, 1, 7)],
                               "f int, st int, n int")
    got = [r[0] for r in df.select(ops.schedule_frequency(F.col("f"), F.col("st"), F.col("n"))).collect()]
    assert got == ["Daily", "Every 5 minutes", "Unknown", "Unknown", "Every 7"]


def test_topology_falls_back_when_schedule_is_for_another_subscriber(spark):
    subs = spark.createDataFrame(
        [("DIST1", "PUB1", "sales", "sales_pub", "SUB1", "sales_copy", "Push", "Active")],
        "distributor_server string, publisher_server string, publisher_db string, publication string, "
        "subscriber_server string, subscriber_db string, subscription_type string, subscription_status string")
    pubs = spark.createDataFrame([("PUB1", "SALES", "sales_pub", "Transactional", "Active")],
                                 "publisher_server string, publisher_db string, publication string, "
                                 "publication_type string, status string")
    arts = spark.createDataFrame([("pub1", "sales", "sales_pub", "orders"), ("PUB1", "sales", "sales_pub", "lines")],
                                 "publisher_server string, publisher_db string, publication string, article string")
    sched = spark.createDataFrame(
        [("DIST2", "sales", "sales_pub", "OTHER", "sales_copy", "agent-x", "Daily", 1)],
        "distributor_server string, publisher_db string, publication string, subscriber_server string, "
        "subscriber_db string, agent_name string, schedule_frequency string, job_enabled int")
    row = ops.replication_topology(subs, pubs, arts, sched).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.DistributorServer, r.AgentName, r.ScheduleFrequency, r.JobEnabled) == ("DIST1", "N/A", "N/A", None)
    assert (r.ReplicationType, r.ArticleCount) == ("Transactional", 2)


def test_merge_prefers_distributor_side(spark):
    dist = spark.createDataFrame([("S", "db", "p", "Active")], "publisher_server string, publisher_db string, publication string, status string")
    pub = spark.createDataFrame([("s", "DB", "p", "Inactive"), ("t", "db", "q", "Active")],
                                "publisher_server string, publisher_db string, publication string, status string")
    got = sorted(tuple(r) for r in ops.merge_observations([("d", dist), ("p", pub)], ops.PUBLICATION_KEY).collect())
    assert got == [("S", "db", "p", "Active"), ("t", "db", "q", "Active")]


def test_distributor_choice(spark):
    dbs = spark.createDataFrame([("A", "distribution", 0), ("A", "zdist", 0), ("B", "distribution", 6), ("C", "x", 0)],
                                "source_server string, name string, state int")
    reg = spark.createDataFrame([("A", "zdist"), ("A", "distribution")], "source_server string, name string")
    got = sorted(tuple(r) for r in ops.distributors(reg, dbs).collect())
    assert got == [("A", "distribution")]
