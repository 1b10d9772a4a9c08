"""Capture the physical plan of every executed query from the Spark event log."""

import json
from contextlib import contextmanager


@contextmanager
def event_log(spark, folder):
    """Write the session's events to a file in ``folder`` while the block runs."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().addToEventLogQueue(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()


def plan_nodes(folder):
    """Yield (query description, node name) for every node of the logged initial and AQE plans."""
    descriptions = {}
    with (folder / "events").open(encoding="utf-8") as log:
        for event in (json.loads(line) for line in log if '"sparkPlanInfo"' in line):
            description = descriptions.setdefault(
                event["executionId"], event.get("description")
            )
            pending = [event["sparkPlanInfo"]]
            for node in pending:
                pending += node["children"]
                yield description, node["nodeName"]
