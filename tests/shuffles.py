"""Collect shuffle write metrics from Spark's event log."""

import json
from collections import Counter
from contextlib import contextmanager


@contextmanager
def shuffled(spark, log_dir):
    """Yield a counter that is populated on exit with the shuffle ``rows`` and ``bytes`` written within the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    log_dir.mkdir(exist_ok=True)
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            totals.update(
                rows=metrics["Shuffle Records Written"],
                bytes=metrics["Shuffle Bytes Written"],
            )
