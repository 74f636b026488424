"""SparkSession builder with defaults tuned for this library. Any other session also works."""

import sys

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short stages, so cache generated code and reuse it across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Over TCP, the last bytes of a Python task's result can be delayed for longer than a short task runs. Clusters can
# also enable Unix domain sockets if the executors' temp directory fits within the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using spark-submit, which supplies it."""
    local_settings = (
        LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("zonecast").config(
        map=SETTINGS | local_settings | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
