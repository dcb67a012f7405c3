"""Default SparkSession configuration. Jobs can also run on any caller-provided session."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution would duplicate a task's model calls and API requests.
    "spark.speculation": "false",
    # Write metrics arrive as a listener event. Enlarge the queue so they aren't dropped during a burst of task events.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Match PostgreSQL quoting in source queries: "name" is an identifier and 'name' is a string literal.
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def build_session(
    app_name: str = "labelmill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )
