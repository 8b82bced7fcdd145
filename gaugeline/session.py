"""SparkSession configuration tuned for these jobs. The jobs also run with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# With artifact isolation, each stream start gets its own class loader and recompiles all generated code.
CODEGEN_CACHE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs milliseconds per Column in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **CODEGEN_CACHE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Without Hadoop's native library, every checksum file and checkpoint rename spawns a shell process.
LOCAL_FS_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    fs_settings = LOCAL_FS_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **fs_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts with identical settings may overlap across threads."""
    previous_settings = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) != settings[key]
    }
    try:
        for key in previous_settings:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
