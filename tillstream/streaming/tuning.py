"""Default Spark settings for the streaming jobs. User-configured values take precedence."""

from tillstream.session import get_parallelism
from tillstream.storage import SharedPath

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def get_stream_settings(checkpoint_dir: SharedPath) -> dict[str, str]:
    """Return the Spark settings for a stream that checkpoints to the given directory."""
    parallelism = str(get_parallelism(checkpoint_dir.spark))
    settings = {
        # State has no TTL in these jobs, so store it on disk rather than in executor memory.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count adds a lookup to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # The number of state partitions is fixed after a stream's first run, so size it to the cluster.
        "spark.sql.shuffle.partitions": parallelism,
        # Spark would otherwise launch one task per backlog file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # The jobs load no custom classes, so a restart can reuse the code Spark has already compiled.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if str(checkpoint_dir).startswith("file:"):
        # On a mounted file system, the default checkpoint file manager spawns several processes per rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return settings
