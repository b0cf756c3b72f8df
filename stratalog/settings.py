"""Size thresholds read from the Spark configuration. They select execution plans and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Tables with a measured size up to this limit are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = Setting("spark.stratalog.broadcastBytes", 64 << 20)

# Maximum number of tasks across which a salted join distributes a single key.
SALT_BUCKETS = Setting("spark.stratalog.salts", 256)

# Graphs with more nodes than this are processed with distributed joins instead of in a single task.
MAX_TASK_NODES = Setting("spark.stratalog.taskNodes", 500_000)

# Single-task limit, in bytes of text, for one file's history or for the files added and deleted by one commit.
MAX_TASK_TEXT_BYTES = Setting("spark.stratalog.taskTextBytes", 32 << 20)

# Rename detection uses an index instead of pairwise comparison when a commit adds and deletes more files than this.
MAX_PAIRWISE_FILES = Setting("spark.stratalog.pairedFiles", 64)

# Number of rows validated per import task. A skewed key with many more rows is split across several tasks.
MAX_TASK_ROWS = Setting("spark.stratalog.taskRows", 250_000)
