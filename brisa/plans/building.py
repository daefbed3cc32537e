"""The message job of a building: measurements are stored, commands switch actuators, the rest is quarantined.

One stream feeds all outputs. Every micro-batch writes its messages once, sorted into
outputs, and then moves the actuators on; both steps replace what an interrupted run
of the same batch left behind. A message is known by its ``seq``: the stream's
checkpoint remembers those seen, so a redelivery has no effect, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.topics import topic_depth, topic_level
from brisa.plans.messages import ENRICH_MEASUREMENTS_SQL, VALIDATE_COMMANDS_SQL, classify_commands, \
    classify_measurements, registry_split
from brisa.sources.tables import read_table, stream_table
from brisa.streaming.keyed_table import KeyedTable
from brisa.streaming.runner import StreamTarget, read_result, run_batches

ACTUATOR_SCHEMA = "device_id STRING, status STRING, ts TIMESTAMP, seq BIGINT"
EVENT_SCHEMA = ("seq BIGINT, site STRING, kind STRING, outcome STRING, ts TIMESTAMP, device_id STRING, command STRING, "
                "floor_id STRING, room_id STRING, temperature DOUBLE, minute STRING, json STRING, payload BINARY, "
                "output STRING")


class BuildingOutputs:
    """What the job keeps below ``target.output``."""

    def __init__(self, spark: SparkSession, target: StreamTarget):
        self._spark = spark
        self.events_target = StreamTarget(output=f"{target.output}/events", checkpoint=target.checkpoint)
        self.actuators = KeyedTable(spark, f"{target.output}/actuators", ACTUATOR_SCHEMA, ["device_id"], ["ts", "seq"])

    def events(self) -> DataFrame:
        """Every message once, with its outcome and the output that it went to."""
        return read_result(self._spark, self.events_target, EVENT_SCHEMA)

    def measurements(self) -> DataFrame:
        return self.events().where(F.col("output") == "measurements").select(
            "seq", F.col("device_id").alias("id"), "floor_id", "room_id", "temperature", "minute", "json")

    def quarantine(self) -> DataFrame:
        return self.events().where(F.col("output") == "quarantine").select("seq", "site", "kind", "outcome", "ts", "payload")


def _classified(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Building messages with their outcome, in the columns of ``EVENT_SCHEMA``."""
    registry, _ = registry_split(devices)
    commands = classify_commands(messages, registry.where(F.col("role") == "actuator")).withColumnRenamed("verdict", "outcome")
    measured = classify_measurements(messages, registry.where(F.col("role") == "sensor")).withColumnRenamed("id", "device_id")
    output = F.when(F.col("outcome") == "stored", "measurements").when(F.col("outcome") == "accepted", "commands")
    return (measured.unionByName(commands, allowMissingColumns=True)
            .select("*", topic_level("topic", 1).alias("site"), topic_level("topic", 2).alias("kind"),
                    output.otherwise("quarantine").alias("output"))
            .drop("topic"))


def ingest_building_messages(messages: DataFrame, devices: DataFrame, target: StreamTarget,
                             trigger: dict | None = None) -> BuildingOutputs:
    """Run the job on a stream of messages until its input is drained; call again with the same target to go on.

    State grows by one number for each message; for long runs choose Spark's RocksDB
    state store, which keeps it on disk.
    """
    outputs = BuildingOutputs(messages.sparkSession, target)
    topic = F.col("topic")
    ours = messages.where((topic_depth(topic) == 3) & (topic_level(topic, 0) == "building")
                          & topic_level(topic, 2).isin("command", "measurement")).dropDuplicates(["seq"])

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()          # both kinds of message read it
        try:
            folder = f"{outputs.events_target.output}/batch={batch_id}"
            _classified(batch, devices).write.mode("overwrite").partitionBy("output").parquet(folder)
            accepted = batch.sparkSession.read.schema(EVENT_SCHEMA).parquet(folder).where(F.col("output") == "commands")
            outputs.actuators.upsert(accepted.withColumnRenamed("command", "status"), batch_id)
        finally:
            batch.unpersist()

    run_batches(ours, store, target, trigger)
    return outputs


BUILDING_MESSAGE_INGEST_SQL = f"""
WITH v AS (SELECT DISTINCT seq, verdict FROM ({VALIDATE_COMMANDS_SQL})),
e AS (SELECT DISTINCT seq FROM ({ENRICH_MEASUREMENTS_SQL})),
m AS (SELECT DISTINCT seq, split_part(topic, '/', 2) AS site, split_part(topic, '/', 3) AS kind FROM messages
      WHERE len(string_split(topic, '/')) = 3 AND split_part(topic, '/', 1) = 'building'
        AND split_part(topic, '/', 3) IN ('command', 'measurement'))
SELECT site, kind, CASE WHEN kind = 'command' THEN verdict WHEN e.seq IS NULL THEN 'rejected' ELSE 'stored' END AS outcome,
       COUNT(*) AS messages
FROM m LEFT JOIN v ON v.seq = m.seq LEFT JOIN e ON e.seq = m.seq GROUP BY ALL
"""


def building_message_ingest(spark: SparkSession, base_dir: str, target: StreamTarget | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the building's message job over the messages read as a stream and count outcomes for each site and kind."""
    outputs = ingest_building_messages(stream_table(spark, base_dir, "messages", max_files_per_trigger),
                                       read_table(spark, base_dir, "devices"),
                                       StreamTarget.resolve(spark, "building_message_ingest", target))
    return outputs.events().groupBy("site", "kind", "outcome").agg(F.count(F.lit(1)).alias("messages"))
