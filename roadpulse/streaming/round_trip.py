"""Round-trip integrity check for topics, to run before a job relies on them."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from roadpulse.operators.unions import union_tagged
from roadpulse.plans.replay import folder_topics
from roadpulse.sources.storage import make_folder, create_unique_folder
from roadpulse.sources.tables import DataDir, read_messages
from roadpulse.sources.topics import Topic
from roadpulse.streaming.feeds import LiveFeed
from roadpulse.streaming.sinks import AppendTable


def broker_round_trip(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    topics: dict[str, Topic] | None = None,
    from_latest: bool = True,
) -> DataFrame:
    """Publish the recorded messages to `topics` (new folder topics by default) and read them back as streams.

    Returns `n_sent`, `n_received` and `is_intact` per topic and key. `is_intact` is true if both the message counts
    and the sums of payload hashes match. The reader subscribes before anything is published, so `from_latest` skips
    only pre-existing messages. Messages from concurrent producers show up as mismatches, so use dedicated topics.
    """
    job_dir = create_unique_folder(spark, work_dir)
    if topics is None:
        topics = folder_topics(job_dir)
        for topic in topics.values():
            make_folder(spark, topic.path)
    source = LiveFeed(topics, from_latest, until_caught_up=True).open(
        spark, data_dir, job_dir
    )
    sent_by_topic = read_messages(spark, data_dir)

    def hash_payloads(topic_dfs: dict[str, DataFrame]) -> DataFrame:
        return union_tagged(topic_dfs, "topic").select(
            "topic", "msg_key", xxhash64("payload").alias("digest")
        )

    received_table = AppendTable(hash_payloads(source.streams()), job_dir)
    source.run(received_table.writer())
    for name, messages_df in sent_by_topic.items():
        topics[name].write(messages_df, f"round_trip={uuid.uuid4().hex}")
    source.run(received_table.writer())

    combined_df = union_tagged(
        {"sent": hash_payloads(sent_by_topic), "received": received_table.read()},
        "side",
    )
    return combined_df.groupBy("topic", "msg_key").agg(
        expr("count_if(side = 'sent') as n_sent"),
        expr("count_if(side = 'received') as n_received"),
        expr(
            "n_sent = n_received and sum(if(side = 'sent', 1, -1) * cast(digest as decimal(20))) = 0 as is_intact"
        ),
    )
