"""The whole chain on stored history: replay, live counts, chart.

The steps share nothing but a topic and a store, as they would in production:
history is sent as messages, a live view counts flights from the messages, and the
chart is read from the view's store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.counts_log import with_display_names
from skyledger.plans.history import Broker, history_to_messages
from skyledger.session import new_work_dir, numbered_folders
from skyledger.sources import read_country_names
from skyledger.streaming.jobs import Topic, live_country_counts
from skyledger.streaming.sinks import KeyedStore


def replay_to_chart_feed(spark: SparkSession, data_dir: str, topic_dir: str | None = None, checkpoint: str | None = None,
                         store: str | KeyedStore | None = None, broker: Broker | None = None, topic: Topic | None = None) -> DataFrame:
    """Named chart feed (id, datum) of distinct flights per country, counted live from replayed history.

    Messages land in a new folder under ``topic_dir``, which the live view reads.
    With a ``broker`` they go to its topic as well, and ``topic`` tells the view to
    read them there.  Run again with the same folders, it replays the
    history once more; the view continues from its checkpoint and no count changes.
    """
    topic_dir = topic_dir or new_work_dir(spark, "replayed-topic")
    checkpoint = checkpoint or new_work_dir(spark, "replay-ckpt")
    store = store or new_work_dir(spark, "replayed-counts")
    number = max(numbered_folders(spark, topic_dir, "replay"), default=-1) + 1
    history_to_messages(spark, data_dir, target=f"{topic_dir}/replay={number}", broker=broker)
    counts = live_country_counts(spark, data_dir, checkpoint, store, topic=topic or Topic(path=f"{topic_dir}/*"))
    return with_display_names(counts, read_country_names(spark, data_dir))
