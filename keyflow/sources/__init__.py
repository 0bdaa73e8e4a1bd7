"""Readers for landed topic logs (batch and streaming) and raw wire records."""

from keyflow.sources.topics import (TOPIC_SCHEMA, read_topic, read_topic_stream,
                                    table_path)

__all__ = ["TOPIC_SCHEMA", "read_topic", "read_topic_stream", "table_path"]
