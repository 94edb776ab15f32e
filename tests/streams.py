"""Building small topic dumps for stream tests: one Parquet file per
micro-batch, with rising modification times so the file source reads them
in order."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC_SCHEMA = pa.schema(
    [
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_time", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def event(photo_id: str, taken: str, tags: str, lat: str = "1.0", lon: str = "2.0") -> bytes:
    body = {"photo_id": photo_id, "owner": "o", "tags": tags, "lat": lat, "lon": lon, "date_taken": taken}
    return json.dumps(body).encode()


def write_batches(tables_dir: str, batches: list[list[bytes]], first: int = 0) -> None:
    """Write ``batches`` as files ``batch-<n>.parquet`` of the topic folder,
    numbered from ``first``."""

    folder = os.path.join(tables_dir, "photo_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    for n, payloads in enumerate(batches, start=first):
        rows = {
            "msg_partition": [0] * len(payloads),
            "msg_offset": [n * 1000 + k for k in range(len(payloads))],
            "msg_time": [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)] * len(payloads),
            "msg_key": [None] * len(payloads),
            "payload": payloads,
        }
        path = os.path.join(folder, f"batch-{n:04d}.parquet")
        pq.write_table(pa.table(rows, schema=TOPIC_SCHEMA), path)
        os.utime(path, (1_700_000_000 + n * 10, 1_700_000_000 + n * 10))


# Made-up photo events for the tests. Four micro-batches, all on 2024-01-01: a late row in batch 2 whose windows
# are partly open ("late"), one whose windows are all closed ("dead"), a
# re-delivered copy of photo 1, and a batch 3 that moves the watermark on.
LATE_DATA = [
    [event("1", "2024-01-01 00:00:02", "a"), event("2", "2024-01-01 00:01:10", "b")],
    [event("3", "2024-01-01 00:01:11", "b")],
    [
        event("4", "2024-01-01 00:00:30", "late"),
        event("5", "2024-01-01 00:00:01", "dead"),
        event("1", "2024-01-01 00:00:02", "a"),
    ],
    [event("6", "2024-01-01 00:10:00", "z")],
]
