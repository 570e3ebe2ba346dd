"""Posting outbox alerts to the operations webhook.

Delivery runs inside tasks, one HTTP post per alert with a timeout, and
records the outcome instead of raising: a failed post never fails the ride or
the batch. The ride id, or without one
the arrival position, travels as an idempotency key, so a receiver can drop
the repeats that a replayed batch may send.
"""

from __future__ import annotations

import json
import urllib.request
from urllib.parse import urlsplit
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

DELIVERY_SCHEMA = "arrival_seq bigint, ride_id string, status string, detail string"

Sender = Callable[[str, str, str], None]


def http_post(url: str, payload: str, key: str, timeout: float = 10.0) -> None:
    request = urllib.request.Request(url, data=payload.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json", "Idempotency-Key": key})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        if response.status >= 300:
            raise RuntimeError(f"HTTP {response.status}")


# What settings templates put where the address belongs, in lower case.
PLACEHOLDER_MARKS = ("your_webhook", "your-webhook", "<", "{", "changeme")


def webhook_configured(url: str | None) -> bool:
    """Whether there is an address to post to: one with scheme and host that is no placeholder."""
    address = (url or "").strip()
    if any(mark in address.lower() for mark in PLACEHOLDER_MARKS):
        return False
    parts = urlsplit(address)
    return parts.scheme in ("http", "https") and bool(parts.netloc)


def deliver(outbox: DataFrame, url: str | None, sender: Sender | None = None) -> DataFrame:
    """One delivery record per alert: sent, failed (with the error) or skipped (no address)."""
    send = sender or http_post
    active = webhook_configured(url)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, detail = [], []
            for payload, ride_id, seq in zip(pdf["payload"], pdf["ride_id"], pdf["arrival_seq"]):
                if not active:
                    status.append("skipped")
                    detail.append("webhook address not set")
                    continue
                try:
                    send(url, payload, ride_id if isinstance(ride_id, str) else f"arrival-{seq}")
                    status.append("sent")
                    detail.append(None)
                except Exception as exc:
                    status.append("failed")
                    detail.append(json.dumps(str(exc)))
            yield pd.DataFrame({"arrival_seq": pdf["arrival_seq"], "ride_id": pdf["ride_id"],
                                "status": status, "detail": detail})

    return outbox.select("arrival_seq", "ride_id", "payload").mapInPandas(run, DELIVERY_SCHEMA)
