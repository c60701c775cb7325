"""Structured Streaming jobs that process poll files as they arrive."""

from wardhouse.streaming.charges import stream_encounter_charges
from wardhouse.streaming.daily_counts import stream_daily_counts
from wardhouse.streaming.orders import stream_fee_upsert, stream_poll_dedup
from wardhouse.streaming.patients import stream_patient_history

__all__ = [
    "stream_daily_counts",
    "stream_encounter_charges",
    "stream_fee_upsert",
    "stream_patient_history",
    "stream_poll_dedup",
]
