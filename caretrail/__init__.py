"""Spark analytics for screening programmes, covering bookings, results and follow-ups."""

from caretrail.session import build_session
from caretrail.sources.dataset import Dataset, open_dataset
from caretrail.sources.store import Store

__all__ = ["Dataset", "Store", "build_session", "open_dataset"]
