"""Bank-transaction analytics on Spark: cleaning, warehouse loads, reports and anomaly alerts."""

import logging

from tallyhouse.session import build_session
from tallyhouse.settings import ProcessingSettings
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["ProcessingSettings", "Warehouse", "build_session"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
