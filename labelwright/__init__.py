"""Map messy free-text labels onto dictionaries of canonical labels, on Apache Spark."""

import sys

from pyspark import cloudpickle
from labelwright.ml import LabelMapper, LabelMapperModel
from labelwright.operators.forest import ForestSettings
from labelwright.session import build_session
from labelwright.sources.multiline_csv import ingest_records
from labelwright.sources.stored import StoredTable

__all__ = [
    "ForestSettings",
    "LabelMapper",
    "LabelMapperModel",
    "StoredTable",
    "build_session",
    "ingest_records",
]

# Pickle by value to ship the small amount of Python code with each task, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
