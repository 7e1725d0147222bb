"""The model registry: which model serves a scope, with every earlier version.

A registry is a folder with one small JSON file per version.  A job claims a
version by creating its file, which fails where another job has just done so;
it then takes the next number.  Entries never change, and the newest one serves.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMA = "scope string, version int, model string, path string, features array<string>, registered_at timestamp"
