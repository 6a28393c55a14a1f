"""Helpers that locate the test tables and compare results as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter


def data_dir(scale: str) -> str:
    """A test-data folder under TEST_DATA_DIR (required, no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))
