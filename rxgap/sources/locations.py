"""PyArrow file system access for executor tasks, where Spark's Hadoop file systems are unavailable."""

import re
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to a percent-encoded PyArrow URI, normalizing ``s3a`` and ``s3n`` schemes to ``s3``."""
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))
