"""Change-data-capture jobs for PySpark: land, merge, audit and replay row changes."""

from rowtide.envelope import CapturedTable
from rowtide.session import build_session

__all__ = ["CapturedTable", "build_session"]
