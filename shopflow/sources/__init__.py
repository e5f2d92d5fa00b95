"""Table schemas, readers, file loaders and sinks."""

from shopflow.sources.schemas import SCHEMAS
from shopflow.sources.tables import Tables

__all__ = ["SCHEMAS", "Tables"]
