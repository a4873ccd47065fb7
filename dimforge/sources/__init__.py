"""Reading the operational extracts, the versioned table store and the audit ledger."""

from dimforge.sources.extracts import SOURCE_SCHEMAS, Extracts
from dimforge.sources.ledger import Ledger
from dimforge.sources.store import TableStore

__all__ = ["SOURCE_SCHEMAS", "Extracts", "Ledger", "TableStore"]
