"""The persistent tables that the jobs read and write."""

from cobiota.store.change import Change
from cobiota.store.store import Store, of_networks
from cobiota.store.table import Table

__all__ = ["Change", "Store", "Table", "of_networks"]
