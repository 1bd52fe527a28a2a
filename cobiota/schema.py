"""The data model: taxonomic ranks and the schemas, keys and foreign key relationships of the seven tables."""

from __future__ import annotations

from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame


class Rank(Enum):
    """Taxonomic ranks, from most general to most specific. Each value is the rank's column name in ``taxonomy``."""

    Kingdom = "kingdom"
    Phylum = "phylum"
    Class = "class"
    Order = "tax_order"
    Family = "family"
    Genus = "genus"
    Species = "species"

    @classmethod
    def of(cls, rank: Rank | str) -> Rank:
        """Look up a rank by case-insensitive name. A ``Rank`` is returned unchanged."""
        if isinstance(rank, Rank):
            return rank
        if rank.capitalize() not in cls.__members__:
            raise ValueError(
                f"unknown rank {rank!r}; choose from {', '.join(cls.__members__)}"
            )
        return cls[rank.capitalize()]

    @property
    def column(self) -> str:
        return self.value

    @property
    def depth(self) -> int:
        """Position in a lineage: 0 for the kingdom, 6 for the species."""
        return list(Rank).index(self)

    def from_species(self) -> list[Rank]:
        """Return the ranks from species up to and including this rank."""
        return [rank for rank in reversed(Rank) if rank.depth >= self.depth]


class Tables(Protocol):
    """Any object that supports table lookup by name, such as a store, a snapshot or a plain dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


RANK_COLUMNS = [rank.column for rank in Rank]

# The seven tables in dependency order, parents first. Taxon and sample IDs are unique only within a study.
TABLE_SCHEMAS = {
    "studies": "study_id string",
    "networks": "network_id string, study_id string",
    "taxonomy": "taxon string, study_id string, "
    + ", ".join(f"{name} string" for name in RANK_COLUMNS),
    "samples": "sample_id string, study_id string",
    "sample_meta": "sample_id string, study_id string, property string, text_value string, num_value double",
    "counts": "study_id string, taxon string, sample_id string, abundance double",
    "edges": "network_id string, source string, target string, weight double",
}

FILES_SCHEMA = "file_name string, modified_at timestamp_ntz, content string"

# Schemas of the raw inputs to be ingested. Timestamps are UTC.
INPUT_SCHEMAS = {
    "edge_feed": (
        "feed_id bigint, network_id string, source string, target string, weight double, "
        "sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "matrix_files": FILES_SCHEMA,
    "network_files": FILES_SCHEMA,
    "name_map": "file_stem string, new_name string",
    "source_map": "network_id string, study_id string",
}

PRIMARY_KEYS = {
    "studies": ["study_id"],
    "networks": ["network_id"],
    "taxonomy": ["study_id", "taxon"],
    "samples": ["study_id", "sample_id"],
}

# Uniqueness of these keys is expected but not enforced: duplicates are reported, never rejected.
NATURAL_KEYS = {
    "sample_meta": ["study_id", "sample_id", "property"],
    "counts": ["study_id", "taxon", "sample_id"],
    "edges": ["network_id", "source", "target"],
}

# The nine foreign keys. Each uses the same column names as the parent table's primary key.
PARENT_TABLES = {
    "studies": [],
    "networks": ["studies"],
    "taxonomy": ["studies"],
    "samples": ["studies"],
    "sample_meta": ["studies", "samples"],
    "counts": ["studies", "samples", "taxonomy"],
    "edges": ["networks"],
}

# Tables at the same level do not reference each other, so they can be written concurrently.
DEPENDENCY_LEVELS = [
    ["studies"],
    ["networks", "taxonomy", "samples"],
    ["sample_meta", "counts", "edges"],
]
