"""Column expressions for taxonomic lineages and the ids derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobiota.schema import Rank


def rank_labels(lineage: Column | str) -> list[Column]:
    """Split a lineage array into the seven rank columns by position.

    A missing or empty label, or a bare prefix such as ``g__``, is an unassigned rank and becomes null.
    """
    labels = {rank: F.get(lineage, rank.depth) for rank in Rank}
    return [
        F.when((label != "") & ~label.endswith("_"), label).alias(rank.column)
        for rank, label in labels.items()
    ]


def truncate_lineage(rank: Rank, lineage: Column) -> list[Column]:
    """Return the seven rank columns of the ``lineage`` struct, with those below ``rank`` set to null."""
    null_label = F.lit(None).cast("string")
    return [
        (lineage[r.column] if r.depth <= rank.depth else null_label).alias(r.column)
        for r in Rank
    ]


def merged_taxon_id(rank: Rank, label: Column | str) -> Column:
    """Build the id of the merged taxon for a label, such as ``Genus:g__Bacillus``."""
    return F.concat(F.lit(f"{rank.name}:"), label)


def derived_network_id(rank: Rank, base_id: Column | str) -> Column:
    """Build the id of a network agglomerated to a rank, such as ``Genus_soil``."""
    return F.concat(F.lit(f"{rank.name}_"), base_id)


def parse_derived_rank(network_id: Column | str) -> Column:
    """Extract the rank name from a :func:`derived_network_id`."""
    return F.substring_index(network_id, "_", 1)


def parse_base_network_id(network_id: Column | str) -> Column:
    """Extract the base network id from a :func:`derived_network_id`."""
    return F.substr(network_id, F.instr(network_id, "_") + 1)
