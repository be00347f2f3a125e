"""Size classes of farms and holdings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, when


@dataclass(frozen=True)
class SizeScheme:
    """Size classes defined by inclusive upper bin edges in hectares and numbered from 1. The last is unbounded."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "A size scheme needs rising edges and one label more than it has edges"
            )

    @property
    def numbers(self) -> range:
        return range(1, len(self.labels) + 1)

    def classify(self, hectares: Column) -> Column:
        """Return the class number, or null for a null or negative area. Zero is in the first class."""
        class_expr = when(hectares < 0, lit(None).cast("int"))
        for class_no, edge in enumerate(self.edges, start=1):
            class_expr = class_expr.when(hectares <= edge, class_no)
        return class_expr.when(hectares.isNotNull(), len(self.labels))

    def label(self, class_no: Column) -> Column:
        return element_at(lit(list(self.labels)), class_no)


# Size classes from the published tables. The labels are approximate; classification uses the edges.
FARM_SIZES = SizeScheme(
    edges=(10, 100, 200, 300, 500, 1000, 1250, 2500),
    labels=(
        "Hasta 10 hectáreas",
        "11 a 100 hectáreas",
        "101 a 200 hectáreas",
        "201 a 300 hectáreas",
        "301 a 500 hectáreas",
        "501 a 1000 hectáreas",
        "1001 a 1250 hectáreas",
        "1250 a 2500 hectáreas",
        "más de 2500 hectáreas",
    ),
)
HOLDING_SIZES = SizeScheme(
    edges=(10, 100, 200, 500, 1000, 2500, 5000),
    labels=(
        "Hasta 10 hectáreas",
        "11 a 100 hectáreas",
        "101 a 200 hectáreas",
        "201 a 500 hectáreas",
        "501 a 1000 hectáreas",
        "1001 a 2500 hectáreas",
        "2501 a 4999 hectáreas",
        "más de 5000 hectáreas",
    ),
)


def common_size_scheme(first: SizeScheme, second: SizeScheme) -> SizeScheme:
    """Return the most granular scheme that both schemes roll up to without splitting a class."""
    edges = tuple(sorted(set(first.edges) & set(second.edges)))
    return SizeScheme(
        edges,
        (
            *(f"Hasta {edge} hectáreas" for edge in edges),
            f"más de {edges[-1]} hectáreas",
        ),
    )
