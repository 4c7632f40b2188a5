"""Storage locations of the bronze, silver and gold layers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from spokehouse.sources import storage


@dataclass(frozen=True)
class Lake:
    """Root paths of the layers, which may be in different containers or file systems."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Return a lake under ``root``, defaulting to a new path in the shared work directory."""
        root = root or storage.new_work_path(spark, "lake")
        return cls(
            *(storage.join(root, layer) for layer in ("bronze", "silver", "gold"))
        )
