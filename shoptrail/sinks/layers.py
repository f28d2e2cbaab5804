"""A log-structured table whose append cost scales with the batch size rather than the table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import filesystem
from shoptrail.operators.counting import checksum

LAYERS_PER_MERGE = 8


def _get_layers_for_batch_count(batch_count: int) -> list[str]:
    """Return the names of the active layers after ``batch_count`` batches.

    Each digit of the count in base ``LAYERS_PER_MERGE`` is the number of layers at that level.
    """
    layers, level = [], 0
    while batch_count:
        batch_count, layer_count = divmod(batch_count, LAYERS_PER_MERGE)
        layers += [f"{level}-{slot}" for slot in range(layer_count)]
        level += 1
    return layers


@dataclass(frozen=True)
class LayeredTable:
    """A single-writer table stored as Parquet layers that ``combine`` merges on read.

    ``combine`` must give the same result however the rows are split and incrementally combined.
    Each batch is written as its own layer, and eight layers at one level are compacted into one at
    the next. A row is therefore written once per level, and reads scan at most seven layers per
    level.

    A batch is committed when its marker file is created. Until then it never overwrites an active
    layer, so a failure at any point leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    columns: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the merged layers, or an empty DataFrame if the table does not exist yet."""
        if not filesystem.exists(self.spark, self._folder("base")):
            return self.combine(self.spark.createDataFrame([], self.columns).limit(0))
        return self._combined(["base", *_get_layers_for_batch_count(self._batches())])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset its batch history."""
        self._write(df, "base")

    def add(self, changes: DataFrame, batch: str | int) -> None:
        """Take in a batch exactly once. It is an error if its name comes again with other rows."""
        marker = f"{self._markers}/{filesystem.marker_name(str(batch))}"
        changes = changes.to(StructType.fromDDL(self.columns))
        if filesystem.exists(self.spark, f"{marker}-*"):
            if not filesystem.exists(self.spark, f"{marker}-{self._checksum(changes)}"):
                raise ValueError(
                    f"{self.path} already has a batch {batch!r} with other rows."
                )
            return
        quotient, slot = divmod(self._batches(), LAYERS_PER_MERGE)
        written_df, level = self._write(changes, f"0-{slot}"), 0
        while slot == LAYERS_PER_MERGE - 1:
            layers_to_compact = [f"{level}-{i}" for i in range(LAYERS_PER_MERGE)]
            (quotient, slot), level = divmod(quotient, LAYERS_PER_MERGE), level + 1
            self._write(self._combined(layers_to_compact), f"{level}-{slot}")
        filesystem.touch(self.spark, f"{marker}-{self._checksum(written_df)}")

    @property
    def _markers(self) -> str:
        return f"{self._folder('base')}/_batches"

    def _batches(self) -> int:
        return filesystem.count(self.spark, f"{self._markers}/*")

    def _folder(self, layer: str) -> str:
        return f"{self.path}/_layers/{layer}"

    def _combined(self, layers: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.columns)
        return self.combine(reader.parquet(*map(self._folder, layers)))

    def _write(self, df: DataFrame, layer: str) -> DataFrame:
        df = df.to(StructType.fromDDL(self.columns))
        df.write.parquet(self._folder(layer), mode="overwrite")
        return self.spark.read.schema(self.columns).parquet(self._folder(layer))

    @staticmethod
    def _checksum(df: DataFrame) -> str:
        return df.agg(checksum(*df.columns)).first()[0]
