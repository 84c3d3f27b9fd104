"""The data contract of a transaction file, read from its table form."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "int": T.IntegerType(),
          "string": T.StringType(), "boolean": T.BooleanType()}


@dataclass(frozen=True)
class ContractColumn:
    name: str
    position: int
    spark_type: str
    role: str
    required: bool
    allowed_values: tuple | None


@dataclass(frozen=True)
class Contract:
    """Columns in file order, their types and roles, and the minimum row count."""

    columns: tuple
    min_rows: int = 1000

    @staticmethod
    def from_table(contract_df: DataFrame, min_rows: int = 1000) -> "Contract":
        # The contract is a small parameter table (one row per column), read once.
        rows = sorted(contract_df.collect(), key=lambda r: (r["position"], r["column_name"]))
        cols = tuple(ContractColumn(
            r["column_name"], int(r["position"]), r["spark_type"], r["role"],
            bool(r["required"]),
            tuple(r["allowed_values"]) if r["allowed_values"] is not None else None)
            for r in rows)
        return Contract(cols, min_rows)

    @property
    def names(self) -> list:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list:
        return [c.name for c in self.columns if c.required]

    def by_role(self, role: str) -> list:
        return [c for c in self.columns if c.role == role]

    @property
    def label(self) -> ContractColumn:
        return self.by_role("label")[0]

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.spark_type], True)
                             for c in self.columns])
