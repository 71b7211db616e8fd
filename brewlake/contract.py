"""Dataset contract: the fields, key, defaults and column order of one source.

Operators are written against a :class:`DatasetContract` rather than against
hard-coded column names, so a second source with another payload shape only
needs a second contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DatasetContract:
    """Describes one source's payload and the silver/gold layouts built from it."""

    payload_fields: tuple[str, ...]
    source_key: str
    key: str
    silver_columns: tuple[str, ...]
    numeric_fields: tuple[str, ...]
    defaults: dict[str, str] = field(default_factory=dict)
    required_fields: tuple[str, ...] = ()
    dimensions: tuple[str, ...] = ()
    count_column: str = "count"
    partition_columns: tuple[str, ...] = ()

    def source_field(self, silver_name: str) -> str:
        """Payload field that feeds a silver column."""
        return self.source_key if silver_name == self.key else silver_name

    def silver_schema(self) -> T.StructType:
        fields = []
        for name in self.silver_columns:
            dtype = T.DoubleType() if name in self.numeric_fields else T.StringType()
            fields.append(T.StructField(name, dtype, True))
        fields.append(T.StructField("landing_date", T.StringType(), True))
        fields.append(T.StructField("run_id", T.StringType(), True))
        return T.StructType(fields)

    def gold_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(d, T.StringType(), True) for d in self.dimensions]
            + [
                T.StructField(self.count_column, T.LongType(), True),
                T.StructField("run_id", T.StringType(), True),
                T.StructField("generated_at_utc", T.TimestampType(), True),
            ]
        )


# The brewery source: twelve text payload fields, keyed by "id".
BREWERY_PAYLOAD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "street",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)

BREWERIES = DatasetContract(
    payload_fields=BREWERY_PAYLOAD_FIELDS,
    source_key="id",
    key="brewery_id",
    # Silver column order (landing_date and run_id follow).
    silver_columns=(
        "brewery_id",
        "name",
        "brewery_type",
        "city",
        "state_province",
        "country",
        "postal_code",
        "street",
        "website_url",
        "phone",
        "longitude",
        "latitude",
    ),
    numeric_fields=("longitude", "latitude"),
    # Null location parts become "unknown"; "" is kept as it is.
    defaults={"state_province": "unknown", "country": "unknown"},
    # Fields whose absence fails the required-fields check, in message order.
    required_fields=("brewery_id", "brewery_type", "city", "country", "name"),
    dimensions=("brewery_type", "country", "state_province"),
    count_column="brewery_count",
    partition_columns=("country", "state_province"),
)

# Checks whose failure fails a run's quality gate.
CRITICAL_CHECKS = ("required_fields", "duplicate_primary_keys")
