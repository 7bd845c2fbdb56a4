from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from rowtide import CapturedTable

IMAGE_SCHEMA = (
    StructType()
    .add("NOTE", "string")
    .add("SHOP", "string")
    .add("ITEM", "long")
    .add("STOCK", "integer")
)


def test_row_schema_has_key_columns_first_and_lowercase_names():
    table = CapturedTable("stock", IMAGE_SCHEMA, ("SHOP", "ITEM"))
    assert table.row_schema.names == ["shop", "item", "note", "stock"]
    assert table.narrowed_to("STOCK").envelope_schema["before"].dataType.names == [
        "SHOP",
        "ITEM",
        "STOCK",
    ]


@pytest.mark.parametrize("key", [(), ("shop",)])
def test_rejects_empty_key_or_unknown_key_fields(key):
    with pytest.raises(ValueError, match="must be among"):
        CapturedTable("stock", IMAGE_SCHEMA, key)
