"""Test table name validation and connection properties for JDBC publishing."""

from __future__ import annotations

import pytest

from starmill.plans import publish
from starmill.session import temporary_settings
from tests.helpers import silver, table


def test_rejects_sql_injection_in_table_name():
    with pytest.raises(ValueError, match="plain SQL name"):
        publish.title_table("jdbc:unused", "titles; DROP TABLE other")


def test_connection_properties_are_read_from_session_and_omitted_from_repr(spark):
    # Dummy password for this test.
    with temporary_settings(
        spark, {"spark.starmill.jdbc.property.password": "made-up"}
    ):
        target = publish.title_table(
            "jdbc:unused", "titles", publish.connection_properties(spark)
        )
    assert target.properties == {"password": "made-up"} and "made-up" not in repr(
        target
    )
